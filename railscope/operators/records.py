"""Raw record lines to telemetry columns and back, and line-level filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railscope.schema import FIELD_COUNT, TELEMETRY_FIELDS


def parse_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split pipe-delimited lines into the 55 telemetry columns.

    Trailing empty fields are kept, lines with fewer than 55 fields are
    dropped, fields past the 55th are ignored and nothing is trimmed (a
    trailing carriage return stays in ``humidity``).  Columns named in
    ``keep`` (for example ``path`` and ``line_no``) are carried in front.

    The fields come out of an ``inline`` generator over a one-record array.
    Filters on the fields (cleansing, keyword tests) then stay above the
    generator instead of being pushed below the split with the split copied
    into every field reference, so each line is split exactly once.
    """
    record_type = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in TELEMETRY_FIELDS]))
    staged = lines.select(*keep, F.split(F.col(line_col), r"\|", -1).alias("_fields"))
    record = F.struct(*[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(TELEMETRY_FIELDS)])
    one = F.when(F.size("_fields") >= FIELD_COUNT, F.array(record)).otherwise(F.array().cast(record_type))
    return staged.select(*keep, F.inline(one))


def format_records(df: DataFrame, alias: str = "line") -> DataFrame:
    """Join the 55 telemetry columns with pipes; NULL is written as an empty field."""
    return df.select(record_line().alias(alias))


def record_line() -> Column:
    """The pipe-joined record text of a telemetry row (never shifts fields on NULL)."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in TELEMETRY_FIELDS])


def filter_keyword(lines: DataFrame, keyword: str = "header", line_col: str = "line") -> DataFrame:
    """Keep lines containing ``keyword`` as a case-sensitive substring."""
    return lines.where(F.col(line_col).contains(keyword))


def drop_blank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop empty lines and lines made only of spaces, tabs, carriage returns and line feeds."""
    return lines.where(F.col(line_col).rlike("[^ \t\r\n]"))


def csv_terminated_line(*cols: str) -> Column:
    """Each value followed by a comma, the last one too; NULL is empty; nothing is quoted."""
    pieces = []
    for c in cols:
        pieces += [F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(",")]
    return F.concat(*pieces)
