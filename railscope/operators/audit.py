"""Dictionary audit: IDs whose dictionary value is missing or can't be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railscope.operators.dictionary import DEFAULT_ORDER, read_dictionary_entries

_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def audit_months(df: DataFrame, dictionaries: dict[str, tuple[str, DataFrame, str]],
                 order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """``(kind, id, build_month, problem, records)`` for each ID whose build month is missing, empty, malformed or in conflict.

    ``dictionaries`` names for each kind its ID column in ``df``, the dictionary's lines and their separator. IDs come from both;
    ``build_month`` is the value that reports use, and ``records`` counts the rows of ``df`` that it affects. An ID with several
    problems shows the first of them. Empty and NULL IDs are left out.
    """
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")) for kind, (column, _, _) in dictionaries.items()])
    used = df.select(F.inline(ids)).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("records"))
    entries = None
    for kind, (_, lines, separator) in dictionaries.items():
        part = (read_dictionary_entries(lines, separator, order).groupBy(F.lit(kind).alias("kind"), F.col("key").alias("id"))
                .agg(F.max_by("value", "place").alias("build_month"), (F.min("value") != F.max("value")).alias("_differ")))
        entries = part if entries is None else entries.unionByName(part)
    month = F.col("build_month")
    problem = (F.when(month.isNull(), "missing").when(month == F.lit(""), "empty")
               .when(~month.rlike(_MONTH), "malformed").when(F.col("_differ"), "conflict"))
    return (used.join(entries, ["kind", "id"], "full").where(F.col("id") != F.lit(""))
            .select("kind", "id", "build_month", problem.alias("problem"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
            .where("problem is not null"))
