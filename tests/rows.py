"""Small telemetry rows built inside tests."""

from __future__ import annotations

from railscope.schema import TELEMETRY_FIELDS

SCHEMA = ", ".join(f"{f} string" for f in TELEMETRY_FIELDS)


def telemetry(spark, records):
    """A telemetry DataFrame; unspecified fields are ''."""
    rows = []
    for r in records:
        full = {f: "" for f in TELEMETRY_FIELDS}
        full.update(r)
        rows.append(tuple(full[f] for f in TELEMETRY_FIELDS))
    return spark.createDataFrame(rows, SCHEMA)


def line(record: dict, fields: int = 55) -> str:
    """A pipe-joined record line with ``fields`` fields (extra ones are 'x')."""
    values = [record.get(f, "") for f in TELEMETRY_FIELDS]
    values = values[:fields] + ["x"] * max(0, fields - 55)
    return "|".join(values)


def lines(spark, texts):
    return spark.createDataFrame([("/t/a.log", i + 1, t) for i, t in enumerate(texts)],
                                 "path string, line_no long, line string")
