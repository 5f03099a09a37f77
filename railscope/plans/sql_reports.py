"""Reports declared as Spark SQL over registered views.

The statements live in ``spark_sql/*.sql``; they count with ``indicator``, a
SQL function (true is 1, false is 0) that Spark inlines, so the plan is the
same as the DataFrame form.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railscope.plans.reports import dictionary
from railscope.sources.tables import read_telemetry

_SQL = Path(__file__).with_name("spark_sql")


def statement(name: str) -> str:
    """The text of one Spark SQL statement from ``spark_sql/``."""
    return (_SQL / f"{name}.sql").read_text(encoding="utf-8")


def register_indicator(spark: SparkSession) -> None:
    """Define the SQL function ``indicator`` for this session (inlined by the analyzer)."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION indicator(c BOOLEAN) RETURNS INT "
              "RETURN CASE WHEN c THEN 1 ELSE 0 END")


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names, and the ``indicator`` function."""
    register_indicator(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def atp_by_bureau_sql(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults per bureau by exact fault text, as SQL over the ``telemetry`` view."""
    register_views(spark, {"telemetry": read_telemetry(spark, root)})
    return spark.sql(statement("atp_by_bureau_exact"))


def atp_by_build_date_sql(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults per build month by exact fault text, as SQL over two views."""
    register_views(spark, {"telemetry": read_telemetry(spark, root),
                           "train_build_dictionary": dictionary(spark, root, "train_build")})
    return spark.sql(statement("atp_by_build_date_exact"))
