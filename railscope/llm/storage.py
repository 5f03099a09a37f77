"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railscope.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back.

    Later jobs then start from the written table instead of the input texts, and survive the loss of any executor.
    Spark deletes the shuffle files behind a finished step only once the driver has collected its garbage, so that is
    asked for here: the disk then holds the tables and one step's shuffles, not those of all steps.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    frame.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(frame.schema).parquet(path)
    table.written_to = path
    return table


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name."""
    while any(column.lower() == name for column in frame.columns):
        name += "_"
    return name


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run and that nothing reads any more."""
    for table in tables:
        jvm, conf = table.sparkSession.sparkContext._jvm, table.sparkSession._jsparkSession.sessionState().newHadoopConf()
        path = jvm.org.apache.hadoop.fs.Path(table.written_to)
        path.getFileSystem(conf).delete(path, True)
