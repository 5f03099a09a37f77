"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each member of ``links`` (``a``, ``b``), as ``member`` and ``component``.

    Alternates two steps until nothing changes: hang every larger neighbour of a member on the member's smallest
    neighbour, then do the same for its smaller neighbours. Each step is one grouped minimum and one join on the
    member, so a member with very many links is split like any skewed join key. The number of rounds grows with the
    logarithm of the component size.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")).select("link.*").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("member"), F.col("b").alias("component"))
        before = now
