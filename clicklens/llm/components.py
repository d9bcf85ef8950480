"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); the component
    is the smallest id that links lead to.

    Each pass hangs a node and all its neighbours on the smallest of them,
    which shortens all paths at once; passes stop when no link changes. Links
    are never gathered per node.
    """
    def ordered(a, b):
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    now = stored(links.select(*ordered(F.col("a"), F.col("b"))).where("a <> b").distinct(), "links")
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if state == mark:
            break
        mark = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(hung.union(least.select("a", "least")).select(*ordered(F.col("a"), F.col("b"))).where(
            "a <> b").distinct(), "links")
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(roots)
