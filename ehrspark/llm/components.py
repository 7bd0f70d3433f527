"""Connected components of links, computed with joins and no driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``), both longs.

    The component is the smallest node that links lead to.  Every round
    attaches each node's larger neighbours to the smallest node around it, then
    its smaller ones, which leaves stars around the smallest nodes after a
    number of rounds that grows with the logarithm of the size.  Rounds are
    written to shared storage; two equal rounds end the search.  Loops and
    repeated links do no harm.
    """
    links = stored(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.expr("least(a, near)").alias("least"))
        large = both.where("b > a").join(least, "a").selectExpr("b as a", "least as b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b <> least").selectExpr("b as a", "least as b")
                 .unionAll(least.selectExpr("a", "least as b")).distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.selectExpr("a as node", "b as component").unionAll(
        links.selectExpr("b as node", "b as component").distinct())
