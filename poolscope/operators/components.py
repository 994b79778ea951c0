"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) except the smallest of each component, its name.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest one, then its
    smaller neighbours. Each step groups by node with a partial minimum, so a hub's links are never gathered, and
    the number of steps grows with the logarithm of the longest path. Links with a null and loops are left out.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = written(larger, "links")
        parent = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(parent, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(parent.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
