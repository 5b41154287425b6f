"""Connected groups of linked numbers, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.sources.tables import stored


def _pairs(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Rows (a, b) for each named pair of columns, from one pass over ``df``."""
    both = F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs))
    return df.select(F.explode(both).alias("p")).select("p.a", "p.b").where("a != b")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(a, b): for each linked number that isn't the smallest of its group, that smallest number.

    ``links`` has the columns a and b. Each step links the larger neighbours of every number to its
    smallest one, then the smaller ones; the links of a group contract to a star in a number of steps
    that grows with the logarithm of its size. Every step's links are written, so a lost executor
    costs one step at most. The smallest neighbour is an aggregate joined back, so a number with
    very many links isn't one task's work.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(_pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ("a", "b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = _pairs(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = stored(_pairs(small, ("a", "low"), ("b", "low")).distinct(), "links")
        before, now = now, state(edges)
    return edges
