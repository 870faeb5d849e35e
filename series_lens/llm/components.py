"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for nodes with an edge to another.

    ``edges`` has columns ``a`` and ``b``. Each round hangs neighbours on the smallest node nearby,
    first the larger ones, then the smaller ones, until every component is a star. The edges never
    grow in number, and the rounds follow the logarithm of the longest path.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def distinct_pairs(table: DataFrame) -> DataFrame:
        return table.where(F.col("a") != F.col("b")).distinct()

    pairs = stored(distinct_pairs(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    before = state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = distinct_pairs(both.join(smallest, "a").where(F.col("b") > F.col("a"))
                              .select(F.col("b").alias("a"), F.col("low").alias("b")))
        smaller = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = stored(distinct_pairs(hung.join(smaller, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                      .unionByName(smaller.select("a", F.col("low").alias("b")))), "edges")
        after = state(pairs)
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
