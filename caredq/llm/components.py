"""Connected components of a graph given by its edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for every node but those smallest ones.

    ``edges`` has two columns of ids.  Each round links every node's larger neighbours, then
    its smaller ones, to the least of them, until nothing changes; edges stay in Spark, and
    only a checksum of them reaches the driver.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges, seen = stored(edges, "edges"), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "edges")
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = stored(small.select("a", F.col("m").alias("b")).unionByName(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
