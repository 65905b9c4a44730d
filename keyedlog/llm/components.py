"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedlog.llm.common import saved


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b``; the root is the smallest node.

    Alternates two steps that keep the components: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  The edges
    shrink to one star per component in a number of rounds that grows with
    the logarithm of its size.  Each round is stored, so lost executors cost
    at most one round.
    """
    forward = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars, before = saved(spark, forward, "edges"), None
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # a node that is its neighbours' smallest keeps them through this step
        stars = saved(spark, larger.distinct(), "edges")
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        joined = stars.join(least, "u")
        smaller = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(spark, smaller.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.unionAll(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
