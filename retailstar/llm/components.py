"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now points to the smallest one."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    return both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, now points to the smallest one."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    The number of rounds grows with the logarithm of the longest path; each round is stored.
    """
    current = stored(edges.filter(F.col(left) != F.col(right))
                     .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    sign = None
    while True:
        current = stored(_small_star(_large_star(current)).distinct())
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == sign:
            break
        sign = now
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
