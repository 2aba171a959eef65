"""Dense surrogate keys without a single-task window.

Rows are sorted into ranges of their natural key and stored with their range and their place in it.  The sizes of the
ranges add up to where each one begins, so a row's key is that beginning plus its place.  The stored places never change,
so a lost executor or a second pass over the data gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import run_dir
from retailstar.sources.sinks import write_parquet

PLACE_BITS = 33  # monotonically_increasing_id counts within a partition in its lower 33 bits


def dense_keys(df: DataFrame, natural_key, key_name: str, start: int = 0) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in byte order of ``natural_key``.

    ``natural_key`` must be unique and non-null in ``df``.  ``start`` is the largest key already in use (see
    :func:`max_key`), so new rows continue after it.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*natural_key).sortWithinPartitions(*natural_key) \
        .withColumn("_place", F.monotonically_increasing_id())
    placed = spark.read.schema(ordered.schema).parquet(write_parquet(ordered, run_dir(spark, "keys")))
    sizes = placed.groupBy(F.shiftright("_place", PLACE_BITS).alias("_range")).agg(F.count("*").alias("_size"))
    # One row per range, so one task can add them up.
    begins = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size") + start).alias("_begin"))
    return placed.withColumn("_range", F.shiftright("_place", PLACE_BITS)).join(F.broadcast(begins), "_range") \
        .withColumn(key_name, F.col("_begin") + F.col("_place") % (1 << PLACE_BITS) + 1).drop("_range", "_begin", "_place")


def max_key(df: DataFrame, key_name: str) -> int:
    """Largest key in ``df`` (0 when empty); a one-value aggregate."""
    value = df.agg(F.max(key_name)).first()[0]
    return int(value or 0)
