"""Dense keys equal a global row_number, continue after a start, and repeat exactly."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar.operators.keys import dense_keys


def _rows(n, seed=7):
    rnd = random.Random(seed)
    keys = {("K%05d" % rnd.randrange(100000), rnd.choice(["a", "b", "é", "Z"])) for _ in range(n)}
    return sorted(keys)


def test_matches_row_number_across_many_ranges(spark):
    # Small ranges, so that there are many.
    many = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "23"}
    old = {k: spark.conf.get(k) for k in many}
    for k, v in many.items():
        spark.conf.set(k, v)
    df = spark.createDataFrame(_rows(3000), "a string, b string")
    keyed = dense_keys(df, ("a", "b"), "k")
    check = keyed.withColumn("rn", F.row_number().over(Window.orderBy("a", "b")))
    assert check.filter(F.col("rn") != F.col("k")).count() == 0
    assert keyed.count() == df.count()
    for k, v in old.items():
        spark.conf.set(k, v)


def test_start_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "x string")
    assert [tuple(r) for r in dense_keys(df, ("x",), "k", start=10).orderBy("x").collect()] == [
        ("a", 11), ("b", 12), ("c", 13)]


def test_repeatable_and_empty(spark):
    df = spark.createDataFrame(_rows(500, seed=3), "a string, b string").repartition(7)
    one = {tuple(r) for r in dense_keys(df, ("a", "b"), "k").collect()}
    two = {tuple(r) for r in dense_keys(df.repartition(3), ("a", "b"), "k").collect()}
    assert one == two
    assert dense_keys(df.limit(0), ("a", "b"), "k").count() == 0
