"""Version handling for change extracts: latest row per key and stamp windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAMP = "tbl_last_dt"


def current_state(versions: DataFrame, keys, *then: str) -> DataFrame:
    """Keep, per natural key, the version with the latest stamp, and of several such the greatest in the columns ``then``.

    Exact copies collapse to one row.  The plan is a ``row_number() = 1``
    window, so Spark keeps only each key's newest row per input partition
    before the shuffle (a partial group limit): a key with a huge number of
    versions or repeated copies never reaches one task whole.
    """
    keys = list(keys)
    latest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in (STAMP, *then)])
    return (versions.withColumn("_version", F.row_number().over(latest))
            .filter(F.col("_version") == 1).drop("_version"))


def stamped_until(df: DataFrame, until=None, since=None) -> DataFrame:
    """Rows stamped in (since, until]; either bound may be open."""
    if since is not None:
        df = df.filter(F.col(STAMP) > F.lit(since).cast(T.TimestampNTZType()))
    if until is not None:
        df = df.filter(F.col(STAMP) <= F.lit(until).cast(T.TimestampNTZType()))
    return df


