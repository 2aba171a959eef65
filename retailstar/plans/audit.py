"""Every changed field of the source tables, for the audit trail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.versions import STAMP
from retailstar.sources.tables import CHANGE_KEYS, SCHEMAS, record_key


def _changed_fields(name: str, versions: DataFrame) -> DataFrame:
    """One row per column that differs from the key's version before.  Copies of a version count once."""
    keys = CHANGE_KEYS[name]
    fields = [f for f in SCHEMAS[name].fieldNames() if f not in (*keys, STAMP)]
    # Copies share key and stamp, so this shuffles once, by key, after copies have met within each input partition.
    single = versions.groupBy(*keys, STAMP).agg(F.first(F.struct(*[F.col(f).cast("string").alias(f) for f in fields])).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*keys).orderBy(STAMP))
    pairs = F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f"before.{f}").alias("old_value"), F.col(f"now.{f}").alias("new_value"))
                      for f in fields])
    return single.withColumn("before", before).filter("before IS NOT NULL") \
        .select(F.lit(name).alias("table_name"), record_key(name).alias("record_key"), F.col(STAMP).alias("changed_at"), F.inline(pairs)) \
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))) \
        .select("table_name", "record_key", "column_name", "changed_at", "old_value", "new_value")


def change_audit_trail(versions: dict[str, DataFrame]) -> DataFrame:
    """Changed fields of all change-captured tables, with old and new value as text; a first version gives none."""
    return reduce(DataFrame.unionByName, [_changed_fields(name, versions[name]) for name in CHANGE_KEYS])


def _audit_sql(name: str) -> str:
    keys = ", ".join(CHANGE_KEYS[name])
    parts = []
    for f in SCHEMAS[name].fieldNames():
        if f not in (*CHANGE_KEYS[name], STAMP):
            parts.append(f"""
SELECT '{name}' AS table_name, concat_ws('|', {keys}) AS record_key, '{f}' AS column_name, tbl_last_dt AS changed_at,
       lag(CAST({f} AS VARCHAR)) OVER w AS old_value, CAST({f} AS VARCHAR) AS new_value
FROM (SELECT DISTINCT * FROM {name})
WINDOW w AS (PARTITION BY {keys} ORDER BY tbl_last_dt)
QUALIFY row_number() OVER w > 1 AND lag(CAST({f} AS VARCHAR)) OVER w IS DISTINCT FROM CAST({f} AS VARCHAR)""")
    return "\nUNION ALL".join(parts)


CHANGE_AUDIT_TRAIL_SQL = "\nUNION ALL".join(_audit_sql(name) for name in CHANGE_KEYS)
