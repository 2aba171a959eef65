"""Months of a stored table archived as CSV, checked, and retired.

An archive counts only if it holds exactly the rows of its month.  Both sides are compared by row count and by sums over
two hashes of each row: the order of rows doesn't matter, but every copy counts.

Cells are written as text.  A null is written as ``\\N``, so that empty text stays apart from it.  A month with a cell
that is itself ``\\N`` would come back differently; it fails the check and stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.plans.partitions import MONTHLY_SQL
from retailstar.sources import sinks
from retailstar.sources.month_tables import MONTH, listed_months, read_table, remove_months

NULL_TEXT = "\\N"


def _as_text(rows: DataFrame) -> DataFrame:
    return rows.select(*(F.col(c).cast("string").alias(c) for c in rows.columns))


def _digests(rows: DataFrame) -> DataFrame:
    """Per month: number of rows, and two sums that depend on every cell of every row."""
    cells = [part for c in rows.columns if c != MONTH for part in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(MONTH).agg(F.count("*").alias("row_count"), *sums)


def write_archive(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV files with a header, in one folder per month."""
    _as_text(rows).hint("rebalance", MONTH).write.partitionBy(MONTH).options(
        header=True, nullValue=NULL_TEXT, **sinks.EXACT_CSV).csv(folder)


def read_archive(spark: SparkSession, folder: str, columns) -> DataFrame:
    """Archived rows with all cells as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(header=True, multiLine=True, nullValue=NULL_TEXT, **sinks.EXACT_CSV).csv(folder)


def intact_months(rows: DataFrame, folder: str) -> dict[str, int]:
    """Months of ``rows`` whose archive in ``folder`` holds exactly their rows, with the number of these."""
    archived = _digests(read_archive(rows.sparkSession, folder, rows.columns))
    same = _digests(_as_text(rows)).join(archived, [MONTH, "row_count", "sum_1", "sum_2"], "left_semi")
    return {r[MONTH]: r["row_count"] for r in same.collect()}


def archive_month(spark: SparkSession, path: str, month: str, folder: str) -> DataFrame:
    """Export one month as CSV and check it; fails if the files don't hold exactly its rows."""
    rows = read_table(spark, path).filter(F.col(MONTH) == month)
    expected = listed_months(spark, path).get(month, 0)
    if not expected:
        sinks.write_csv(_as_text(rows.drop(MONTH)), f"{folder}/{MONTH}={month}")
    else:
        write_archive(rows, folder)
        if intact_months(rows, folder) != {month: expected}:
            raise RuntimeError(f"the archive of {month} in {folder} differs from the stored month")
    return spark.createDataFrame([(month, expected)], "month string, exported_rows bigint")


def drop_month(spark: SparkSession, path: str, month: str, confirm: bool = False) -> DataFrame:
    """Remove one month from the table, only when confirmed."""
    removed = remove_months(spark, path, {month}) if confirm else 0
    return spark.createDataFrame([(month, confirm, removed)], "month string, dropped boolean, rows_removed bigint")


def _first_kept(latest: str, keep: int) -> str:
    year, month = map(int, latest.split("-"))
    last = year * 12 + month - 1
    first = last - keep + 1
    return dt.date(first // 12, first % 12 + 1, 1).strftime("%Y-%m")


def retire_old_months(spark: SparkSession, tables: dict[str, str], folder: str, keep: int = 36) -> DataFrame:
    """Archive and remove all but the newest ``keep`` calendar months of each table.

    ``tables`` maps names to paths; months are counted back from the latest one of the first table.  A month whose archive
    fails the check stays.  One row per table and month: table_name, month, rows_before, archived_rows, rows_after.
    """
    if keep < 1:
        raise ValueError("at least one month has to stay")
    held = {name: listed_months(spark, path) for name, path in tables.items()}
    latest = max(filter(None, next(iter(held.values()))), default=None)
    report = []
    for name, path in tables.items():
        old = [m for m in held[name] if latest and m and m < _first_kept(latest, keep)]
        archived = {}
        if old:
            rows = read_table(spark, path).filter(F.col(MONTH).isin(old))
            write_archive(rows, f"{folder}/{name}")
            archived = intact_months(rows, f"{folder}/{name}")
            remove_months(spark, path, set(archived))
        report += [(name, m, n, archived.get(m, 0), n - archived.get(m, 0)) for m, n in held[name].items()]
    return spark.createDataFrame(report, "table_name string, month string, rows_before bigint, archived_rows bigint, rows_after bigint")


RETIRE_OLD_MONTHS_SQL = MONTHLY_SQL + """
, counts AS (SELECT 'orders' AS table_name, month, count(*) AS n FROM wide GROUP BY month
             UNION ALL SELECT 'returns', month, count(*) FROM rets GROUP BY month),
old AS (SELECT *, month < strftime((SELECT max(order_date) FROM wide) - INTERVAL 35 MONTH, '%Y-%m') AS gone FROM counts)
SELECT table_name, month, n AS rows_before, CASE WHEN gone THEN n ELSE 0 END AS archived_rows, CASE WHEN gone THEN 0 ELSE n END AS rows_after
FROM old"""
