"""Tables stored by month, with a published list of the months they hold.

Each month is a folder of Parquet files, and the newest list next to the table names the folders that count.  Removing a
month publishes a list without it: no data file is written or touched, and readers of the old list are not disturbed.
Files of removed months stay on disk until the storage's own clean-up takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.sources import sinks

MONTH = "month"
_LIST_SCHEMA = "version int, months array<struct<month: string, folder: string, row_count: bigint>>"


def _newest(spark: SparkSession, path: str):
    """Newest list: its version, and (month, folder, row_count) of each month."""
    return spark.read.schema(_LIST_SCHEMA).parquet(f"{path}-months").orderBy(F.desc("version")).first()


def _publish(spark: SparkSession, path: str, version: int, months: list) -> None:
    spark.createDataFrame([(version, months)], _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}-months")


def write_table(df: DataFrame, path: str, order: str = "order_id") -> DataFrame:
    """Write ``df`` by its month column to the new folder ``path``; returns the rows per month written.

    Adaptive execution sizes the write tasks from the data: small months are joined, busy ones split.
    """
    spark = df.sparkSession
    sinks.write_parquet(df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, order), path, partition_by=[MONTH])
    counts = [tuple(r) for r in month_counts(spark.read.schema(df.schema).parquet(path)).collect()]
    # A null month gets the folder that Spark names for it.
    _publish(spark, path, 1, [(month, f"{path}/{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}", rows) for month, rows in counts])
    return spark.createDataFrame(counts, "month string, row_count bigint")


def month_counts(table: DataFrame) -> DataFrame:
    return table.groupBy(MONTH).agg(F.count(F.lit(1)).alias("row_count")).orderBy(MONTH)


def listed_months(spark: SparkSession, path: str) -> dict[str | None, int]:
    """Rows of each month that the table holds."""
    return {m.month: m.row_count for m in _newest(spark, path).months}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The months on the newest list; filters on the month column choose their folders before anything is read."""
    folders = [m.folder for m in _newest(spark, path).months]
    if not folders:
        return spark.read.parquet(path).limit(0)
    return spark.read.option("basePath", path).parquet(*folders)


def remove_months(spark: SparkSession, path: str, months) -> int:
    """Take ``months`` off the table's list; returns the number of rows they held."""
    newest = _newest(spark, path)
    gone = [m for m in newest.months if m.month in months]
    if gone:
        _publish(spark, path, newest.version + 1, [m for m in newest.months if m.month not in months])
    return sum(m.row_count for m in gone)
