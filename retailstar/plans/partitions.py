"""The wide order-line table and returns by month: their rows, ranges of months, coverage and upkeep.

Readers filter on the 'yyyy-MM' month column, which Spark turns into partition pruning: only folders of the wanted
months are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.sources.month_tables import MONTH, month_counts, read_table


def month_text(d: F.Column) -> F.Column:
    return F.date_format(d, "yyyy-MM")


def wide_order_lines(src) -> DataFrame:
    """Current lines with their order (inner) and customer and product attributes (left)."""
    orders = src["retail_order"].select("order_id", "order_date", "order_priority", "customer_id")
    customers = src["retail_customer"].select("customer_id", "customer_name", "region")
    products = src["retail_product"].select("product_id", "product_name")
    lines = src["retail_order_line"].drop("tbl_last_dt")
    return (lines.join(orders, "order_id").join(customers, "customer_id", "left")
            .join(products, "product_id", "left")
            .withColumn(MONTH, month_text(F.col("order_date"))))


def dated_returns(src) -> DataFrame:
    """Current returns dated by their current order's date; returns without an order drop out."""
    orders = src["retail_order"].select("order_id", F.col("order_date").alias("return_date"))
    return (src["retail_return"].drop("tbl_last_dt").join(orders, "order_id")
            .withColumn(MONTH, month_text(F.col("return_date"))))


def read_months(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with order_date in [start, end], reading only the months that intersect the range."""
    table = read_table(spark, path)
    first, last = start.strftime("%Y-%m"), end.strftime("%Y-%m")
    return (table.filter((F.col(MONTH) >= first) & (F.col(MONTH) <= last))
            .filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end)))
            .select("order_id", "product_id", "order_date", "sales"))


def next_month(now) -> dt.date:
    d = now.date() if isinstance(now, dt.datetime) else now
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def partition_coverage(table: DataFrame, now, prefix: str = "orders") -> DataFrame:
    """One row per month from the earliest written month through the month after ``now``."""
    counts = month_counts(table)
    first = counts.agg(F.min(MONTH).alias("m"))
    # No months when the first one written lies after the month that follows ``now``.
    months = first.filter(F.col("m") <= F.lit(next_month(now).strftime("%Y-%m"))).select(F.explode(F.sequence(F.to_date(F.concat(F.col("m"), F.lit("-01"))),
                                               F.lit(next_month(now)), F.expr("INTERVAL 1 MONTH"))).alias("range_start"))
    return (months.withColumn(MONTH, month_text(F.col("range_start")))
            .join(counts, MONTH, "left")
            .select(F.concat(F.lit(prefix + "_"), F.date_format("range_start", "yyyy_MM")).alias("partition_name"),
                    "range_start", F.add_months("range_start", 1).alias("range_end"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("range_start"))


def partition_distribution(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and stored bytes per (table, month) partition.

    File sizes come from the ``_metadata`` column, counted once per file.
    """
    parts = []
    for name, table in tables.items():
        per_file = (table.select(MONTH, F.col("_metadata.file_path").alias("_file"),
                                 F.col("_metadata.file_size").alias("_size"))
                    .groupBy(MONTH, "_file").agg(F.count(F.lit(1)).alias("_rows"), F.first("_size").alias("_size")))
        parts.append(per_file.groupBy(MONTH)
                     .agg(F.sum("_rows").cast("bigint").alias("row_count"), F.sum("_size").cast("bigint").alias("size_bytes"))
                     .select(F.lit(name).alias("table_name"), MONTH, "row_count", "size_bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("size_mb", F.round(F.col("size_bytes") / F.lit(1048576.0), 2)).orderBy("table_name", MONTH)


def partition_health(distribution: DataFrame) -> DataFrame:
    """Per table: partition count, rows and stored MB, largest first."""
    return (distribution.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("partition_count"), F.sum("row_count").cast("bigint").alias("total_rows"),
                 F.round(F.sum("size_bytes") / F.lit(1048576.0), 2).alias("size_mb"))
            .orderBy(F.col("size_mb").desc(), "table_name"))


def partition_maintenance(tables: dict[str, DataFrame], now) -> DataFrame:
    """Per table: next month's partition name, months holding rows, rows, and gap months."""
    nxt = next_month(now).strftime("%Y-%m")
    parts = []
    for name, table in tables.items():
        counts = month_counts(table)
        span = counts.agg(F.count(F.lit(1)).alias("partition_count"), F.sum("row_count").cast("bigint").alias("total_rows"),
                          F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last"))
        months_between = F.months_between(F.to_date(F.concat(F.col("_last"), F.lit("-01"))),
                                          F.to_date(F.concat(F.col("_first"), F.lit("-01")))).cast("bigint") + 1
        parts.append(span.select(F.lit(name).alias("table_name"), F.lit(nxt).alias("next_partition"), "partition_count",
                                 "total_rows", F.coalesce(months_between - F.col("partition_count"), F.lit(0))
                                 .cast("bigint").alias("empty_months")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL

MONTHLY_SQL = """
WITH cur_order AS (SELECT * FROM retail_order
                   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tbl_last_dt DESC) = 1),
cur_line AS (SELECT * FROM retail_order_line
             QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY tbl_last_dt DESC) = 1),
cur_return AS (SELECT * FROM retail_return
               QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY tbl_last_dt DESC) = 1),
wide AS (SELECT l.order_id, l.product_id, l.sales, o.order_date, strftime(o.order_date, '%Y-%m') AS month
         FROM cur_line l JOIN cur_order o USING (order_id)),
rets AS (SELECT strftime(o.order_date, '%Y-%m') AS month FROM cur_return r JOIN cur_order o USING (order_id))"""

PARTITION_ORDERS_MONTHLY_SQL = MONTHLY_SQL + """
SELECT month, count(*) AS row_count FROM wide GROUP BY month ORDER BY month"""

PARTITION_RETURNS_MONTHLY_SQL = MONTHLY_SQL + """
SELECT month, count(*) AS row_count FROM rets GROUP BY month ORDER BY month"""

READ_MONTH_RANGE_SQL = MONTHLY_SQL + """
SELECT order_id, product_id, order_date, sales FROM wide
WHERE order_date BETWEEN DATE '2025-01-15' AND DATE '2025-03-10'"""

ARCHIVE_MONTH_SQL = MONTHLY_SQL + """
SELECT '2025-01' AS month, count(*) AS exported_rows FROM wide WHERE month = '2025-01'"""

DROP_MONTH_SQL = """
SELECT '2025-01' AS month, FALSE AS dropped, CAST(0 AS BIGINT) AS rows_removed"""

PARTITION_COVERAGE_SQL = MONTHLY_SQL + """
, counts AS (SELECT month, count(*) AS n FROM wide GROUP BY month),
months AS (SELECT CAST(unnest(generate_series(
             CAST((SELECT min(month) FROM counts) || '-01' AS DATE),
             CAST(date_trunc('month', (SELECT max(order_date) FROM retail_order)) + INTERVAL 1 MONTH AS DATE),
             INTERVAL 1 MONTH)) AS DATE) AS range_start)
SELECT 'orders_' || strftime(range_start, '%Y_%m') AS partition_name, range_start,
       CAST(range_start + INTERVAL 1 MONTH AS DATE) AS range_end, coalesce(c.n, 0) AS row_count
FROM months LEFT JOIN counts c ON c.month = strftime(range_start, '%Y-%m') ORDER BY range_start"""

PARTITION_MAINTENANCE_SQL = MONTHLY_SQL + """
, nxt AS (SELECT strftime(date_trunc('month', max(order_date)) + INTERVAL 1 MONTH, '%Y-%m') AS m FROM retail_order),
t AS (SELECT 'orders_wide' AS table_name, month FROM wide UNION ALL SELECT 'returns', month FROM rets),
s AS (SELECT table_name, count(DISTINCT month) AS pc, count(*) AS total, min(month) AS lo, max(month) AS hi
      FROM t GROUP BY table_name)
SELECT table_name, (SELECT m FROM nxt) AS next_partition, pc AS partition_count, total AS total_rows,
       CAST(datediff('month', CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE)) + 1 - pc AS BIGINT) AS empty_months
FROM s"""
