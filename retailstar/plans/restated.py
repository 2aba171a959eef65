"""Months whose reported sales changed since the last successful warehouse run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.versions import STAMP


def restated_months(lines: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Sales per ship month as reported at ``watermark`` and as they are now.

    ``lines`` holds all captured versions.  Both states of a line come from one aggregate by line key,
    which combines before the shuffle.  Lines without a ship date form the null month.  A late line had no
    version at the watermark; a revised one had other sales or another month.
    """
    state = F.struct(F.date_format("ship_date", "yyyy-MM").alias("month"), "sales")
    until = F.when(F.col(STAMP) <= F.lit(watermark).cast(T.TimestampNTZType()), F.col(STAMP))
    keyed = lines.groupBy("order_id", "product_id").agg(F.max_by(state, until).alias("old"), F.max_by(state, STAMP).alias("new"))
    known = F.col("old").isNotNull()
    none, zero = F.lit(None).cast("decimal(12,2)"), F.lit(0)
    sides = F.array(
        F.struct(F.col("old.month").alias("month"), F.col("old.sales").alias("reported"), none.alias("present"),
                 zero.alias("late"), zero.alias("revised"), known.alias("counts")),
        F.struct(F.col("new.month").alias("month"), none.alias("reported"), F.col("new.sales").alias("present"),
                 (~known).cast("int").alias("late"), (known & ~F.col("old").eqNullSafe(F.col("new"))).cast("int").alias("revised"),
                 F.lit(True).alias("counts")))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")

    return keyed.select(F.inline(sides)).filter("counts").groupBy("month").agg(
        total("reported").alias("reported_sales"), total("present").alias("present_sales"),
        F.sum("late").alias("late_lines"), F.sum("revised").alias("revised_lines")) \
        .select("month", "reported_sales", "present_sales",
                (F.col("present_sales") - F.col("reported_sales")).cast("decimal(22,2)").alias("restated_by"), "late_lines", "revised_lines")


RESTATED_MONTHS_SQL = """
WITH mark AS (SELECT coalesce(max(run_timestamp), TIMESTAMP '1900-01-01') AS w FROM retail_etl_run_log WHERE upper(trim(status)) = 'SUCCESS'),
present AS (SELECT order_id, product_id, sales, strftime(ship_date, '%Y-%m') AS month FROM retail_order_line
            QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY tbl_last_dt DESC) = 1),
reported AS (SELECT order_id, product_id, sales, strftime(ship_date, '%Y-%m') AS month FROM retail_order_line, mark WHERE tbl_last_dt <= w
             QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY tbl_last_dt DESC) = 1),
sides AS (
  SELECT month, sales AS old_sales, NULL AS new_sales, 0 AS late, 0 AS revised FROM reported
  UNION ALL
  SELECT p.month, NULL, p.sales, CASE WHEN r.order_id IS NULL THEN 1 ELSE 0 END,
         CASE WHEN r.order_id IS NOT NULL AND (p.sales IS DISTINCT FROM r.sales OR p.month IS DISTINCT FROM r.month) THEN 1 ELSE 0 END
  FROM present p LEFT JOIN reported r ON r.order_id = p.order_id AND r.product_id = p.product_id)
SELECT month, CAST(coalesce(sum(old_sales), 0) AS DECIMAL(22,2)) AS reported_sales,
       CAST(coalesce(sum(new_sales), 0) AS DECIMAL(22,2)) AS present_sales,
       CAST(coalesce(sum(new_sales), 0) - coalesce(sum(old_sales), 0) AS DECIMAL(22,2)) AS restated_by,
       CAST(sum(late) AS BIGINT) AS late_lines, CAST(sum(revised) AS BIGINT) AS revised_lines
FROM sides GROUP BY month"""
