"""How many customers won in each month keep buying in later months, and what they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.numeric import count_pct, count_pct_sql
from retailstar.plans.star import STAR_SQL


def _months(date) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def customer_retention(src: dict[str, DataFrame]) -> DataFrame:
    """One row per cohort month and month since, from 0 to the latest month with an order, without gaps.

    A cohort holds the customers whose first order falls in its month.  Orders of unknown customers and lines without an order
    are left out.  Lines are summed per order and then per customer and month before customers are looked up, so a customer
    with very many orders is one row per month by then.
    """
    spent = src["retail_order_line"].groupBy("order_id").agg(F.sum("sales").alias("sales"))
    monthly = src["retail_order"].select("order_id", "customer_id", _months("order_date").alias("month")) \
        .filter("month IS NOT NULL").join(spent, "order_id", "left") \
        .groupBy("customer_id", "month").agg(F.sum("sales").alias("sales")) \
        .join(src["retail_customer"].select("customer_id"), "customer_id", "left_semi")
    won = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    cells = monthly.join(won, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("sales").alias("sales"))
    # From here on there is at most one row per pair of months.
    last = cells.agg(F.max("month").alias("last"))
    grid = cells.filter("month = cohort").select("cohort", F.col("active").alias("customers")).join(F.broadcast(last)) \
        .withColumn("month", F.explode(F.sequence("cohort", "last")))
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        F.col("customers").alias("cohort_customers"), active.alias("active_customers"),
        F.coalesce("sales", F.lit(0)).cast("decimal(22,2)").alias("sales"),
        count_pct(active, F.col("customers")).cast("decimal(5,2)").alias("retention_pct"))


CUSTOMER_RETENTION_SQL = STAR_SQL + f"""
, spent AS (SELECT order_id, sum(sales) AS sales FROM cur_line GROUP BY order_id),
bought AS (SELECT customer_id, order_id, date_trunc('month', order_date) AS m FROM cur_order SEMI JOIN cur_customer USING (customer_id)
           WHERE order_date IS NOT NULL),
won AS (SELECT customer_id, min(m) AS cohort FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM won GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM bought)) + 1)) AS since FROM sizes),
cells AS (SELECT cohort, date_diff('month', cohort, m) AS since, count(DISTINCT customer_id) AS active, sum(sales) AS sales
          FROM bought JOIN won USING (customer_id) LEFT JOIN spent USING (order_id) GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.since AS INTEGER) AS months_since, g.n AS cohort_customers,
       coalesce(active, 0) AS active_customers, CAST(coalesce(sales, 0) AS DECIMAL(22,2)) AS sales,
       CAST({count_pct_sql('coalesce(active, 0)', 'g.n')} AS DECIMAL(5,2)) AS retention_pct
FROM grid g LEFT JOIN cells c ON c.cohort = g.cohort AND c.since = g.since"""
