"""Star-schema transform: four dimensions and two facts from current source rows.

Surrogate keys are dense, 1..n in byte order of the natural key.  The fact
build joins lines to their order and latest return on ``order_id`` (a hot
order is split by adaptive skew handling), then looks up the dimensions.  Only the fixed-size reference tables and the calendar are
broadcast explicitly; for customer and product dimensions, whose size grows
with the data, adaptive execution broadcasts them only when their measured
size is under the threshold and otherwise runs a skew-aware sort-merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.keys import dense_keys

DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_return")
FACTS = ("fact_sales", "fact_return")
WAREHOUSE_TABLES = DIMENSIONS + FACTS

# Natural key of each warehouse table.
NATURAL_KEYS = {
    "dim_date": ("date_key",),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_return": ("return_id",),
    "fact_sales": ("order_id", "product_id"),
    "fact_return": ("order_id", "return_id"),
}

SURROGATE_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_return": "return_key",
    "fact_sales": "sales_key",
    "fact_return": "return_fact_key",
}

DEFAULT_FIRST_DAY = dt.date(2020, 1, 1)


def _stamp(now) -> F.Column:
    return F.lit(now).cast(T.TimestampNTZType())


def date_key(c: F.Column) -> F.Column:
    """yyyymmdd as an integer; null for a null date."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def dim_date(orders: DataFrame, lines: DataFrame, now, today: dt.date | None = None) -> DataFrame:
    """Every day from the earliest to the latest order or ship date.

    With no dated rows at all the calendar runs from 2020-01-01 to ``today``.
    The result is bounded by the calendar span, not by the data volume.
    """
    bounds = (orders.select(F.col("order_date").alias("d"))
              .unionByName(lines.select(F.col("ship_date").alias("d")))
              .agg(F.min("d").alias("first_day"), F.max("d").alias("last_day")))
    today = today or dt.date.today()
    bounds = bounds.select(
        F.coalesce("first_day", F.lit(DEFAULT_FIRST_DAY)).alias("first_day"),
        F.coalesce("last_day", F.when(F.col("first_day").isNull(), F.lit(today))).alias("last_day"))
    days = bounds.select(F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        _stamp(now).alias("created_at"),
        _stamp(now).alias("updated_at"))


def dim_date_extended(calendar_rows: DataFrame) -> DataFrame:
    """Calendar rows with quarter, English month name, ISO week and weekday name."""
    d = F.col("full_date")
    return calendar_rows.select(
        "date_key", "full_date", "year", "month", "day",
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "EEEE").alias("weekday_name"))


def customer_rows(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Customer attributes with the segment name looked up (null when unknown)."""
    seg = F.broadcast(segments.select("segment_id", "segment_name"))
    return (customers.join(seg, "segment_id", "left")
            .select("customer_id", "customer_name", "country", "state", "city", "postal_code",
                    "region", "segment_name", "market"))


def product_rows(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Product attributes with the subcategory and category flattened in."""
    sub = F.broadcast(subcategories.select("subcategory_id", "subcategory_name", "category_id"))
    cat = F.broadcast(categories.select("category_id", "category_name"))
    return (products.select("product_id", "product_name", "subcategory_id")
            .join(sub, "subcategory_id", "left")
            .join(cat, "category_id", "left")
            .select("product_id", "product_name", "subcategory_id", "subcategory_name",
                    "category_id", "category_name"))


def return_rows(returns: DataFrame) -> DataFrame:
    return returns.select("return_id", "return_status", "return_region")


def keyed_dimension(rows: DataFrame, name: str, now, start: int = 0) -> DataFrame:
    """Add the surrogate key and audit stamps to dimension rows."""
    key = SURROGATE_KEYS[name]
    natural = NATURAL_KEYS[name]
    keyed = dense_keys(rows, natural, key, start=start)
    cols = [key] + [c for c in rows.columns]
    return keyed.select(*cols, _stamp(now).alias("created_at"), _stamp(now).alias("updated_at"))


def dimension_builders(src: dict[str, DataFrame], now, today=None) -> dict:
    """One zero-argument builder per dimension; builders are independent of each other."""
    return {
        "dim_date": lambda: dim_date(src["retail_order"], src["retail_order_line"], now, today),
        "dim_customer": lambda: keyed_dimension(
            customer_rows(src["retail_customer"], src["retail_segment"]), "dim_customer", now),
        "dim_product": lambda: keyed_dimension(
            product_rows(src["retail_product"], src["retail_subcategory"], src["retail_category"]),
            "dim_product", now),
        "dim_return": lambda: keyed_dimension(return_rows(src["retail_return"]), "dim_return", now),
    }


def build_dimensions(src: dict[str, DataFrame], now, today=None) -> dict[str, DataFrame]:
    """The four dimensions from current source rows."""
    return {name: build() for name, build in dimension_builders(src, now, today).items()}


def latest_return_per_order(returns: DataFrame) -> DataFrame:
    """Per order, the return with the latest stamp (ties: greatest return_id), any status."""
    return (returns.groupBy("order_id")
            .agg(F.max_by("return_id", F.struct("tbl_last_dt", "return_id")).alias("return_id")))


def sales_rows(lines: DataFrame, orders: DataFrame, returns: DataFrame,
               dims: dict[str, DataFrame], keep=()) -> DataFrame:
    """Fact-sales rows before numbering: dimension links and measures per line, and the columns ``keep`` of ``lines``.

    Customer and return keys are put on the orders first.  So lines are joined by order and by product only, never by a
    customer with very many lines or by a return that most of them lack.
    """
    headers = orders.select("order_id", "customer_id").join(
        dims["dim_customer"].select("customer_id", "customer_key"), "customer_id", "left").select("order_id", "customer_key")
    returned = latest_return_per_order(returns).join(
        dims["dim_return"].select("return_id", "return_key"), "return_id", "left").select("order_id", "return_key")
    return (lines.join(headers, "order_id", "left").join(returned, "order_id", "left")
            .join(dims["dim_product"].select("product_id", "product_key"), "product_id", "left")
            .select("order_id", "product_id", "customer_key", "product_key",
                    date_key(F.col("ship_date")).alias("date_key"), "return_key",
                    "sales", "quantity", "discount", "profit", "shipping_cost", *keep))


FACT_SALES_COLUMNS = ("sales_key", "customer_key", "product_key", "date_key", "return_key",
                      "sales", "quantity", "discount", "profit", "shipping_cost",
                      "order_id", "product_id", "created_at", "updated_at")

FACT_RETURN_COLUMNS = ("return_fact_key", "return_key", "customer_key", "order_key", "date_key",
                       "return_status", "return_region", "order_id", "return_id",
                       "created_at", "updated_at")


def fact_sales(lines, orders, returns, dims, now, start: int = 0) -> DataFrame:
    rows = sales_rows(lines, orders, returns, dims)
    keyed = dense_keys(rows, ("order_id", "product_id"), "sales_key", start=start)
    return keyed.select(*FACT_SALES_COLUMNS[:-2], _stamp(now).alias("created_at"),
                        _stamp(now).alias("updated_at"))


def first_line_keys(sales: DataFrame) -> DataFrame:
    """Per order, the sales_key of its line with the smallest product_id.

    After a full build that is also the order's smallest key, but lines added
    later by a refresh get keys after the table's maximum, so the line is
    chosen by product_id explicitly.
    """
    return sales.groupBy("order_id").agg(F.min_by("sales_key", "product_id").alias("order_key"))


def return_fact_rows(returns, orders, dims, sales) -> DataFrame:
    headers = orders.select("order_id", "customer_id", "order_date")
    customers = dims["dim_customer"].select("customer_id", "customer_key")
    rets = dims["dim_return"].select("return_id", "return_key")
    # Most orders have no return; their lines need no shuffle.
    returned = sales.join(returns.select("order_id"), "order_id", "left_semi")
    return (returns.select("return_id", "order_id", "return_status", "return_region")
            .join(headers, "order_id", "left")
            .join(first_line_keys(returned), "order_id", "left")
            .join(customers, "customer_id", "left")
            .join(rets, "return_id", "inner")
            .select(F.col("return_key").alias("return_fact_key"), "return_key", "customer_key",
                    F.coalesce("order_key", F.lit(0).cast("bigint")).alias("order_key"),
                    date_key(F.col("order_date")).alias("date_key"),
                    "return_status", "return_region", "order_id", "return_id"))


def fact_return(returns, orders, dims, sales, now) -> DataFrame:
    return return_fact_rows(returns, orders, dims, sales).select(
        *FACT_RETURN_COLUMNS[:-2], _stamp(now).alias("created_at"), _stamp(now).alias("updated_at"))


# The star build as DuckDB SQL over the source tables registered as views under
# their own names: a WITH prefix that report checks extend with a final SELECT.
STAR_SQL = """
WITH
cur_customer AS (
  SELECT * FROM retail_customer
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tbl_last_dt DESC) = 1),
cur_product AS (
  SELECT * FROM retail_product
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY tbl_last_dt DESC) = 1),
cur_order AS (
  SELECT * FROM retail_order
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tbl_last_dt DESC) = 1),
cur_line AS (
  SELECT * FROM retail_order_line
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY tbl_last_dt DESC) = 1),
cur_return AS (
  SELECT * FROM retail_return
  QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY tbl_last_dt DESC) = 1),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key, c.customer_id, c.customer_name,
         c.country, c.state, c.city, c.postal_code, c.region, s.segment_name, c.market
  FROM cur_customer c LEFT JOIN retail_segment s ON s.segment_id = c.segment_id),
dim_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.product_name,
         p.subcategory_id, sc.subcategory_name, sc.category_id, cat.category_name
  FROM cur_product p
  LEFT JOIN retail_subcategory sc ON sc.subcategory_id = p.subcategory_id
  LEFT JOIN retail_category cat ON cat.category_id = sc.category_id),
dim_return AS (
  SELECT row_number() OVER (ORDER BY return_id) AS return_key, return_id, return_status, return_region
  FROM cur_return),
date_bounds AS (
  SELECT min(d) AS first_day, max(d) AS last_day FROM (
    SELECT order_date AS d FROM cur_order UNION ALL SELECT ship_date AS d FROM cur_line)),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day
  FROM (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d
        FROM date_bounds WHERE first_day IS NOT NULL)),
latest_return AS (
  SELECT order_id, return_id FROM cur_return
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tbl_last_dt DESC, return_id DESC) = 1),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY l.order_id, l.product_id) AS sales_key,
         dc.customer_key, dp.product_key,
         CAST(strftime(l.ship_date, '%Y%m%d') AS INTEGER) AS date_key,
         dr.return_key, l.sales, l.quantity, l.discount, l.profit, l.shipping_cost,
         l.order_id, l.product_id
  FROM cur_line l
  LEFT JOIN cur_order o ON o.order_id = l.order_id
  LEFT JOIN dim_customer dc ON dc.customer_id = o.customer_id
  LEFT JOIN dim_product dp ON dp.product_id = l.product_id
  LEFT JOIN latest_return lr ON lr.order_id = l.order_id
  LEFT JOIN dim_return dr ON dr.return_id = lr.return_id),
first_line AS (
  SELECT order_id, min(sales_key) AS order_key FROM fact_sales GROUP BY order_id),
fact_return AS (
  SELECT dr.return_key AS return_fact_key, dr.return_key, dc.customer_key,
         coalesce(fl.order_key, 0) AS order_key,
         CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
         r.return_status, r.return_region, r.order_id, r.return_id
  FROM cur_return r
  JOIN dim_return dr ON dr.return_id = r.return_id
  LEFT JOIN cur_order o ON o.order_id = r.order_id
  LEFT JOIN dim_customer dc ON dc.customer_id = o.customer_id
  LEFT JOIN first_line fl ON fl.order_id = r.order_id)
"""
