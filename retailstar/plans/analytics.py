"""Open-ended analytics over the star schema.

Ranked, windowed and parameterised questions that the fixed catalog only
hints at: top products per region, month-on-month growth, weekday sales, top
customers and their category mix, a category drill-down, all-lines return
views, a generic star query, caller SQL over masked views, a numeric summary
of any result, and keyword extraction and routing of logged questions.

Windows run over aggregated groups, never over raw fact rows without a
partition key; ranked top-n filters let Spark keep only n rows per partition
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.plans.masking import STORE_MANAGER, mask_for_role
from retailstar.functions.keywords import keyword_prefixes, keyword_set, keyword_vocabulary
from retailstar.functions.numeric import (
    count_pct, count_pct_sql, exact_mean_sql, money_pct, money_pct_sql, plain_decimal_text)
from retailstar.plans import catalog
from retailstar.plans.star import STAR_SQL


def _sales(dw):
    return catalog._sales(dw)


def _with_customer(dw):
    return catalog._with_customer(dw)


def weekday_number(d: F.Column) -> F.Column:
    """ISO weekday: 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def top_products_per_region(dw, n: int = 5) -> DataFrame:
    """The n most profitable product names in each region."""
    grouped = (_with_customer(dw).join(catalog._products(dw), "product_key")
               .groupBy("region", "product_name")
               .agg(F.sum("profit").alias("total_profit"), F.sum("sales").alias("total_sales")))
    rank = Window.partitionBy("region").orderBy(F.col("total_profit").desc_nulls_last(),
                                                F.col("product_name").asc_nulls_last())
    return (grouped.withColumn("profit_rank", F.row_number().over(rank))
            .filter(F.col("profit_rank") <= n)
            .orderBy(F.col("region").asc_nulls_first(), "profit_rank"))


def profit_growth_by_region(dw) -> DataFrame:
    """Month-on-month profit change per region over a gap-free month grid."""
    lines = (_with_customer(dw).join(catalog._dates(dw), "date_key")
             .withColumn("month_start", F.trunc("full_date", "month")))
    cells = lines.groupBy("region", "month_start").agg(F.sum("profit").alias("_profit"))
    span = lines.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    regions = lines.select("region").distinct()
    # Regions x months: bounded by the calendar span times the region count.
    grid = regions.crossJoin(F.broadcast(months))
    filled = (grid.join(cells, ["region", "month_start"], "left")
              .withColumn("profit", F.coalesce(F.col("_profit"), F.lit(0)).cast("decimal(22,2)")))
    prior = Window.partitionBy("region").orderBy("month_start")
    return (filled.withColumn("previous_profit", F.lag("profit").over(prior))
            .withColumn("profit_change", (F.col("profit") - F.col("previous_profit")).cast("decimal(23,2)"))
            .withColumn("growth_pct", money_pct(F.col("profit_change"), F.col("previous_profit")))
            .select("region", "month_start", "profit", "previous_profit", "profit_change", "growth_pct")
            .orderBy(F.col("region").asc_nulls_first(), "month_start"))


def sales_by_weekday(dw) -> DataFrame:
    """Lines, sales and mean line sales per weekday of shipping."""
    per_day = (_sales(dw).groupBy("date_key")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("sales").alias("_s"), F.count("sales").alias("_ns")))
    days = per_day.join(catalog._dates(dw), "date_key")
    return (days.groupBy(weekday_number(F.col("full_date")).alias("weekday_number"),
                         F.date_format("full_date", "EEEE").alias("weekday_name"))
            .agg(F.sum("_n").cast("bigint").alias("transaction_count"),
                 F.sum("_s").cast("decimal(22,2)").alias("total_sales"),
                 F.try_divide(F.sum("_s").cast("double"), F.sum("_ns")).alias("avg_transaction"))
            .orderBy("weekday_number"))


def _year_filter(sales: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return sales
    # A date-key range on the fact itself reaches the Parquet scan as a pushed filter.
    return sales.filter((F.col("date_key") >= year * 10000) & (F.col("date_key") < (year + 1) * 10000))


def top_customers(dw, n: int = 10, year: int | None = None) -> DataFrame:
    """The n highest-spending customers, with region and share of all sales in scope."""
    lines = _year_filter(_sales(dw), year).join(catalog._customers(dw), "customer_key")
    per = (lines.groupBy("customer_key", "customer_id", "customer_name", "region")
           .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count")))
    total = lines.agg(F.sum("sales").alias("_all"))
    return (per.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()).limit(n)
            .crossJoin(total)
            .withColumn("sales_share_pct", money_pct(F.col("total_sales"), F.col("_all")))
            .select("customer_id", "customer_name", "region", "total_sales", "line_count", "sales_share_pct")
            .orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()))


def top_customer_products(dw, n: int = 10) -> DataFrame:
    """Category mix of the top n customers: sales per category and share of their spend."""
    top = top_customers(dw, n).select("customer_id")
    keys = F.broadcast(catalog._customers(dw).select("customer_key", "customer_id")
                       .join(F.broadcast(top), "customer_id"))
    lines = _sales(dw).join(keys, "customer_key").join(catalog._products(dw), "product_key")
    per = (lines.groupBy("customer_id", "category_name")
           .agg(F.sum("sales").alias("category_sales"), F.sum("quantity").cast("bigint").alias("units")))
    spend = Window.partitionBy("customer_id")
    return (per.withColumn("_spend", F.sum("category_sales").over(spend))
            .withColumn("share_pct", money_pct(F.col("category_sales"), F.col("_spend")))
            .drop("_spend")
            .orderBy("customer_id", F.col("category_sales").desc(), F.col("category_name").asc_nulls_first()))


def category_drilldown(dw, orders: DataFrame, category: str = "Electronics") -> DataFrame:
    """Per product name in one category: revenue, units, profit, margin (1 place), top priority."""
    products = catalog._products(dw).filter(F.col("category_name") == category)
    lines = (dw["fact_sales"].select("product_key", "order_id", "sales", "quantity", "profit")
             .join(products.select("product_key", "product_name"), "product_key")
             .join(orders.select("order_id", "order_priority"), "order_id", "left"))
    return (lines.groupBy("product_name")
            .agg(F.sum("sales").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.sum("profit").alias("total_profit"), F.max("order_priority").alias("order_priority"))
            .withColumn("profit_margin_pct", money_pct(F.col("total_profit"), F.col("revenue"), 1))
            .select("product_name", "revenue", "units_sold", "total_profit", "profit_margin_pct", "order_priority")
            .orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_first()))


def returned_products_by_status(dw) -> DataFrame:
    """Return count and value per product and return status, over every line of a returned order."""
    returns = (dw["fact_return"].select("order_id", "return_key")
               .join(dw["dim_return"].select("return_key", "return_status"), "return_key"))
    lines = dw["fact_sales"].select("order_id", "product_key", "sales")
    return (returns.join(lines, "order_id").join(catalog._products(dw), "product_key")
            .groupBy("product_name", "category_name", "return_status")
            .agg(F.count(F.lit(1)).alias("return_count"), F.sum("sales").alias("returned_sales_value"))
            .orderBy(F.col("return_count").desc(), F.col("product_name").asc_nulls_first(),
                     F.col("category_name").asc_nulls_first(), F.col("return_status").asc_nulls_first()))


def sales_by_segment_region(dw) -> DataFrame:
    """Customers, lines, sales, profit and margin (1 place) per segment and region."""
    return (_with_customer(dw).groupBy("segment_name", "region")
            .agg(F.count_distinct("customer_key").alias("unique_customers"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
            .withColumn("profit_margin_pct", money_pct(F.col("total_profit"), F.col("total_sales"), 1))
            .orderBy(F.col("total_sales").desc(), F.col("segment_name").asc_nulls_first(),
                     F.col("region").asc_nulls_first()))


def recent_daily_sales(dw, since: dt.date) -> DataFrame:
    """Daily lines, sales and profit with weekday name, from ``since`` on."""
    since_key = int(since.strftime("%Y%m%d"))
    per_day = (_sales(dw).filter(F.col("date_key") >= since_key).groupBy("date_key")
               .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("sales").alias("daily_sales"),
                    F.sum("profit").alias("daily_profit")))
    return (per_day.join(catalog._dates(dw), "date_key")
            .select("full_date", F.date_format("full_date", "EEEE").alias("day_of_week"),
                    "transaction_count", "daily_sales", "daily_profit")
            .orderBy(F.col("full_date").desc()))


def last_sales_date(dw) -> dt.date | None:
    """The latest ship date with sales (one aggregate value)."""
    key = dw["fact_sales"].agg(F.max("date_key")).first()[0]
    return dt.datetime.strptime(str(key), "%Y%m%d").date() if key else None


def order_level_return_rate(dw) -> DataFrame:
    """Per category, the share of lines that belong to an order with any return."""
    return (catalog._with_product(dw).join(dw["fact_sales"].select("sales_key", "return_key"), "sales_key")
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count("return_key").alias("returned_lines"))
            .withColumn("return_rate_pct", count_pct(F.col("returned_lines"), F.col("total_lines")))
            .orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("category_name").asc_nulls_first()))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def result_insight(result: DataFrame) -> DataFrame:
    """Range, mean and row count of the first numeric column, with a one-line summary."""
    numeric = [f.name for f in result.schema.fields if isinstance(f.dataType, _NUMERIC)]
    money = T.DecimalType(22, 2)
    if not numeric:
        n = result.agg(F.count(F.lit(1)).alias("row_count"))
        return n.select(F.lit(None).cast(money).alias("min_value"), F.lit(None).cast(money).alias("max_value"),
                        F.lit(None).cast(money).alias("mean_value"), "row_count",
                        F.when(F.col("row_count") == 0, F.lit("No results found"))
                        .otherwise(F.format_string("Retrieved %d rows", F.col("row_count"))).alias("insight"))
    c = F.col(numeric[0]).cast(T.DecimalType(38, 10))
    agg = result.agg(F.min(c).alias("_min"), F.max(c).alias("_max"), F.sum(c).alias("_sum"),
                     F.count(c).alias("_nv"), F.count(F.lit(1)).alias("row_count"))
    low = F.round(F.col("_min"), 2).cast(money)
    high = F.round(F.col("_max"), 2).cast(money)
    mean = F.round(F.try_divide(F.col("_sum"), F.col("_nv")), 2).cast(money)
    text = F.format_string("Values range: %s to %s, avg: %s. Total rows: %d",
                           plain_decimal_text(low), plain_decimal_text(high), plain_decimal_text(mean),
                           F.col("row_count"))
    return agg.select(low.alias("min_value"), high.alias("max_value"), mean.alias("mean_value"), "row_count",
                      F.when(F.col("row_count") == 0, F.lit("No results found")).otherwise(text).alias("insight"))


# ---------------------------------------------------------------- generic star query

# Dimensions the sales fact may join, and the columns each one offers.
STAR_JOINS = {
    "dim_customer": ("customer_key", ("customer_id", "customer_name", "country", "state", "city",
                                      "postal_code", "region", "segment_name", "market")),
    "dim_product": ("product_key", ("product_id", "product_name", "subcategory_id", "subcategory_name",
                                    "category_id", "category_name")),
    "dim_date": ("date_key", ("full_date", "year", "month", "day")),
    "dim_return": ("return_key", ("return_id", "return_status", "return_region")),
    "fact_return": ("sales_key", ("linked_returns", "first_return_day", "last_return_day")),
}
_AGGREGATES = {"sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max}


def _joinable(dw, name: str) -> DataFrame:
    """A table as the sales fact may join it: the return fact has one row per line, however many returns link to it."""
    if name != "fact_return":
        return dw[name]
    return dw[name].filter("order_key > 0").groupBy(F.col("order_key").alias("sales_key")).agg(
        F.count("*").alias("linked_returns"), F.min("date_key").alias("first_return_day"), F.max("date_key").alias("last_return_day"))


def star_query(dw, by=(), measures=None, where=None, having=None, top=None, order=None,
               dims=()) -> DataFrame:
    """Any grouped sum, count, avg, min or max over the sales fact and its dimension joins.

    ``by``: grouping columns from the fact or the joinable dimensions.
    ``measures``: ``{alias: (aggregate, column)}``, column ``"*"`` for a row count.
    ``where`` / ``having``: Column conditions before and after grouping.
    ``top``: keep the first ``top`` rows of ``order`` (default: first measure, descending).
    Dimensions are joined for the columns in ``by`` and ``measures``; name in ``dims`` those that only
    ``where`` needs.  No join drops a line or counts it twice: values of a missing dimension row are null, and of the
    return fact a line has the number of returns that link to it and the first and last of their days.
    """
    measures = measures or {"total_sales": ("sum", "sales")}
    wanted = set(by) | {c for _, c in measures.values() if c != "*"}
    fact = dw["fact_sales"]
    df = fact
    for dim, (key, cols) in STAR_JOINS.items():
        cols = [c for c in cols if c not in df.columns]
        if dim in dims or wanted & set(cols):
            table = _joinable(dw, dim).select(key, *cols)
            df = df.join(F.broadcast(table) if dim == "dim_date" else table, key, "left")
    if where is not None:
        df = df.filter(where)
    aggs = []
    for alias, (fn, col) in measures.items():
        if fn not in _AGGREGATES:
            raise ValueError(f"unknown aggregate {fn!r}")
        target = F.lit(1) if col == "*" else F.col(col)
        aggs.append(_AGGREGATES[fn](target).alias(alias))
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if having is not None:
        out = out.filter(having)
    order = order or [F.col(next(iter(measures))).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in by]
    out = out.orderBy(*order)
    return out.limit(top) if top else out


def warehouse_sql(dw, text: str, role: str | None = STORE_MANAGER) -> DataFrame:
    """Run a caller's query over the warehouse tables, registered as temporary views.

    Unless another role is named, customers are masked before the query runs, so no alias or
    expression can reach raw names or postal codes.  The text stands in a subquery, so only
    queries run, and it cannot name files instead of tables.
    """
    spark = next(iter(dw.values())).sparkSession
    for name, df in dw.items():
        (mask_for_role(df, role) if name == "dim_customer" else df).createOrReplaceTempView(name)
    files = spark.conf.get("spark.sql.runSQLOnFiles")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    try:
        return spark.sql(f"SELECT * FROM (\n{text}\n)")
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", files)


# ---------------------------------------------------------------- questions

def question_keywords(conversations: DataFrame) -> DataFrame:
    """The business keyword set of each user turn."""
    return (conversations.filter(F.col("role") == "user")
            .select("conv_id", "turn", keyword_set(F.col("text")).alias("keywords")))


def question_templates(spark: SparkSession) -> DataFrame:
    """The catalog questions with their position and keyword set (a fixed 46-row table)."""
    rows = [(i, name, q) for i, (name, q) in enumerate(catalog.QUESTIONS)]
    df = spark.createDataFrame(rows, "position int, report string, question string")
    return df.select("position", "report", keyword_set(F.col("question")).alias("keywords"))


def route_questions(conversations: DataFrame) -> DataFrame:
    """Tag each user turn with the first catalog report whose keyword set is equal."""
    spark = conversations.sparkSession
    templates = (question_templates(spark).filter(F.size("keywords") > 0)
                 .groupBy("keywords").agg(F.min_by("report", "position").alias("report")))
    asked = question_keywords(conversations)
    return (asked.join(F.broadcast(templates), "keywords", "left")
            .select("conv_id", "turn", "report"))


# ---------------------------------------------------------------- reference SQL

SALES_BY_SEGMENT_REGION_SQL = STAR_SQL + f"""
SELECT segment_name, region, unique_customers, transaction_count, total_sales, total_profit,
       {money_pct_sql('total_profit', 'total_sales', 1)} AS profit_margin_pct
FROM (SELECT c.segment_name, c.region, count(DISTINCT s.customer_key) AS unique_customers, count(*) AS transaction_count,
             CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
      FROM fact_sales s JOIN dim_customer c USING (customer_key) GROUP BY c.segment_name, c.region)
ORDER BY total_sales DESC, segment_name NULLS FIRST, region NULLS FIRST"""

ORDER_LEVEL_RETURN_RATE_SQL = STAR_SQL + f"""
SELECT category_name, total_lines, returned_lines, {count_pct_sql('returned_lines', 'total_lines')} AS return_rate_pct
FROM (SELECT p.category_name, count(*) AS total_lines, count(s.return_key) AS returned_lines
      FROM fact_sales s JOIN dim_product p USING (product_key) GROUP BY p.category_name)
ORDER BY return_rate_pct DESC NULLS LAST, category_name NULLS FIRST"""

RETURNED_PRODUCTS_BY_STATUS_SQL = STAR_SQL + """
SELECT p.product_name, p.category_name, dr.return_status, count(*) AS return_count,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS returned_sales_value
FROM fact_return r JOIN fact_sales s ON s.order_id = r.order_id
JOIN dim_product p ON p.product_key = s.product_key JOIN dim_return dr ON dr.return_key = r.return_key
GROUP BY p.product_name, p.category_name, dr.return_status
ORDER BY return_count DESC, p.product_name NULLS FIRST, p.category_name NULLS FIRST, dr.return_status NULLS FIRST"""

SALES_BY_WEEKDAY_SQL = STAR_SQL + f"""
SELECT CAST(isodow(d.full_date) AS INTEGER) AS weekday_number, dayname(d.full_date) AS weekday_name,
       count(*) AS transaction_count, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
       {exact_mean_sql('s.sales')} AS avg_transaction
FROM fact_sales s JOIN dim_date d USING (date_key) GROUP BY 1, 2 ORDER BY 1"""

TOP_PRODUCTS_PER_REGION_SQL = STAR_SQL + """
SELECT region, product_name, total_profit, total_sales, CAST(profit_rank AS INTEGER) AS profit_rank FROM (
  SELECT c.region, p.product_name, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit,
         CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
         row_number() OVER (PARTITION BY c.region ORDER BY sum(s.profit) DESC NULLS LAST, p.product_name NULLS LAST)
           AS profit_rank
  FROM fact_sales s JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
  GROUP BY c.region, p.product_name)
WHERE profit_rank <= 5 ORDER BY region NULLS FIRST, profit_rank"""

TOP_CUSTOMERS_SQL = STAR_SQL + f"""
, per AS (SELECT c.customer_id, c.customer_name, c.region, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
                 count(*) AS line_count
          FROM fact_sales s JOIN dim_customer c USING (customer_key)
          GROUP BY c.customer_key, c.customer_id, c.customer_name, c.region)
SELECT customer_id, customer_name, region, total_sales, line_count,
       {money_pct_sql('total_sales', '(SELECT sum(total_sales) FROM per)')} AS sales_share_pct
FROM per ORDER BY total_sales DESC, customer_id LIMIT 10"""

PROFIT_GROWTH_BY_REGION_SQL = STAR_SQL + f"""
, lines AS (SELECT c.region, date_trunc('month', d.full_date)::DATE AS month_start, s.profit
            FROM fact_sales s JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)),
months AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
             AS month_start FROM lines),
grid AS (SELECT r.region, m.month_start FROM (SELECT DISTINCT region FROM lines) r CROSS JOIN months m),
cells AS (SELECT region, month_start, sum(profit) AS p FROM lines GROUP BY 1, 2),
filled AS (SELECT g.region, g.month_start, CAST(coalesce(c.p, 0) AS DECIMAL(22,2)) AS profit
           FROM grid g LEFT JOIN cells c ON c.region IS NOT DISTINCT FROM g.region AND c.month_start = g.month_start),
lagged AS (SELECT *, lag(profit) OVER (PARTITION BY region ORDER BY month_start) AS previous_profit FROM filled)
SELECT region, month_start, profit, previous_profit, CAST(profit - previous_profit AS DECIMAL(23,2)) AS profit_change,
       {money_pct_sql('profit - previous_profit', 'previous_profit')} AS growth_pct
FROM lagged ORDER BY region NULLS FIRST, month_start"""

CATEGORY_DRILLDOWN_SQL = STAR_SQL + f"""
SELECT product_name, revenue, units_sold, total_profit, {money_pct_sql('total_profit', 'revenue', 1)} AS profit_margin_pct,
       order_priority
FROM (SELECT p.product_name, CAST(sum(s.sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit, max(o.order_priority) AS order_priority
      FROM fact_sales s JOIN dim_product p USING (product_key) LEFT JOIN cur_order o ON o.order_id = s.order_id
      WHERE p.category_name = 'Electronics' GROUP BY p.product_name)
ORDER BY revenue DESC, product_name NULLS FIRST"""

RECENT_DAILY_SALES_SQL = STAR_SQL + """
, since AS (SELECT max(d.full_date) - INTERVAL 29 DAY AS d FROM fact_sales s JOIN dim_date d USING (date_key))
SELECT d.full_date, dayname(d.full_date) AS day_of_week, count(*) AS transaction_count,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS daily_sales, CAST(sum(s.profit) AS DECIMAL(22,2)) AS daily_profit
FROM fact_sales s JOIN dim_date d USING (date_key), since
WHERE d.full_date >= since.d GROUP BY d.full_date ORDER BY d.full_date DESC"""

TOP_CUSTOMER_PRODUCTS_SQL = STAR_SQL + f"""
, top AS (SELECT c.customer_id, c.customer_key FROM fact_sales s JOIN dim_customer c USING (customer_key)
          GROUP BY c.customer_key, c.customer_id ORDER BY sum(s.sales) DESC, c.customer_id LIMIT 10),
per AS (SELECT t.customer_id, p.category_name, CAST(sum(s.sales) AS DECIMAL(22,2)) AS category_sales,
               CAST(sum(s.quantity) AS BIGINT) AS units
        FROM fact_sales s JOIN top t USING (customer_key) JOIN dim_product p USING (product_key)
        GROUP BY t.customer_id, p.category_name)
SELECT customer_id, category_name, category_sales, units,
       {money_pct_sql('category_sales', 'sum(category_sales) OVER (PARTITION BY customer_id)')} AS share_pct
FROM per ORDER BY customer_id, category_sales DESC, category_name NULLS FIRST"""

RESULT_INSIGHT_SQL = STAR_SQL + """
, r AS (SELECT c.region, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales
        FROM fact_sales s JOIN dim_customer c USING (customer_key) GROUP BY c.region),
a AS (SELECT min(total_sales) AS lo, max(total_sales) AS hi,
             CAST(round(CAST(sum(total_sales) AS DECIMAL(38,10)) / count(total_sales), 2) AS DECIMAL(22,2)) AS mean,
             count(*) AS n FROM r)
SELECT lo AS min_value, hi AS max_value, mean AS mean_value, n AS row_count,
       CASE WHEN n = 0 THEN 'No results found'
            ELSE 'Values range: ' || CAST(lo AS VARCHAR) || ' to ' || CAST(hi AS VARCHAR) || ', avg: ' ||
                 CAST(mean AS VARCHAR) || '. Total rows: ' || CAST(n AS VARCHAR) END AS insight
FROM a"""

_VOCABULARY = ", ".join(f"'{w}'" for w in keyword_vocabulary())
_PREFIXES = ", ".join(f"'{w}'" for w in keyword_prefixes())

QUESTION_KEYWORDS_SQL = f"""
WITH words AS (
  SELECT conv_id, turn, unnest(string_split_regex(trim(regexp_replace(lower(text), '[?!''.,:;]', ' ', 'g')), '\\s+')) AS w
  FROM conversations WHERE role = 'user'),
kept AS (
  SELECT conv_id, turn, list_sort(list_distinct(list(w) FILTER (WHERE w IN ({_VOCABULARY})
           OR len(list_filter([{_PREFIXES}], lambda p: starts_with(w, p))) > 0))) AS keywords
  FROM words GROUP BY conv_id, turn)
SELECT c.conv_id, c.turn, coalesce(k.keywords, []::VARCHAR[]) AS keywords
FROM (SELECT conv_id, turn FROM conversations WHERE role = 'user') c
LEFT JOIN kept k ON k.conv_id = c.conv_id AND k.turn = c.turn"""
