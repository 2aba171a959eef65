"""The report catalog: 46 business questions over the star schema.

Every report is ``name(dw) -> DataFrame`` where ``dw`` maps warehouse table
names to DataFrames.  "Orders" in these reports are order lines, as the
catalog has always counted them.  A return links to one line of its order
(``fact_return.order_key = fact_sales.sales_key``).  Sums of money stay
decimal; percentages are rounded half-up from exact values.

Joins run fact-first.  A return-linked report first reduces the return fact to
one row per linked line (how many returns point at it), so the sales fact is
joined to at most one row per line instead of multiplying rows and counting
distinct keys afterwards.  Reports that only need the calendar aggregate the
fact per date key first, which bounds the rows reaching the join by the number
of days.

Each report has a DuckDB statement, named ``<REPORT>_SQL``, that states the
same result over the source tables; tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.numeric import (
    cents, cents_sql, count_pct, count_pct_sql, exact_mean, exact_mean_sql, money_pct, money_pct_sql,
    money_quotient, money_quotient_sql, ratio, ratio_sql, rounded_mean, rounded_mean_sql, whole)
from retailstar.plans.star import STAR_SQL
from retailstar.sources.sinks import run_concurrently

# The catalog's questions in catalog order, each with the report that answers
# it.  The question texts are the catalog's own wording.
QUESTIONS = (
    ("product_categories", "Show all product categories"),
    ("regions", "What are the different regions?"),
    ("sales_by_region", "What's the total sales by region?"),
    ("sales_by_category", "Show me sales by product category"),
    ("margin_by_subcategory", "What's the profit margin by subcategory?"),
    ("top_products", "Top 10 products by revenue"),
    ("daily_sales", "What are the sales trends over time?"),
    ("monthly_sales", "Compare sales by month"),
    ("sales_by_day", "Which day of the week has the most sales?"),
    ("return_rate_by_region", "What's the return rate by region?"),
    ("returns_by_status", "Show me returns by status"),
    ("most_returned_products", "Which products are being returned most often?"),
    ("return_rate_by_category", "What's the return rate by product category?"),
    ("spending_by_region", "Show me customer spending by region"),
    ("margin_by_region", "Which region has the highest profit margin?"),
    ("geographic_distribution", "Show geographic sales distribution by region"),
    ("discount_impact", "How do discounts impact profit?"),
    ("shipping_by_region", "What's the average shipping cost by region?"),
    ("product_profit_by_region", "Show me the top 5 most profitable products by region"),
    ("top_margin_combinations", "Compare profitability: Products vs Categories vs Regions"),
    ("underperforming_products", "Identify underperforming products (low sales, high returns)"),
    ("sales_by_country", "Show sales by customer country"),
    ("top_cities", "Analyze customer spending by city"),
    ("sales_by_state", "Customer analysis by state and region"),
    ("quantity_by_category", "Show quantity sold by product category"),
    ("profit_by_subcategory", "Profit analysis by product and subcategory"),
    ("returns_by_status_region", "Return analysis by return status and region"),
    ("product_return_rate", "Which products have the highest return rate?"),
    ("shipping_margin_by_region", "Shipping cost impact on profitability by region"),
    ("shipping_by_category", "Compare shipping costs across product categories"),
    ("monthly_trends", "Monthly sales and profit trends"),
    ("sales_by_day_region", "Sales performance by day of week across regions"),
    ("total_revenue", "What is our total revenue?"),
    ("total_orders", "What is the total number of orders?"),
    ("average_order_value", "What is the average order value?"),
    ("data_date_range", "What date range is our data from?"),
    ("available_years", "What years are available in our database?"),
    ("latest_sales_date", "What is the most recent date with sales data?"),
    ("data_period", "What time period does our data cover?"),
    ("months_with_sales", "Show me all months with sales data"),
    ("year_date_range", "What date range do we have 2025 data for?"),
    ("year_sales_count", "Do we have 2014 data?"),
    ("year_sales_count", "Do we have 2020 data?"),
    ("year_sales_count", "Can you show me sales from 2014?"),
    ("system_overview", "What's available in the system?"),
    ("data_inventory", "Tell me about our current data in the system"),
)


# ---------------------------------------------------------------- join helpers

_SALES_MEASURES = ("sales_key", "customer_key", "product_key", "date_key", "sales", "quantity",
                   "discount", "profit", "shipping_cost")


def _sales(dw) -> DataFrame:
    return dw["fact_sales"].select(*_SALES_MEASURES)


def _customers(dw) -> DataFrame:
    return dw["dim_customer"].select("customer_key", "customer_name", "customer_id", "country",
                                     "state", "city", "region", "segment_name")


def _products(dw) -> DataFrame:
    return dw["dim_product"].select("product_key", "product_name", "subcategory_name",
                                    "category_name")


def _dates(dw) -> DataFrame:
    # The calendar holds one row per day of the sales period: its size is
    # bounded by the span of dates, not by the number of sales.
    return F.broadcast(dw["dim_date"].select("date_key", "full_date", "year", "month", "day"))


def _with_customer(dw) -> DataFrame:
    return _sales(dw).join(_customers(dw), "customer_key")


def _with_product(dw) -> DataFrame:
    return _sales(dw).join(_products(dw), "product_key")


def _with_date(dw) -> DataFrame:
    return _sales(dw).join(_dates(dw), "date_key")


def _return_links(dw) -> DataFrame:
    """Per linked sales line, how many returns point at it (order_key 0 links nothing)."""
    return (dw["fact_return"].filter(F.col("order_key") != 0)
            .groupBy(F.col("order_key").alias("sales_key"))
            .agg(F.count(F.lit(1)).alias("linked_returns")))


def _with_return_links(sales: DataFrame, dw) -> DataFrame:
    """Lines with their linked-return count; 0 when none.  ``_rows`` is the
    number of rows the line would give in a line-to-return left join."""
    linked = sales.join(_return_links(dw), "sales_key", "left")
    m = F.coalesce(F.col("linked_returns"), F.lit(0))
    return linked.withColumn("linked_returns", m).withColumn("_rows", F.greatest(m, F.lit(1)))


def _returns_with_lines(dw) -> DataFrame:
    """Returns joined to the one line each links to (inner: order_key 0 drops)."""
    returns = dw["fact_return"].select("return_fact_key", "order_key", "return_status",
                                       "return_region", F.col("customer_key").alias("return_customer_key"))
    lines = _sales(dw).withColumnRenamed("sales_key", "order_key")
    return returns.join(lines, "order_key")


def _n():
    return F.count(F.lit(1))


def _total(c: str):
    return F.sum(c)


# ---------------------------------------------------------------- reports

def product_categories(dw) -> DataFrame:
    """distinct product category names, nulls first."""
    return (dw["dim_product"].select("category_name").distinct()
            .orderBy(F.col("category_name").asc_nulls_first()))


def regions(dw) -> DataFrame:
    """distinct customer regions."""
    return dw["dim_customer"].select("region").distinct().orderBy(F.col("region").asc_nulls_first())


def sales_by_region(dw) -> DataFrame:
    """sales, line count and mean line sales per customer region."""
    return (_with_customer(dw).groupBy("region")
            .agg(_total("sales").alias("total_sales"), _n().alias("transaction_count"),
                 exact_mean(F.col("sales")).alias("avg_transaction"))
            .orderBy(F.col("total_sales").desc(), F.col("region").asc_nulls_first()))


def sales_by_category(dw) -> DataFrame:
    """sales, units and line count per product category."""
    return (_with_product(dw).groupBy("category_name")
            .agg(_total("sales").alias("total_sales"), F.sum("quantity").cast("bigint").alias("total_units"),
                 _n().alias("transaction_count"))
            .orderBy(F.col("total_sales").desc(), F.col("category_name").asc_nulls_first()))


def margin_by_subcategory(dw) -> DataFrame:
    """sales, profit and margin per subcategory."""
    return (_with_product(dw).groupBy("subcategory_name")
            .agg(_total("sales").alias("total_sales"), _total("profit").alias("total_profit"))
            .withColumn("profit_margin_pct", money_pct(F.col("total_profit"), F.col("total_sales")))
            .orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("subcategory_name").asc_nulls_first()))


def top_products(dw, n: int = 10) -> DataFrame:
    """the ten product names with the highest sales."""
    return (_with_product(dw).groupBy("product_name", "category_name")
            .agg(_total("sales").alias("total_sales"), F.sum("quantity").cast("bigint").alias("units_sold"),
                 _total("profit").alias("total_profit"))
            .orderBy(F.col("total_sales").desc(), F.col("product_name").asc_nulls_last(),
                     F.col("category_name").asc_nulls_last())
            .limit(n))


def daily_sales(dw) -> DataFrame:
    """sales, lines and profit per ship date, newest first."""
    per_day = (_sales(dw).groupBy("date_key")
               .agg(_total("sales").alias("daily_sales"), _n().alias("transaction_count"),
                    _total("profit").alias("daily_profit")))
    return (per_day.join(_dates(dw), "date_key")
            .select("full_date", "daily_sales", "transaction_count", "daily_profit")
            .orderBy(F.col("full_date").desc()))


def monthly_sales(dw) -> DataFrame:
    """sales, lines and mean line sales per shipping month, newest first."""
    return (_with_date(dw).groupBy("year", "month")
            .agg(_total("sales").alias("monthly_sales"), _n().alias("transaction_count"),
                 exact_mean(F.col("sales")).alias("avg_transaction"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def sales_by_day(dw) -> DataFrame:
    """lines, sales and mean per day of the month of shipping."""
    return (_with_date(dw).groupBy("day")
            .agg(_n().alias("transaction_count"), _total("sales").alias("total_sales"),
                 exact_mean(F.col("sales")).alias("avg_transaction"))
            .orderBy(F.col("total_sales").desc(), F.col("day")))


def _return_rate(dw, joined: DataFrame, group: str, returned_name: str) -> DataFrame:
    linked = _with_return_links(joined, dw)
    return (linked.groupBy(group)
            .agg(F.count_if(F.col("linked_returns") > 0).alias(returned_name),
                 _n().alias("total_orders"))
            .withColumn("return_rate_pct", count_pct(F.col(returned_name), F.col("total_orders")))
            .select(group, returned_name, "total_orders", "return_rate_pct")
            .orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col(group).asc_nulls_first()))


def return_rate_by_region(dw) -> DataFrame:
    """share of lines linked to a return, per region."""
    return _return_rate(dw, _with_customer(dw), "region", "total_returns")


def returns_by_status(dw) -> DataFrame:
    """returns, related lines and returned sales per return status."""
    return (_returns_with_lines(dw).groupBy("return_status")
            .agg(_n().alias("return_count"), F.count_distinct("order_key").alias("related_orders"),
                 _total("sales").alias("returned_sales_value"))
            .orderBy(F.col("return_count").desc(), F.col("return_status").asc_nulls_first()))


def most_returned_products(dw, n: int = 10) -> DataFrame:
    """the ten product names with the most returns."""
    return (_returns_with_lines(dw).join(_products(dw), "product_key")
            .groupBy("product_name", "category_name")
            .agg(_n().alias("return_count"), F.count_distinct("order_key").alias("related_orders"),
                 _total("sales").alias("returned_sales_value"))
            .orderBy(F.col("return_count").desc(), F.col("product_name").asc_nulls_last(),
                     F.col("category_name").asc_nulls_last())
            .limit(n))


def return_rate_by_category(dw) -> DataFrame:
    """share of lines linked to a return, per category."""
    return _return_rate(dw, _with_product(dw), "category_name", "return_count")


def spending_by_region(dw) -> DataFrame:
    """customers, sales, mean line sales and profit per region."""
    return (_with_customer(dw).groupBy("region")
            .agg(F.count_distinct("customer_key").alias("unique_customers"),
                 _total("sales").alias("total_sales"), exact_mean(F.col("sales")).alias("avg_transaction"),
                 _total("profit").alias("total_profit"))
            .orderBy(F.col("total_sales").desc(), F.col("region").asc_nulls_first()))


def margin_by_region(dw) -> DataFrame:
    """sales, profit and margin per region."""
    return (_with_customer(dw).groupBy("region")
            .agg(_total("sales").alias("total_sales"), _total("profit").alias("total_profit"))
            .withColumn("profit_margin_pct", money_pct(F.col("total_profit"), F.col("total_sales")))
            .orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("region").asc_nulls_first()))


def geographic_distribution(dw) -> DataFrame:
    """customers, lines and sales per region."""
    return (_with_customer(dw).groupBy("region")
            .agg(F.count_distinct("customer_key").alias("unique_customers"),
                 _n().alias("transaction_count"), _total("sales").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("region").asc_nulls_first()))


def discount_band(discount: F.Column) -> F.Column:
    """The catalog's discount bands; null and money-like discounts fall in the top band."""
    return (F.when(discount == 0, F.lit("No Discount"))
            .when(discount < 0.1, F.lit("0-10%"))
            .when(discount < 0.2, F.lit("10-20%"))
            .otherwise(F.lit("20%+")))


def discount_impact(dw) -> DataFrame:
    """lines, mean sales, mean profit and margin of the means per discount band."""
    agg = (_sales(dw).groupBy(discount_band(F.col("discount")).alias("discount_range"))
           .agg(_n().alias("order_count"), F.sum("sales").alias("_ss"), F.count("sales").alias("_ns"),
                F.sum("profit").alias("_sp"), F.count("profit").alias("_np")))
    margin = ratio(cents(F.col("_sp")) * whole(F.col("_ns")), cents(F.col("_ss")) * whole(F.col("_np")))
    return (agg.select("discount_range", "order_count",
                       F.try_divide(F.col("_ss").cast("double"), F.col("_ns")).alias("avg_sales"),
                       F.try_divide(F.col("_sp").cast("double"), F.col("_np")).alias("avg_profit"),
                       margin.alias("profit_margin_pct"))
            .orderBy("discount_range"))


def shipping_by_region(dw) -> DataFrame:
    """lines, mean and total shipping cost and mean profit per region."""
    return (_with_customer(dw).groupBy("region")
            .agg(_n().alias("order_count"), exact_mean(F.col("shipping_cost")).alias("avg_shipping_cost"),
                 _total("shipping_cost").alias("total_shipping_cost"),
                 exact_mean(F.col("profit")).alias("avg_profit"))
            .orderBy(F.col("avg_shipping_cost").desc_nulls_last(), F.col("region").asc_nulls_first()))


def product_profit_by_region(dw) -> DataFrame:
    """profit, sales and lines for every (region, product name), best first per region."""
    return (_with_customer(dw).join(_products(dw), "product_key")
            .groupBy("region", "product_name")
            .agg(_total("profit").alias("total_profit"), _total("sales").alias("total_sales"),
                 _n().alias("transaction_count"))
            .orderBy(F.col("region").asc_nulls_first(), F.col("total_profit").desc_nulls_last(),
                     F.col("product_name").asc_nulls_first()))


def top_margin_combinations(dw, n: int = 20) -> DataFrame:
    """the twenty (category, product, region) groups with the highest margin."""
    return (_with_product(dw).join(_customers(dw), "customer_key")
            .groupBy("category_name", "product_name", "region")
            .agg(_total("sales").alias("total_sales"), _total("profit").alias("total_profit"))
            .withColumn("margin_pct", money_pct(F.col("total_profit"), F.col("total_sales")))
            .orderBy(F.col("margin_pct").desc_nulls_last(), F.col("category_name").asc_nulls_last(),
                     F.col("product_name").asc_nulls_last(), F.col("region").asc_nulls_last())
            .limit(n))


def underperforming_products(dw) -> DataFrame:
    """lines, sales, returns, return rate and profit per product name."""
    linked = _with_return_links(_with_product(dw), dw)
    return (linked.groupBy("product_name", "category_name")
            .agg(_n().alias("total_orders"),
                 F.sum(F.col("sales") * F.col("_rows")).cast("decimal(22,2)").alias("total_sales"),
                 F.sum("linked_returns").cast("bigint").alias("return_count"),
                 F.count_if(F.col("linked_returns") > 0).alias("_returned"),
                 F.sum(F.col("profit") * F.col("_rows")).cast("decimal(22,2)").alias("total_profit"))
            .filter(F.col("total_orders") > 0)
            .withColumn("return_rate_pct", count_pct(F.col("_returned"), F.col("total_orders")))
            .select("product_name", "category_name", "total_orders", "total_sales", "return_count",
                    "return_rate_pct", "total_profit")
            .orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("total_sales").asc_nulls_last(),
                     F.col("product_name").asc_nulls_first(), F.col("category_name").asc_nulls_first()))


def sales_by_country(dw) -> DataFrame:
    """customers, lines, sales, units and mean line value per country."""
    return (_with_customer(dw).groupBy("country")
            .agg(F.count_distinct("customer_key").alias("unique_customers"),
                 _n().alias("transaction_count"), _total("sales").alias("total_sales"),
                 F.sum("quantity").cast("bigint").alias("units_sold"),
                 exact_mean(F.col("sales")).alias("avg_transaction_value"))
            .orderBy(F.col("total_sales").desc(), F.col("country").asc_nulls_first()))


def top_cities(dw, n: int = 20) -> DataFrame:
    """the twenty (city, country) pairs with the highest sales."""
    return (_with_customer(dw).filter(F.col("city").isNotNull())
            .groupBy("city", "country")
            .agg(F.count_distinct("customer_key").alias("unique_customers"),
                 _total("sales").alias("total_sales"), _total("profit").alias("total_profit"),
                 rounded_mean(F.col("sales")).alias("avg_order_value"))
            .orderBy(F.col("total_sales").desc(), F.col("city").asc_nulls_last(),
                     F.col("country").asc_nulls_last())
            .limit(n))


def sales_by_state(dw) -> DataFrame:
    """customers, sales, units and margin per (state, region)."""
    return (_with_customer(dw).groupBy("state", "region")
            .agg(F.count_distinct("customer_key").alias("unique_customers"),
                 _total("sales").alias("total_sales"), F.sum("quantity").cast("bigint").alias("total_units"),
                 _total("profit").alias("_profit"))
            .withColumn("profit_margin_pct", money_pct(F.col("_profit"), F.col("total_sales")))
            .drop("_profit")
            .orderBy(F.col("total_sales").desc(), F.col("state").asc_nulls_first(),
                     F.col("region").asc_nulls_first()))


def quantity_by_category(dw) -> DataFrame:
    """units, lines, mean units, sales and mean unit price per category."""
    return (_with_product(dw).groupBy("category_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_units"), _n().alias("transaction_count"),
                 exact_mean(F.col("quantity")).alias("avg_units_per_sale"),
                 _total("sales").alias("total_sales"))
            .withColumn("avg_price_per_unit", money_quotient(F.col("total_sales"), F.col("total_units")))
            .orderBy(F.col("total_units").desc(), F.col("category_name").asc_nulls_first()))


def profit_by_subcategory(dw) -> DataFrame:
    """lines, units, revenue, profit, margin and mean profit per (category, subcategory)."""
    return (_with_product(dw).groupBy("category_name", "subcategory_name")
            .agg(_n().alias("order_count"), F.sum("quantity").cast("bigint").alias("units_sold"),
                 _total("sales").alias("revenue"), _total("profit").alias("total_profit"),
                 rounded_mean(F.col("profit")).alias("avg_profit_per_order"))
            .withColumn("profit_margin_pct", money_pct(F.col("total_profit"), F.col("revenue")))
            .select("category_name", "subcategory_name", "order_count", "units_sold", "revenue",
                    "total_profit", "profit_margin_pct", "avg_profit_per_order")
            .orderBy(F.col("total_profit").desc_nulls_last(), F.col("category_name").asc_nulls_first(),
                     F.col("subcategory_name").asc_nulls_first()))


def returns_by_status_region(dw) -> DataFrame:
    """returns, affected customers, returned sales and lost profit per (status, region)."""
    return (_returns_with_lines(dw).groupBy("return_status", "return_region")
            .agg(_n().alias("return_count"),
                 F.count_distinct("return_customer_key").alias("affected_customers"),
                 _total("sales").alias("returned_sales_value"), _total("profit").alias("lost_profit"))
            .orderBy(F.col("return_count").desc(), F.col("return_status").asc_nulls_first(),
                     F.col("return_region").asc_nulls_first()))


def product_return_rate(dw) -> DataFrame:
    """per product name with returns: lines, returns, rate and revenue at risk."""
    linked = _with_return_links(_with_product(dw), dw)
    return (linked.groupBy("product_name", "category_name")
            .agg(_n().alias("total_sales"), F.sum("linked_returns").cast("bigint").alias("return_count"),
                 F.sum(F.col("sales") * F.col("_rows")).cast("decimal(22,2)").alias("revenue_at_risk"))
            .filter(F.col("return_count") > 0)
            .withColumn("return_rate_pct", count_pct(F.col("return_count"), F.col("total_sales")))
            .select("product_name", "category_name", "total_sales", "return_count", "return_rate_pct",
                    "revenue_at_risk")
            .orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
                     F.col("category_name").asc_nulls_first()))


def shipping_margin_by_region(dw) -> DataFrame:
    """shipping totals and margins per region; shipping is deducted again, as catalogued."""
    agg = (_with_customer(dw).groupBy("region")
           .agg(_n().alias("order_count"), _total("sales").alias("total_sales"),
                _total("shipping_cost").alias("total_shipping"),
                rounded_mean(F.col("shipping_cost")).alias("avg_shipping_cost"),
                _total("profit").alias("net_profit")))
    return (agg.withColumn("shipping_as_pct_of_sales", money_pct(F.col("total_shipping"), F.col("total_sales")))
            .withColumn("true_margin_pct",
                        money_pct(F.col("net_profit") - F.col("total_shipping"), F.col("total_sales")))
            .orderBy(F.col("shipping_as_pct_of_sales").desc_nulls_last(), F.col("region").asc_nulls_first()))


def shipping_by_category(dw) -> DataFrame:
    """shipments, shipping totals, sales and profit before and after shipping per category."""
    agg = (_with_product(dw).groupBy("category_name")
           .agg(_n().alias("shipment_count"), _total("shipping_cost").alias("total_shipping"),
                rounded_mean(F.col("shipping_cost")).alias("avg_shipping_per_order"),
                _total("sales").alias("sales_value"), _total("profit").alias("profit_before_shipping")))
    return (agg.withColumn("profit_after_shipping", F.col("profit_before_shipping") - F.col("total_shipping"))
            .orderBy(F.col("avg_shipping_per_order").desc_nulls_last(), F.col("category_name").asc_nulls_first()))


def monthly_trends(dw) -> DataFrame:
    """per shipping month: customers, lines, sales, units, profit, margin, mean; oldest first."""
    agg = (_with_date(dw).groupBy("year", "month")
           .agg(F.count_distinct("customer_key").alias("unique_customers"), _n().alias("transaction_count"),
                _total("sales").alias("monthly_sales"), F.sum("quantity").cast("bigint").alias("units_sold"),
                _total("profit").alias("monthly_profit"),
                exact_mean(F.col("sales")).alias("avg_transaction_value")))
    return (agg.withColumn("profit_margin_pct", money_pct(F.col("monthly_profit"), F.col("monthly_sales")))
            .select("year", "month", "unique_customers", "transaction_count", "monthly_sales", "units_sold",
                    "monthly_profit", "profit_margin_pct", "avg_transaction_value")
            .orderBy("year", "month"))


def sales_by_day_region(dw) -> DataFrame:
    """per day of month of shipping and region: lines, sales, units, mean and profit."""
    return (_with_customer(dw).join(_dates(dw), "date_key")
            .groupBy("day", "region")
            .agg(_n().alias("transaction_count"), _total("sales").alias("daily_sales"),
                 F.sum("quantity").cast("bigint").alias("units_sold"),
                 rounded_mean(F.col("sales")).alias("avg_transaction"),
                 _total("profit").alias("daily_profit"))
            .orderBy(F.col("day"), F.col("daily_sales").desc(), F.col("region").asc_nulls_first()))


def total_revenue(dw) -> DataFrame:
    """sum of sales over all lines."""
    return dw["fact_sales"].agg(F.sum("sales").alias("total_revenue"))


def total_orders(dw) -> DataFrame:
    """number of sales-fact lines (sales_key is unique, so a plain count)."""
    return dw["fact_sales"].agg(F.count("sales_key").alias("total_orders"))


def average_order_value(dw) -> DataFrame:
    """mean sales per line."""
    return dw["fact_sales"].agg(exact_mean(F.col("sales")).alias("average_order_value"))


def _days_with_sales(dw) -> DataFrame:
    """Calendar rows that have at least one line, with that day's line count."""
    per_day = dw["fact_sales"].groupBy("date_key").agg(_n().alias("_lines"))
    return per_day.join(_dates(dw), "date_key")


def data_date_range(dw) -> DataFrame:
    """first and last date with sales and the number of such dates."""
    return _days_with_sales(dw).agg(F.min("full_date").alias("earliest_date"),
                                    F.max("full_date").alias("latest_date"),
                                    _n().alias("total_days_with_data"))


def available_years(dw) -> DataFrame:
    """years with sales, newest first."""
    return (_days_with_sales(dw).select(F.col("year").alias("available_year")).distinct()
            .orderBy(F.col("available_year").desc()))


def latest_sales_date(dw) -> DataFrame:
    """most recent ship date with sales."""
    return _days_with_sales(dw).agg(F.max("full_date").alias("most_recent_sales_date"))


def data_period(dw) -> DataFrame:
    """first and last ship date and the days between them."""
    span = _days_with_sales(dw).agg(F.min("full_date").alias("start_date"), F.max("full_date").alias("end_date"))
    return span.withColumn("days_of_data", F.datediff("end_date", "start_date").cast("int"))


def months_with_sales(dw) -> DataFrame:
    """each shipping month with line count and revenue, newest first."""
    per_day = (dw["fact_sales"].groupBy("date_key")
               .agg(_n().alias("_lines"), F.sum("sales").alias("_sales")))
    return (per_day.join(_dates(dw), "date_key").groupBy("year", "month")
            .agg(F.sum("_lines").cast("bigint").alias("transaction_count"),
                 F.sum("_sales").cast("decimal(22,2)").alias("monthly_revenue"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def year_date_range(dw, year: int = 2025) -> DataFrame:
    """first and last ship date with sales within one year."""
    return (_days_with_sales(dw).filter(F.col("year") == year)
            .agg(F.min("full_date").alias("start_date"), F.max("full_date").alias("end_date")))


def year_sales_count(dw, year: int = 2020) -> DataFrame:
    """number of lines shipped in one year."""
    return (_days_with_sales(dw).filter(F.col("year") == year)
            .agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("sales_count")))


def _date_range_text(first: F.Column, last: F.Column) -> F.Column:
    return F.concat(F.date_format(first, "yyyy-MM-dd"), F.lit(" to "), F.date_format(last, "yyyy-MM-dd"))


def _label_rows(one_row: DataFrame, label_col: str, value_col: str, pairs) -> DataFrame:
    """Turn one aggregate row into labelled text rows, in the given order."""
    rows = F.array(*[F.struct(F.lit(label).alias(label_col), value.cast("string").alias(value_col))
                     for label, value in pairs])
    return one_row.select(F.inline(rows))


def system_overview(dw) -> DataFrame:
    """date range, lines, customers and products of the sales data, as text rows."""
    days = _days_with_sales(dw).agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
    counts = dw["fact_sales"].agg(F.count("sales_key").alias("lines"),
                                  F.count_distinct("customer_key").alias("customers"),
                                  F.count_distinct("product_key").alias("products"))
    return _label_rows(days.crossJoin(counts), "info_type", "info_value", [
        ("Date Range", _date_range_text(F.col("first"), F.col("last"))),
        ("Total Orders", F.col("lines")),
        ("Total Customers", F.col("customers")),
        ("Total Products", F.col("products"))])


def data_inventory(dw) -> DataFrame:
    """sales records, return records, customers, products and date range, as text rows."""
    days = _days_with_sales(dw).agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
    sales = dw["fact_sales"].agg(F.count("sales_key").alias("sales"))
    returns = dw["fact_return"].agg(F.count("return_fact_key").alias("returns"))
    customers = dw["dim_customer"].agg(F.count(F.lit(1)).alias("customers"))
    products = dw["dim_product"].agg(F.count(F.lit(1)).alias("products"))
    one = sales.crossJoin(returns).crossJoin(customers).crossJoin(products).crossJoin(days)
    return _label_rows(one, "metric", "value", [
        ("Sales Records", F.col("sales")),
        ("Return Records", F.col("returns")),
        ("Unique Customers", F.col("customers")),
        ("Unique Products", F.col("products")),
        ("Date Range", _date_range_text(F.col("first"), F.col("last")))])


REPORTS = {name: globals()[name] for name, _ in QUESTIONS}


def _summary(name: str, rows: DataFrame) -> DataFrame:
    """Row count of a report, and least, greatest and mean value of its first numeric column."""
    column = next((f.name for f in rows.schema if isinstance(f.dataType, T.NumericType)), None)
    value = (F.col(column) if column else F.lit(None)).cast("double")
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                    F.avg(value).alias("mean_value")) \
        .select(F.lit(name).alias("report"), "row_count", F.lit(column).cast("string").alias("value_column"),
                "min_value", "max_value", "mean_value")


def save_reports(warehouse: dict[str, DataFrame], root: str) -> DataFrame:
    """Save every report over ``warehouse`` as ``root/<report>`` and summarise each in one row."""
    def save(name):
        path = f"{root}/{name}"
        rows = REPORTS[name](warehouse)
        rows.write.parquet(path)
        return _summary(name, rows.sparkSession.read.schema(rows.schema).parquet(path))

    saved = run_concurrently({name: (lambda name=name: save(name)) for name in REPORTS})
    return reduce(DataFrame.unionByName, saved.values())


# ---------------------------------------------------------------- reference SQL

_SC = "fact_sales s JOIN dim_customer c ON c.customer_key = s.customer_key"
_SP = "fact_sales s JOIN dim_product p ON p.product_key = s.product_key"
_SD = "fact_sales s JOIN dim_date d ON d.date_key = s.date_key"
_LINKS = ("(SELECT order_key AS sales_key, count(*) AS m FROM fact_return WHERE order_key <> 0 "
          "GROUP BY order_key)")
_RS = "fact_return r JOIN fact_sales s ON s.sales_key = r.order_key"

PRODUCT_CATEGORIES_SQL = STAR_SQL + """
SELECT DISTINCT category_name FROM dim_product ORDER BY category_name NULLS FIRST"""

REGIONS_SQL = STAR_SQL + """
SELECT DISTINCT region FROM dim_customer ORDER BY region NULLS FIRST"""

SALES_BY_REGION_SQL = STAR_SQL + f"""
SELECT c.region, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, count(*) AS transaction_count,
       {exact_mean_sql('s.sales')} AS avg_transaction
FROM {_SC} GROUP BY c.region ORDER BY total_sales DESC, c.region NULLS FIRST"""

SALES_BY_CATEGORY_SQL = STAR_SQL + f"""
SELECT p.category_name, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(s.quantity) AS BIGINT) AS total_units, count(*) AS transaction_count
FROM {_SP} GROUP BY p.category_name ORDER BY total_sales DESC, p.category_name NULLS FIRST"""

MARGIN_BY_SUBCATEGORY_SQL = STAR_SQL + f"""
SELECT subcategory_name, total_sales, total_profit,
       {money_pct_sql('total_profit', 'total_sales')} AS profit_margin_pct
FROM (SELECT p.subcategory_name, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
      FROM {_SP} GROUP BY p.subcategory_name)
ORDER BY profit_margin_pct DESC NULLS LAST, subcategory_name NULLS FIRST"""

TOP_PRODUCTS_SQL = STAR_SQL + f"""
SELECT p.product_name, p.category_name, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(s.quantity) AS BIGINT) AS units_sold, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
FROM {_SP} GROUP BY p.product_name, p.category_name
ORDER BY total_sales DESC, p.product_name NULLS LAST, p.category_name NULLS LAST LIMIT 10"""

DAILY_SALES_SQL = STAR_SQL + f"""
SELECT d.full_date, CAST(sum(s.sales) AS DECIMAL(22,2)) AS daily_sales, count(*) AS transaction_count,
       CAST(sum(s.profit) AS DECIMAL(22,2)) AS daily_profit
FROM {_SD} GROUP BY d.full_date ORDER BY d.full_date DESC"""

MONTHLY_SALES_SQL = STAR_SQL + f"""
SELECT d.year, d.month, CAST(sum(s.sales) AS DECIMAL(22,2)) AS monthly_sales, count(*) AS transaction_count,
       {exact_mean_sql('s.sales')} AS avg_transaction
FROM {_SD} GROUP BY d.year, d.month ORDER BY d.year DESC, d.month DESC"""

SALES_BY_DAY_SQL = STAR_SQL + f"""
SELECT d.day, count(*) AS transaction_count, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
       {exact_mean_sql('s.sales')} AS avg_transaction
FROM {_SD} GROUP BY d.day ORDER BY total_sales DESC, d.day"""

RETURN_RATE_BY_REGION_SQL = STAR_SQL + f"""
SELECT region, total_returns, total_orders, {count_pct_sql('total_returns', 'total_orders')} AS return_rate_pct
FROM (SELECT c.region, count(DISTINCT CASE WHEN r.return_fact_key IS NOT NULL THEN s.sales_key END) AS total_returns,
             count(DISTINCT s.sales_key) AS total_orders
      FROM {_SC} LEFT JOIN fact_return r ON s.sales_key = r.order_key GROUP BY c.region)
ORDER BY return_rate_pct DESC NULLS LAST, region NULLS FIRST"""

RETURNS_BY_STATUS_SQL = STAR_SQL + f"""
SELECT r.return_status, count(DISTINCT r.return_fact_key) AS return_count,
       count(DISTINCT r.order_key) AS related_orders, CAST(sum(s.sales) AS DECIMAL(22,2)) AS returned_sales_value
FROM {_RS} GROUP BY r.return_status ORDER BY return_count DESC, r.return_status NULLS FIRST"""

MOST_RETURNED_PRODUCTS_SQL = STAR_SQL + f"""
SELECT p.product_name, p.category_name, count(DISTINCT r.return_fact_key) AS return_count,
       count(DISTINCT r.order_key) AS related_orders, CAST(sum(s.sales) AS DECIMAL(22,2)) AS returned_sales_value
FROM {_RS} JOIN dim_product p ON p.product_key = s.product_key
GROUP BY p.product_name, p.category_name
ORDER BY return_count DESC, p.product_name NULLS LAST, p.category_name NULLS LAST LIMIT 10"""

RETURN_RATE_BY_CATEGORY_SQL = STAR_SQL + f"""
SELECT category_name, return_count, total_orders, {count_pct_sql('return_count', 'total_orders')} AS return_rate_pct
FROM (SELECT p.category_name, count(DISTINCT CASE WHEN r.return_fact_key IS NOT NULL THEN s.sales_key END) AS return_count,
             count(DISTINCT s.sales_key) AS total_orders
      FROM {_SP} LEFT JOIN fact_return r ON s.sales_key = r.order_key GROUP BY p.category_name)
ORDER BY return_rate_pct DESC NULLS LAST, category_name NULLS FIRST"""

SPENDING_BY_REGION_SQL = STAR_SQL + f"""
SELECT c.region, count(DISTINCT s.customer_key) AS unique_customers, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
       {exact_mean_sql('s.sales')} AS avg_transaction, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
FROM {_SC} GROUP BY c.region ORDER BY total_sales DESC, c.region NULLS FIRST"""

MARGIN_BY_REGION_SQL = STAR_SQL + f"""
SELECT region, total_sales, total_profit, {money_pct_sql('total_profit', 'total_sales')} AS profit_margin_pct
FROM (SELECT c.region, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit FROM {_SC} GROUP BY c.region)
ORDER BY profit_margin_pct DESC NULLS LAST, region NULLS FIRST"""

GEOGRAPHIC_DISTRIBUTION_SQL = STAR_SQL + f"""
SELECT c.region, count(DISTINCT s.customer_key) AS unique_customers, count(*) AS transaction_count,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales
FROM {_SC} GROUP BY c.region ORDER BY total_sales DESC, c.region NULLS FIRST"""

DISCOUNT_IMPACT_SQL = STAR_SQL + f"""
SELECT discount_range, order_count, avg_sales, avg_profit,
       {ratio_sql(cents_sql('sp') + ' * np_s', cents_sql('ss') + ' * np_p')} AS profit_margin_pct
FROM (SELECT CASE WHEN discount = 0 THEN 'No Discount' WHEN discount < 0.1 THEN '0-10%'
                  WHEN discount < 0.2 THEN '10-20%' ELSE '20%+' END AS discount_range,
             count(*) AS order_count, {exact_mean_sql('sales')} AS avg_sales, {exact_mean_sql('profit')} AS avg_profit,
             sum(sales) AS ss, count(sales) AS np_s, sum(profit) AS sp, count(profit) AS np_p
      FROM fact_sales GROUP BY 1)
ORDER BY discount_range"""

SHIPPING_BY_REGION_SQL = STAR_SQL + f"""
SELECT c.region, count(*) AS order_count, {exact_mean_sql('s.shipping_cost')} AS avg_shipping_cost,
       CAST(sum(s.shipping_cost) AS DECIMAL(22,2)) AS total_shipping_cost, {exact_mean_sql('s.profit')} AS avg_profit
FROM {_SC} GROUP BY c.region ORDER BY avg_shipping_cost DESC NULLS LAST, c.region NULLS FIRST"""

PRODUCT_PROFIT_BY_REGION_SQL = STAR_SQL + f"""
SELECT c.region, p.product_name, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, count(*) AS transaction_count
FROM {_SC} JOIN dim_product p ON p.product_key = s.product_key
GROUP BY c.region, p.product_name ORDER BY c.region NULLS FIRST, total_profit DESC NULLS LAST, p.product_name NULLS FIRST"""

TOP_MARGIN_COMBINATIONS_SQL = STAR_SQL + f"""
SELECT category_name, product_name, region, total_sales, total_profit,
       {money_pct_sql('total_profit', 'total_sales')} AS margin_pct
FROM (SELECT p.category_name, p.product_name, c.region, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
      FROM {_SP} JOIN dim_customer c ON c.customer_key = s.customer_key
      GROUP BY p.category_name, p.product_name, c.region)
ORDER BY margin_pct DESC NULLS LAST, category_name NULLS LAST, product_name NULLS LAST, region NULLS LAST LIMIT 20"""

UNDERPERFORMING_PRODUCTS_SQL = STAR_SQL + f"""
SELECT product_name, category_name, total_orders, total_sales, return_count,
       {count_pct_sql('returned', 'total_orders')} AS return_rate_pct, total_profit
FROM (SELECT p.product_name, p.category_name, count(DISTINCT s.sales_key) AS total_orders,
             CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, count(DISTINCT r.return_fact_key) AS return_count,
             count(DISTINCT CASE WHEN r.return_fact_key IS NOT NULL THEN s.sales_key END) AS returned,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
      FROM fact_sales s LEFT JOIN fact_return r ON s.sales_key = r.order_key
      JOIN dim_product p ON p.product_key = s.product_key
      GROUP BY p.product_name, p.category_name HAVING count(DISTINCT s.sales_key) > 0)
ORDER BY return_rate_pct DESC NULLS LAST, total_sales NULLS LAST, product_name NULLS FIRST, category_name NULLS FIRST"""

SALES_BY_COUNTRY_SQL = STAR_SQL + f"""
SELECT c.country, count(DISTINCT s.customer_key) AS unique_customers, count(*) AS transaction_count,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
       {exact_mean_sql('s.sales')} AS avg_transaction_value
FROM {_SC} GROUP BY c.country ORDER BY total_sales DESC, c.country NULLS FIRST"""

TOP_CITIES_SQL = STAR_SQL + f"""
SELECT c.city, c.country, count(DISTINCT s.customer_key) AS unique_customers,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit,
       {rounded_mean_sql('s.sales')} AS avg_order_value
FROM {_SC} WHERE c.city IS NOT NULL GROUP BY c.city, c.country
ORDER BY total_sales DESC, c.city NULLS LAST, c.country NULLS LAST LIMIT 20"""

SALES_BY_STATE_SQL = STAR_SQL + f"""
SELECT state, region, unique_customers, total_sales, total_units,
       {money_pct_sql('total_profit', 'total_sales')} AS profit_margin_pct
FROM (SELECT c.state, c.region, count(DISTINCT s.customer_key) AS unique_customers,
             CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(s.quantity) AS BIGINT) AS total_units,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit
      FROM {_SC} GROUP BY c.state, c.region)
ORDER BY total_sales DESC, state NULLS FIRST, region NULLS FIRST"""

QUANTITY_BY_CATEGORY_SQL = STAR_SQL + f"""
SELECT category_name, total_units, transaction_count, avg_units_per_sale, total_sales,
       {money_quotient_sql('total_sales', 'total_units')} AS avg_price_per_unit
FROM (SELECT p.category_name, CAST(sum(s.quantity) AS BIGINT) AS total_units, count(*) AS transaction_count,
             {exact_mean_sql('s.quantity')} AS avg_units_per_sale, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales
      FROM {_SP} GROUP BY p.category_name)
ORDER BY total_units DESC, category_name NULLS FIRST"""

PROFIT_BY_SUBCATEGORY_SQL = STAR_SQL + f"""
SELECT category_name, subcategory_name, order_count, units_sold, revenue, total_profit,
       {money_pct_sql('total_profit', 'revenue')} AS profit_margin_pct, avg_profit_per_order
FROM (SELECT p.category_name, p.subcategory_name, count(*) AS order_count, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
             CAST(sum(s.sales) AS DECIMAL(22,2)) AS revenue, CAST(sum(s.profit) AS DECIMAL(22,2)) AS total_profit,
             {rounded_mean_sql('s.profit')} AS avg_profit_per_order
      FROM {_SP} GROUP BY p.category_name, p.subcategory_name)
ORDER BY total_profit DESC NULLS LAST, category_name NULLS FIRST, subcategory_name NULLS FIRST"""

RETURNS_BY_STATUS_REGION_SQL = STAR_SQL + f"""
SELECT r.return_status, r.return_region, count(DISTINCT r.return_fact_key) AS return_count,
       count(DISTINCT r.customer_key) AS affected_customers,
       CAST(sum(s.sales) AS DECIMAL(22,2)) AS returned_sales_value, CAST(sum(s.profit) AS DECIMAL(22,2)) AS lost_profit
FROM {_RS} GROUP BY r.return_status, r.return_region
ORDER BY return_count DESC, r.return_status NULLS FIRST, r.return_region NULLS FIRST"""

PRODUCT_RETURN_RATE_SQL = STAR_SQL + f"""
SELECT product_name, category_name, total_sales, return_count,
       {count_pct_sql('return_count', 'total_sales')} AS return_rate_pct, revenue_at_risk
FROM (SELECT p.product_name, p.category_name, count(DISTINCT s.sales_key) AS total_sales,
             count(DISTINCT r.return_fact_key) AS return_count, CAST(sum(s.sales) AS DECIMAL(22,2)) AS revenue_at_risk
      FROM fact_sales s LEFT JOIN fact_return r ON s.sales_key = r.order_key
      JOIN dim_product p ON p.product_key = s.product_key
      GROUP BY p.product_name, p.category_name HAVING count(DISTINCT r.return_fact_key) > 0)
ORDER BY return_rate_pct DESC NULLS LAST, product_name NULLS FIRST, category_name NULLS FIRST"""

SHIPPING_MARGIN_BY_REGION_SQL = STAR_SQL + f"""
SELECT region, order_count, total_sales, total_shipping, avg_shipping_cost, net_profit,
       {money_pct_sql('total_shipping', 'total_sales')} AS shipping_as_pct_of_sales,
       {money_pct_sql('net_profit - total_shipping', 'total_sales')} AS true_margin_pct
FROM (SELECT c.region, count(*) AS order_count, CAST(sum(s.sales) AS DECIMAL(22,2)) AS total_sales,
             CAST(sum(s.shipping_cost) AS DECIMAL(22,2)) AS total_shipping,
             {rounded_mean_sql('s.shipping_cost')} AS avg_shipping_cost,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS net_profit
      FROM {_SC} GROUP BY c.region)
ORDER BY shipping_as_pct_of_sales DESC NULLS LAST, region NULLS FIRST"""

SHIPPING_BY_CATEGORY_SQL = STAR_SQL + f"""
SELECT category_name, shipment_count, total_shipping, avg_shipping_per_order, sales_value, profit_before_shipping,
       CAST(profit_before_shipping - total_shipping AS DECIMAL(23,2)) AS profit_after_shipping
FROM (SELECT p.category_name, count(*) AS shipment_count, CAST(sum(s.shipping_cost) AS DECIMAL(22,2)) AS total_shipping,
             {rounded_mean_sql('s.shipping_cost')} AS avg_shipping_per_order,
             CAST(sum(s.sales) AS DECIMAL(22,2)) AS sales_value, CAST(sum(s.profit) AS DECIMAL(22,2)) AS profit_before_shipping
      FROM {_SP} GROUP BY p.category_name)
ORDER BY avg_shipping_per_order DESC NULLS LAST, category_name NULLS FIRST"""

MONTHLY_TRENDS_SQL = STAR_SQL + f"""
SELECT year, month, unique_customers, transaction_count, monthly_sales, units_sold, monthly_profit,
       {money_pct_sql('monthly_profit', 'monthly_sales')} AS profit_margin_pct, avg_transaction_value
FROM (SELECT d.year, d.month, count(DISTINCT s.customer_key) AS unique_customers, count(*) AS transaction_count,
             CAST(sum(s.sales) AS DECIMAL(22,2)) AS monthly_sales, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
             CAST(sum(s.profit) AS DECIMAL(22,2)) AS monthly_profit, {exact_mean_sql('s.sales')} AS avg_transaction_value
      FROM {_SD} GROUP BY d.year, d.month)
ORDER BY year, month"""

SALES_BY_DAY_REGION_SQL = STAR_SQL + f"""
SELECT d.day, c.region, count(*) AS transaction_count, CAST(sum(s.sales) AS DECIMAL(22,2)) AS daily_sales,
       CAST(sum(s.quantity) AS BIGINT) AS units_sold, {rounded_mean_sql('s.sales')} AS avg_transaction,
       CAST(sum(s.profit) AS DECIMAL(22,2)) AS daily_profit
FROM {_SC} JOIN dim_date d ON d.date_key = s.date_key
GROUP BY d.day, c.region ORDER BY d.day, daily_sales DESC, c.region NULLS FIRST"""

TOTAL_REVENUE_SQL = STAR_SQL + """
SELECT CAST(sum(sales) AS DECIMAL(22,2)) AS total_revenue FROM fact_sales"""

TOTAL_ORDERS_SQL = STAR_SQL + """
SELECT count(DISTINCT sales_key) AS total_orders FROM fact_sales"""

AVERAGE_ORDER_VALUE_SQL = STAR_SQL + f"""
SELECT {exact_mean_sql('sales')} AS average_order_value FROM fact_sales"""

_DAYS = "(SELECT * FROM dim_date WHERE date_key IN (SELECT date_key FROM fact_sales))"

DATA_DATE_RANGE_SQL = STAR_SQL + f"""
SELECT min(full_date) AS earliest_date, max(full_date) AS latest_date, count(*) AS total_days_with_data
FROM {_DAYS}"""

AVAILABLE_YEARS_SQL = STAR_SQL + f"""
SELECT DISTINCT year AS available_year FROM {_DAYS} ORDER BY available_year DESC"""

LATEST_SALES_DATE_SQL = STAR_SQL + """
SELECT max(d.full_date) AS most_recent_sales_date FROM fact_sales s JOIN dim_date d USING (date_key)"""

DATA_PERIOD_SQL = STAR_SQL + f"""
SELECT min(d.full_date) AS start_date, max(d.full_date) AS end_date,
       CAST(max(d.full_date) - min(d.full_date) AS INTEGER) AS days_of_data
FROM {_SD}"""

MONTHS_WITH_SALES_SQL = STAR_SQL + f"""
SELECT d.year, d.month, count(*) AS transaction_count, CAST(sum(s.sales) AS DECIMAL(22,2)) AS monthly_revenue
FROM {_SD} GROUP BY d.year, d.month ORDER BY d.year DESC, d.month DESC"""

YEAR_DATE_RANGE_SQL = STAR_SQL + f"""
SELECT min(d.full_date) AS start_date, max(d.full_date) AS end_date FROM {_SD} WHERE d.year = 2025"""

YEAR_SALES_COUNT_SQL = STAR_SQL + f"""
SELECT count(*) AS sales_count FROM {_SD} WHERE d.year = 2020"""

_RANGE_TEXT = "strftime(min(d.full_date), '%Y-%m-%d') || ' to ' || strftime(max(d.full_date), '%Y-%m-%d')"

SYSTEM_OVERVIEW_SQL = STAR_SQL + f"""
SELECT 'Date Range' AS info_type, (SELECT {_RANGE_TEXT} FROM {_SD}) AS info_value
UNION ALL SELECT 'Total Orders', CAST(count(DISTINCT sales_key) AS VARCHAR) FROM fact_sales
UNION ALL SELECT 'Total Customers', CAST(count(DISTINCT customer_key) AS VARCHAR) FROM fact_sales
UNION ALL SELECT 'Total Products', CAST(count(DISTINCT product_key) AS VARCHAR) FROM fact_sales"""

DATA_INVENTORY_SQL = STAR_SQL + f"""
SELECT 'Sales Records' AS metric, CAST(count(DISTINCT sales_key) AS VARCHAR) AS value FROM fact_sales
UNION ALL SELECT 'Return Records', CAST(count(DISTINCT return_fact_key) AS VARCHAR) FROM fact_return
UNION ALL SELECT 'Unique Customers', CAST(count(*) AS VARCHAR) FROM dim_customer
UNION ALL SELECT 'Unique Products', CAST(count(*) AS VARCHAR) FROM dim_product
UNION ALL SELECT 'Date Range', (SELECT {_RANGE_TEXT} FROM {_SD})"""

REFERENCE_SQL = {name: globals()[name.upper() + "_SQL"] for name in REPORTS}
