"""Runnable jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the source tables as ``<name>.parquet``.  Reports run over
the warehouse built from that folder (built once per session and stored under
the shared checkpoint folder); jobs that write tables write them to a new
folder there and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import session as sess
from retailstar.functions import masks
from retailstar.plans import (
    analytics, archives, audit, catalog, dashboards, form_entries, held_rows, ingest, partitions, quality, restated, retention, runlog,
    stored_warehouse, upload_loads,
)
from retailstar.plans import masking as masking_plans
from retailstar.plans import star as star_plans
from retailstar.plans import warehouse
from retailstar.plans.warehouse import shared_warehouse
from retailstar.sources import month_tables, sinks
from retailstar.sources.tables import CHANGE_KEYS, REFERENCE_TABLES, read_sources, read_table, snapshot_extract


def _report(name: str):
    report = catalog.REPORTS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(shared_warehouse(spark, source_dir))

    job.__name__ = name
    job.__doc__ = f"{report.__doc__.strip()} Runs over the warehouse built from ``source_dir``."
    return job


product_categories = _report("product_categories")
regions = _report("regions")
sales_by_region = _report("sales_by_region")
sales_by_category = _report("sales_by_category")
margin_by_subcategory = _report("margin_by_subcategory")
top_products = _report("top_products")
daily_sales = _report("daily_sales")
monthly_sales = _report("monthly_sales")
sales_by_day = _report("sales_by_day")
return_rate_by_region = _report("return_rate_by_region")
returns_by_status = _report("returns_by_status")
most_returned_products = _report("most_returned_products")
return_rate_by_category = _report("return_rate_by_category")
spending_by_region = _report("spending_by_region")
margin_by_region = _report("margin_by_region")
geographic_distribution = _report("geographic_distribution")
discount_impact = _report("discount_impact")
shipping_by_region = _report("shipping_by_region")
product_profit_by_region = _report("product_profit_by_region")
top_margin_combinations = _report("top_margin_combinations")
underperforming_products = _report("underperforming_products")
sales_by_country = _report("sales_by_country")
top_cities = _report("top_cities")
sales_by_state = _report("sales_by_state")
quantity_by_category = _report("quantity_by_category")
profit_by_subcategory = _report("profit_by_subcategory")
returns_by_status_region = _report("returns_by_status_region")
product_return_rate = _report("product_return_rate")
shipping_margin_by_region = _report("shipping_margin_by_region")
shipping_by_category = _report("shipping_by_category")
monthly_trends = _report("monthly_trends")
sales_by_day_region = _report("sales_by_day_region")
total_revenue = _report("total_revenue")
total_orders = _report("total_orders")
average_order_value = _report("average_order_value")
data_date_range = _report("data_date_range")
available_years = _report("available_years")
latest_sales_date = _report("latest_sales_date")
data_period = _report("data_period")
months_with_sales = _report("months_with_sales")
year_date_range = _report("year_date_range")
year_sales_count = _report("year_sales_count")
system_overview = _report("system_overview")
data_inventory = _report("data_inventory")



# ---------------------------------------------------------------- helpers

def _current(spark: SparkSession, source_dir: str, until=None) -> dict[str, DataFrame]:
    return snapshot_extract(spark, source_dir, until)


def _latest_stamp(spark: SparkSession, source_dir: str, tables=("retail_order", "retail_order_line",
                                                                 "retail_return")) -> dt.datetime:
    """The latest change stamp of the given tables (a one-value aggregate per table)."""
    stamps = [read_table(spark, source_dir, t).agg(F.max("tbl_last_dt")).first()[0] for t in tables]
    return max(s for s in stamps if s is not None)


def _latest_order_date(spark: SparkSession, source_dir: str) -> dt.date:
    return read_table(spark, source_dir, "retail_order").agg(F.max("order_date")).first()[0]


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- star tables

def full_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the six-table warehouse from current source rows, log the run, return row counts."""
    root = sess.run_dir(spark, "full-build")
    return warehouse.full_star_build(spark, source_dir, root)


def star_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact as built, with natural links: customer id, product known, return id."""
    dw = shared_warehouse(spark, source_dir)
    return (dw["fact_sales"]
            .join(dw["dim_customer"].select("customer_key", "customer_id"), "customer_key", "left")
            .join(dw["dim_return"].select("return_key", "return_id"), "return_key", "left")
            .select("order_id", "product_id", "sales_key", "customer_id",
                    F.col("product_key").isNotNull().alias("product_known"), "date_key", "return_id",
                    "quantity", "sales", "discount", "profit", "shipping_cost"))


def star_return_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The return fact as built, with the linked line's product id and the customer id."""
    dw = shared_warehouse(spark, source_dir)
    linked = dw["fact_sales"].select(F.col("sales_key").alias("order_key"), F.col("product_id").alias("linked_product_id"))
    return (dw["fact_return"]
            .join(linked, "order_key", "left")
            .join(dw["dim_customer"].select("customer_key", "customer_id"), "customer_key", "left")
            .select("return_id", "return_fact_key", "order_id", "linked_product_id", "order_key", "customer_id",
                    "date_key", "return_status", "return_region"))


def star_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as built."""
    return shared_warehouse(spark, source_dir)["dim_customer"].select(
        "customer_key", "customer_id", "customer_name", "country", "state", "city", "postal_code", "region",
        "segment_name", "market")


def star_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension as built."""
    return shared_warehouse(spark, source_dir)["dim_product"].select(
        "product_key", "product_id", "product_name", "subcategory_id", "subcategory_name", "category_id",
        "category_name")


def dim_date_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the sales period with quarter, month name, ISO week and weekday name."""
    return star_plans.dim_date_extended(shared_warehouse(spark, source_dir)["dim_date"])


def source_snapshot_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current state of each change-extract table; count keys and distinct versions."""
    root = sess.run_dir(spark, "snapshot")
    versions = read_sources(spark, source_dir, tuple(CHANGE_KEYS))
    current = snapshot_extract(spark, source_dir)
    parts = []
    for name in CHANGE_KEYS:
        written = _write_and_read(current[name], f"{root}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).alias("record_count"))
                     .crossJoin(versions[name].distinct().agg(F.count(F.lit(1)).alias("version_rows")))
                     .select(F.lit(name).alias("table_name"), "record_count", "version_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row count of every source table (reference tables: all rows)."""
    current = _current(spark, source_dir)
    return quality.record_counts({n: current[n] for n in REFERENCE_TABLES + tuple(CHANGE_KEYS)})


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys against warehouse rows for customers, products, lines and returns."""
    return quality.reconcile_counts(_current(spark, source_dir), shared_warehouse(spark, source_dir))


# ---------------------------------------------------------------- dashboards

def manager_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row manager dashboard."""
    return dashboards.manager_kpis(shared_warehouse(spark, source_dir))


def region_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer region, largest first."""
    return dashboards.region_panel(shared_warehouse(spark, source_dir))


def category_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and share of sales per category."""
    return dashboards.category_panel(shared_warehouse(spark, source_dir))


def associate_kpis(spark: SparkSession, source_dir: str, today: dt.date | None = None) -> DataFrame:
    """One-row associate dashboard; ``today`` defaults to the latest order date in the data."""
    return dashboards.associate_kpis(_current(spark, source_dir), today or _latest_order_date(spark, source_dir))


def recent_orders(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """The n latest orders with customer name and formatted total."""
    return dashboards.recent_orders(_current(spark, source_dir), n)


def recent_returns(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """The n returns with the greatest return id."""
    return dashboards.recent_returns(_current(spark, source_dir), n)


def orders_returns_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly order and return counts, missing years as zero."""
    return dashboards.orders_returns_by_year(_current(spark, source_dir))


def etl_status(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Run health from the run log; ``now`` defaults to the latest logged run time."""
    log = read_table(spark, source_dir, "retail_etl_run_log")
    now = now or log.agg(F.max("run_timestamp")).first()[0]
    return runlog.etl_status(log, now)


def etl_history(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n latest runs."""
    return runlog.etl_history(read_table(spark, source_dir, "retail_etl_run_log"), n)


def last_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest successful run time (1900-01-01 when none) and whether the next load is full."""
    return runlog.last_watermark(read_table(spark, source_dir, "retail_etl_run_log"))


# ---------------------------------------------------------------- analytics

def top_products_per_region(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n most profitable product names per region."""
    return analytics.top_products_per_region(shared_warehouse(spark, source_dir), n)


def profit_growth_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month profit change per region."""
    return analytics.profit_growth_by_region(shared_warehouse(spark, source_dir))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales and mean per weekday of shipping."""
    return analytics.sales_by_weekday(shared_warehouse(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, n: int = 10, year: int | None = None) -> DataFrame:
    """The n highest-spending customers."""
    return analytics.top_customers(shared_warehouse(spark, source_dir), n, year)


def top_customer_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Category mix of the top n customers."""
    return analytics.top_customer_products(shared_warehouse(spark, source_dir), n)


def category_drilldown(spark: SparkSession, source_dir: str, category: str = "Electronics") -> DataFrame:
    """Per product name of one category: revenue, units, profit, margin, top order priority."""
    orders = _current(spark, source_dir)["retail_order"]
    return analytics.category_drilldown(shared_warehouse(spark, source_dir), orders, category)


def returned_products_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns and returned value per product and status, over all lines of returned orders."""
    return analytics.returned_products_by_status(shared_warehouse(spark, source_dir))


def sales_by_segment_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, lines, sales, profit and margin per segment and region."""
    return analytics.sales_by_segment_region(shared_warehouse(spark, source_dir))


def recent_daily_sales(spark: SparkSession, source_dir: str, since: dt.date | None = None) -> DataFrame:
    """Daily sales from ``since`` on (default: the last 30 days with data)."""
    dw = shared_warehouse(spark, source_dir)
    if since is None:
        last = analytics.last_sales_date(dw)
        since = (last - dt.timedelta(days=29)) if last else dt.date(1900, 1, 1)
    return analytics.recent_daily_sales(dw, since)


def order_level_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, the share of lines that belong to a returned order."""
    return analytics.order_level_return_rate(shared_warehouse(spark, source_dir))


def result_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric summary of the sales-by-region report."""
    return analytics.result_insight(catalog.sales_by_region(shared_warehouse(spark, source_dir)))


def star_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example star query: sales, profit and lines per category and region."""
    return analytics.star_query(
        shared_warehouse(spark, source_dir), by=("category_name", "region"),
        measures={"total_sales": ("sum", "sales"), "total_profit": ("sum", "profit"), "lines": ("count", "*"),
                  "largest_line": ("max", "sales")})


def warehouse_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example caller SQL as the store manager: customers' names and postal codes arrive masked."""
    text = ("SELECT c.region, c.customer_name AS who, c.postal_code, SUM(s.sales) AS total_sales "
            "FROM fact_sales s JOIN dim_customer c ON c.customer_key = s.customer_key "
            "GROUP BY c.region, c.customer_name, c.postal_code ORDER BY total_sales DESC")
    return analytics.warehouse_sql(shared_warehouse(spark, source_dir), text, masking_plans.STORE_MANAGER)


def question_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword set of every logged user question."""
    return analytics.question_keywords(read_table(spark, source_dir, "conversations"))


def route_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog report each logged user question routes to."""
    return analytics.route_questions(read_table(spark, source_dir, "conversations"))


# ---------------------------------------------------------------- masking

def masked_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write current customers, masked by the table policy, as CSV with a header; return what was written."""
    path = sess.run_dir(spark, "masked-customers-csv")
    customers = _current(spark, source_dir)["retail_customer"].drop("tbl_last_dt")
    masked = masking_plans.mask_table(customers, "retail_customer")
    sinks.write_csv(masked, path)
    return sinks.read_csv_text(spark, path).select(*masked.columns)


def mask_name_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current customer name masked at the partial, full and show-last levels."""
    customers = _current(spark, source_dir)["retail_customer"]
    name = F.col("customer_name")
    return customers.select("customer_id", masks.mask_name(name, masks.PARTIAL).alias("name_partial"),
                            masks.mask_name(name, masks.FULL).alias("name_full"),
                            masks.mask_name(name, masks.SHOW_LAST).alias("name_show_last"))


def mask_line_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines with their four money columns masked."""
    lines = _current(spark, source_dir)["retail_order_line"]
    money = ("sales", "profit", "shipping_cost", "discount")
    return lines.select("order_id", "product_id", *[masks.mask_financial(F.col(c)).alias(c) for c in money])


def mask_by_table_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current row of customers, lines and orders: how many columns the default policy masks."""
    current = _current(spark, source_dir)
    parts = []
    for name, key in (("retail_customer", F.col("customer_id")),
                      ("retail_order_line", F.concat_ws("|", "order_id", "product_id")),
                      ("retail_order", F.col("order_id"))):
        df = current[name]
        parts.append(df.select(F.lit(name).alias("table_name"), key.alias("record_key"),
                               masking_plans.policy_change_count(df, name).alias("masked_columns")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mask_for_store_manager(spark: SparkSession, source_dir: str, role: str = masking_plans.STORE_MANAGER) -> DataFrame:
    """Current customers as the given role sees them (store manager by default)."""
    customers = _current(spark, source_dir)["retail_customer"].select("customer_id", "customer_name",
                                                                      "postal_code", "region")
    return masking_plans.mask_for_role(customers, role)


def mask_contact_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer contact record with its phone, e-mail address, card number and national id masked."""
    contacts = read_table(spark, source_dir, "retail_customer_contact")
    return contacts.select(
        "contact_id", "customer_id", masks.mask_phone(F.col("phone")).alias("phone"), masks.mask_email(F.col("email")).alias("email"),
        masks.mask_credit_card(F.col("card_number")).alias("card_number"), masks.mask_ssn(F.col("national_id")).alias("national_id"))


# ---------------------------------------------------------------- quality

def validate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer id that current orders refer to, checked."""
    src = _current(spark, source_dir)
    return quality.validate_customers(src["retail_order"].select("customer_id"), src)


def validate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order id that current lines or returns refer to, checked."""
    src = _current(spark, source_dir)
    ids = (src["retail_order_line"].select("order_id").unionByName(src["retail_return"].select("order_id"))
           .filter(F.col("order_id").isNotNull()))
    return quality.validate_orders(ids, src)


def validate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product id that current lines refer to, checked."""
    src = _current(spark, source_dir)
    return quality.validate_products(src["retail_order_line"].select("product_id"), src)


def validate_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current return, checked against orders."""
    src = _current(spark, source_dir)
    return quality.validate_returns(src["retail_return"], src)


def data_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan lines and returns, orders without a customer, products missing fields."""
    return quality.check_data_integrity(_current(spark, source_dir))


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity: total, valid, orphaned, quality percentage."""
    return quality.data_quality_summary(_current(spark, source_dir))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every not-null and foreign-key violation of current rows."""
    return quality.check_constraints(_current(spark, source_dir))


def orphan_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write lines and returns without orphans; report rows removed and kept per table."""
    root = sess.run_dir(spark, "orphan-cleanup")
    src = _current(spark, source_dir)
    cleaned = quality.cleanup_orphans(src)
    written = {n: _write_and_read(df, f"{root}/{n}") for n, df in cleaned.items()}
    return quality.cleanup_report(src, written)


def purge_orders_by_pattern(spark: SparkSession, source_dir: str, pattern: str = "XX-2019-%") -> DataFrame:
    """Write the three order tables without orders matching a LIKE pattern; count rows removed."""
    root = sess.run_dir(spark, "purge")
    src = _current(spark, source_dir)
    kept, removed = quality.purge_orders(src, pattern)
    parts = []
    for name in ("retail_return", "retail_order_line", "retail_order"):
        written = _write_and_read(kept[name], f"{root}/{name}")
        parts.append(src[name].agg(F.count(F.lit(1)).alias("b"))
                     .crossJoin(written.agg(F.count(F.lit(1)).alias("a")))
                     .select(F.lit(name).alias("table_name"), (F.col("b") - F.col("a")).alias("deleted_count")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- ingest

def bulk_order_upload_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the uploaded order rows: write headers, lines, rejects and a summary; answer every row."""
    root = sess.run_dir(spark, "order-upload")
    versions = read_sources(spark, source_dir, ("retail_customer", "retail_product", "retail_order", "retail_order_line"))
    raw = read_table(spark, source_dir, "retail_order_upload")
    loaded = upload_loads.load_orders(raw, versions, root, dt.datetime.now().replace(microsecond=0))
    summary = ingest.load_summary(loaded["status"], loaded["retail_order"], loaded["retail_order_line"])
    sinks.write_parquet(summary, f"{root}/summary")
    return ingest.order_upload_result(loaded["status"])


def bulk_return_upload_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load uploaded return rows as returns of existing orders, minting return ids."""
    root = sess.run_dir(spark, "return-upload")
    versions = read_sources(spark, source_dir, ("retail_order", "retail_return"))
    raw = read_table(spark, source_dir, "retail_return_upload")
    return upload_loads.load_returns(raw, versions, root, dt.datetime.now().replace(microsecond=0))["status"]


def uploaded_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load uploaded orders and returns, refresh the stored warehouse with them, and compare sales per region."""
    return upload_loads.refresh_with_uploads(
        spark, read_sources(spark, source_dir), read_table(spark, source_dir, "retail_order_upload"),
        read_table(spark, source_dir, "retail_return_upload"), sess.run_dir(spark, "uploaded-sales"))


def form_entry_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load keyed-in order, line and return forms, creating the customers and products they name; answer every entry."""
    root = sess.run_dir(spark, "form-entries")
    src = read_sources(spark, source_dir)
    checked = _write_and_read(form_entries.check_entries(read_table(spark, source_dir, "retail_form_entry"), src), f"{root}/checked")
    now = dt.datetime.now().replace(microsecond=0)
    for name, rows in form_entries.new_source_rows(checked, src, ingest.batch_token(root), now).items():
        sinks.write_parquet(rows, f"{root}/{name}")
    return checked.select("entry_id", "reason", "created", "matched_id", "profit")


# ---------------------------------------------------------------- change capture and refresh

def extract_changes(spark: SparkSession, source_dir: str, since: dt.datetime | None = None,
                    until: dt.datetime | None = None) -> DataFrame:
    """Order, line and return change rows after the watermark, up to the cut time.

    ``since`` defaults to the run log's watermark, ``until`` to the latest stamp.
    """
    from retailstar.plans import changes as cdc
    versions = read_sources(spark, source_dir, cdc.TRANSACTIONAL)
    since = since or runlog.watermark_value(read_table(spark, source_dir, "retail_etl_run_log"))
    until = until or _latest_stamp(spark, source_dir)
    return cdc.change_rows(cdc.extract_changes(versions, since, until))


def recent_change_counts(spark: SparkSession, source_dir: str, now: dt.datetime | None = None,
                         hours: int = 24) -> DataFrame:
    """Rows changed in the last ``hours`` per transactional table (``now``: the latest stamp)."""
    from retailstar.plans import changes as cdc
    versions = read_sources(spark, source_dir, cdc.TRANSACTIONAL)
    return cdc.recent_change_counts(versions, now or _latest_stamp(spark, source_dir), hours)


def incremental_star_refresh(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Refresh the warehouse of the last successful run with the changes up to ``until``; counts per table."""
    versions, root = read_sources(spark, source_dir), sess.run_dir(spark, "incremental")
    since = runlog.watermark_value(read_table(spark, source_dir, "retail_etl_run_log"))
    stored_warehouse.refresh_warehouse(spark, versions, root, since)
    run = stored_warehouse.refresh_warehouse(spark, versions, root, until or stored_warehouse.latest_stamp(versions))
    return warehouse.refresh_counts(stored_warehouse.read_warehouse(spark, root), run["changed"])


def quality_gated_refresh(spark: SparkSession, source_dir: str, until: dt.datetime | None = None,
                          gate: bool = True) -> DataFrame:
    """The incremental refresh, run only when no orphan lines or returns exist; else a FAILED run."""
    versions = read_sources(spark, source_dir)
    since = runlog.watermark_value(read_table(spark, source_dir, "retail_etl_run_log"))
    run = stored_warehouse.gated_refresh(spark, versions, sess.run_dir(spark, "gated"), until or stored_warehouse.latest_stamp(versions), gate, since)
    return spark.createDataFrame([tuple(run.values())], "outcome string, orphan_lines bigint, orphan_returns bigint, loaded_lines bigint")


def staged_phase_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract, transform and load as separate phases from saved outputs; the load is run twice
    to show that a rerun of a finished phase changes nothing."""
    stage = sess.run_dir(spark, "staged")
    now = dt.datetime.now().replace(microsecond=0)
    warehouse.staged_build(spark, source_dir, stage, now)
    tables = warehouse.staged_build(spark, source_dir, stage, now)
    return warehouse.record_counts(tables, star_plans.WAREHOUSE_TABLES)


def stored_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four refreshes of one new stored warehouse: up to two years and one year before the newest source row,
    up to that row, and once more; one row per run."""
    versions = read_sources(spark, source_dir)
    root = sess.run_dir(spark, "stored-warehouse")
    last = stored_warehouse.latest_stamp(versions)
    rows = []
    for number, days in enumerate((730, 365, 0, 0), 1):
        run = stored_warehouse.refresh_warehouse(spark, versions, root, last - dt.timedelta(days=days))
        total = stored_warehouse.read_warehouse(spark, root)["fact_sales"].agg(F.sum("sales")).first()[0]
        rows.append((number, run["since"], run["until"], run["changed_rows"], run["sales_lines"], run["return_rows"], total))
    return spark.createDataFrame(rows, "run_no int, since timestamp_ntz, until timestamp_ntz, changed_rows bigint, "
                                       "sales_lines bigint, return_rows bigint, total_sales decimal(22,2)")


def held_back_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three refreshes of one new stored warehouse that hold failing source rows back: up to 30 days after the first order was
    captured, up to a year before the newest source row, and up to that row."""
    versions = read_sources(spark, source_dir)
    root = sess.run_dir(spark, "stored-warehouse")
    first, last = versions["retail_order"].agg(F.min("tbl_last_dt")).first()[0], stored_warehouse.latest_stamp(versions)
    rows = []
    if first is not None:
        for number, until in enumerate((first + dt.timedelta(days=30), last - dt.timedelta(days=365), last), 1):
            rows += [(number, *run.values()) for run in held_rows.holding_refresh(spark, versions, root, until)]
    return spark.createDataFrame(rows, "run_no int, table_name string, current_rows bigint, held_rows bigint, released_rows bigint")


def restated_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ship month, sales as reported at the last successful warehouse run and as they are now."""
    watermark = runlog.watermark_value(read_table(spark, source_dir, "retail_etl_run_log"))
    return restated.restated_months(read_table(spark, source_dir, "retail_order_line"), watermark)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of the first order, how many customers buy in each later month, and their sales."""
    return retention.customer_retention(_current(spark, source_dir))


def change_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every changed field of products, customers, orders, lines and returns, with old and new value."""
    return audit.change_audit_trail(read_sources(spark, source_dir, tuple(CHANGE_KEYS)))


def report_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog report over one warehouse, each saved as a table, with one summary row per report."""
    return catalog.save_reports(shared_warehouse(spark, source_dir), sess.run_dir(spark, "reports"))


# ---------------------------------------------------------------- monthly partitions

_PARTITIONED: dict[tuple[str, str], dict[str, str]] = {}


def _partitioned_paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Paths of the month-partitioned wide order-line table and returns, written once per session."""
    import os
    key = (os.path.abspath(source_dir), sess.checkpoint_dir(spark) or "")
    if key not in _PARTITIONED:
        root = sess.run_dir(spark, "monthly")
        src = _current(spark, source_dir)
        paths = {"orders_wide": f"{root}/orders_wide", "returns": f"{root}/returns"}
        month_tables.write_table(partitions.wide_order_lines(src), paths["orders_wide"])
        month_tables.write_table(partitions.dated_returns(src), paths["returns"])
        _PARTITIONED[key] = paths
    return _PARTITIONED[key]


def partition_orders_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide order-line table partitioned by order month; rows per written month."""
    path = sess.run_dir(spark, "orders-wide")
    return month_tables.write_table(partitions.wide_order_lines(_current(spark, source_dir)), path)


def partition_returns_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write returns partitioned by their order's month; rows per written month."""
    path = sess.run_dir(spark, "returns-monthly")
    return month_tables.write_table(partitions.dated_returns(_current(spark, source_dir)), path)


def read_month_range(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 1, 15),
                     end: dt.date = dt.date(2025, 3, 10)) -> DataFrame:
    """Lines ordered in [start, end], reading only the partitions of the months involved."""
    return partitions.read_months(spark, _partitioned_paths(spark, source_dir)["orders_wide"], start, end)


def _partition_now(spark: SparkSession, source_dir: str) -> dt.datetime:
    d = _latest_order_date(spark, source_dir)
    return dt.datetime(d.year, d.month, d.day)


def partition_coverage(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Month partitions from the first data month through next month, with bounds and row counts."""
    table = month_tables.read_table(spark, _partitioned_paths(spark, source_dir)["orders_wide"])
    return partitions.partition_coverage(table, now or _partition_now(spark, source_dir))


def _partition_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: month_tables.read_table(spark, p) for name, p in _partitioned_paths(spark, source_dir).items()}


def partition_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and stored size per month partition of both partitioned tables."""
    return partitions.partition_distribution(_partition_tables(spark, source_dir))


def partition_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partition count, rows and size per partitioned table, largest first."""
    return partitions.partition_health(partitions.partition_distribution(_partition_tables(spark, source_dir)))


def archive_month(spark: SparkSession, source_dir: str, month: str = "2025-01") -> DataFrame:
    """Export one month of the wide order-line table as CSV, checking its rows."""
    return archives.archive_month(spark, _partitioned_paths(spark, source_dir)["orders_wide"], month,
                                  sess.run_dir(spark, f"archive-{month}"))


def drop_month(spark: SparkSession, source_dir: str, month: str = "2025-01", confirm: bool = False) -> DataFrame:
    """Remove one month of the wide order-line table, only when confirmed."""
    path = _partitioned_paths(spark, source_dir)["orders_wide"]
    if confirm:
        # A table of its own, as other jobs read the shared one.
        path = sess.run_dir(spark, "orders-wide")
        month_tables.write_table(partitions.wide_order_lines(_current(spark, source_dir)), path)
    return archives.drop_month(spark, path, month, confirm)


def retire_old_months(spark: SparkSession, source_dir: str, keep: int = 36) -> DataFrame:
    """Archive and remove the months of newly written order and return tables that are past their keeping time."""
    root = sess.run_dir(spark, "retired-months")
    src = _current(spark, source_dir)
    tables = {"orders": f"{root}/orders", "returns": f"{root}/returns"}
    month_tables.write_table(partitions.wide_order_lines(src), tables["orders"])
    month_tables.write_table(partitions.dated_returns(src), tables["returns"])
    return archives.retire_old_months(spark, tables, f"{root}/archive", keep)


def partition_maintenance(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Monthly upkeep pass: coverage, distribution and health, summarised per table."""
    now = now or _partition_now(spark, source_dir)
    tables = _partition_tables(spark, source_dir)
    distribution = partitions.partition_distribution(tables)
    sess_root = sess.run_dir(spark, "maintenance")
    sinks.write_parquet(partitions.partition_coverage(tables["orders_wide"], now), f"{sess_root}/coverage")
    sinks.write_parquet(distribution, f"{sess_root}/distribution")
    sinks.write_parquet(partitions.partition_health(distribution), f"{sess_root}/health")
    return partitions.partition_maintenance(tables, now)


# ---------------------------------------------------------------- staging export

def staging_normalize_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise the flat staging export into seven typed source tables; write them and count.

    Per table: rows written, and how many of their keys the source tables do
    not hold yet (new customers, products and orders from the export).
    """
    from retailstar.plans import staging
    root = sess.run_dir(spark, "staging")
    refs = {n: read_table(spark, source_dir, n) for n in REFERENCE_TABLES}
    tables = staging.normalize_staging(read_table(spark, source_dir, "retail_staged_order"),
                                       refs["retail_segment"], refs["retail_category"], refs["retail_subcategory"])
    keys = {"retail_segment": ("segment_id",), "retail_category": ("category_id",),
            "retail_subcategory": ("subcategory_id",), **CHANGE_KEYS}
    parts = []
    for name, df in tables.items():
        written = _write_and_read(df, f"{root}/{name}")
        if name == staging.REJECTED_LINES:
            continue
        existing = read_table(spark, source_dir, name).select(*keys[name]).distinct()
        new_keys = written.select(*keys[name]).distinct().join(existing, list(keys[name]), "left_anti")
        parts.append(written.agg(F.count(F.lit(1)).alias("record_count"))
                     .crossJoin(new_keys.agg(F.count(F.lit(1)).alias("new_keys")))
                     .select(F.lit(name).alias("table_name"), "record_count", "new_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL for the jobs above

STAR_SALES_FACT_SQL = star_plans.STAR_SQL + """
SELECT s.order_id, s.product_id, s.sales_key, c.customer_id, s.product_key IS NOT NULL AS product_known, s.date_key,
       r.return_id, s.quantity, s.sales, s.discount, s.profit, s.shipping_cost
FROM fact_sales s LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_return r USING (return_key)"""

STAR_RETURN_FACT_SQL = star_plans.STAR_SQL + """
SELECT f.return_id, f.return_fact_key, f.order_id, s.product_id AS linked_product_id, f.order_key, c.customer_id,
       f.date_key, f.return_status, f.return_region
FROM fact_return f LEFT JOIN fact_sales s ON s.sales_key = f.order_key
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key"""

STAR_CUSTOMER_DIM_SQL = star_plans.STAR_SQL + """
SELECT customer_key, customer_id, customer_name, country, state, city, postal_code, region, segment_name, market
FROM dim_customer"""

STAR_PRODUCT_DIM_SQL = star_plans.STAR_SQL + """
SELECT product_key, product_id, product_name, subcategory_id, subcategory_name, category_id, category_name
FROM dim_product"""

DIM_DATE_EXTENDED_SQL = star_plans.STAR_SQL + """
SELECT date_key, full_date, year, month, day, CAST(quarter(full_date) AS INTEGER) AS quarter,
       monthname(full_date) AS month_name, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       dayname(full_date) AS weekday_name
FROM dim_date"""

SOURCE_SNAPSHOT_EXTRACT_SQL = star_plans.STAR_SQL + """
SELECT 'retail_customer' AS table_name, (SELECT count(*) FROM cur_customer) AS record_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_customer)) AS version_rows
UNION ALL SELECT 'retail_product', (SELECT count(*) FROM cur_product),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_product))
UNION ALL SELECT 'retail_order', (SELECT count(*) FROM cur_order),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_order))
UNION ALL SELECT 'retail_order_line', (SELECT count(*) FROM cur_line),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_order_line))
UNION ALL SELECT 'retail_return', (SELECT count(*) FROM cur_return),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_return))"""

FULL_STAR_BUILD_SQL = star_plans.STAR_SQL + """
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS record_count
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_return', (SELECT count(*) FROM dim_return)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_return', (SELECT count(*) FROM fact_return)"""

STAGED_PHASE_RERUN_SQL = FULL_STAR_BUILD_SQL

MASK_NAME_LEVELS_SQL = star_plans.STAR_SQL + """
, n AS (SELECT customer_id, string_split_regex(trim(regexp_replace(customer_name, '\\s+', ' ', 'g')), ' ') AS w,
               customer_name IS NULL OR trim(customer_name) = '' AS blank
        FROM cur_customer)
SELECT customer_id,
       CASE WHEN blank THEN '***' ELSE array_to_string(list_transform(w, lambda x: x[1] || repeat('*', length(x) - 1)), ' ')
       END AS name_partial,
       CASE WHEN blank THEN '***' ELSE '****' END AS name_full,
       CASE WHEN blank THEN '***' WHEN len(w) >= 2 THEN w[1][1] || '*** ' || w[-1] ELSE w[1][1] || '***' END
         AS name_show_last
FROM n"""

MASK_FOR_STORE_MANAGER_SQL = star_plans.STAR_SQL + """
SELECT customer_id,
       CASE WHEN customer_name IS NULL THEN NULL WHEN trim(customer_name) = '' THEN '***'
            ELSE array_to_string(list_transform(string_split_regex(trim(customer_name), '\\s+'),
                                                lambda x: x[1] || repeat('*', length(x) - 1)), ' ') END AS customer_name,
       CASE WHEN postal_code IS NULL THEN NULL WHEN trim(postal_code) = '' THEN '*****'
            WHEN length(trim(postal_code)) <= 3 THEN repeat('*', length(trim(postal_code)))
            ELSE substr(trim(postal_code), 1, 3) || repeat('*', length(trim(postal_code)) - 3) END AS postal_code,
       region
FROM cur_customer"""

MASKED_CSV_EXPORT_SQL = star_plans.STAR_SQL + """
SELECT customer_id,
       CASE WHEN customer_name IS NULL OR trim(customer_name) = '' THEN '***'
            ELSE array_to_string(list_transform(string_split_regex(trim(customer_name), '\\s+'),
                                                lambda x: x[1] || repeat('*', length(x) - 1)), ' ') END AS customer_name,
       country, state, city,
       CASE WHEN postal_code IS NULL OR trim(postal_code) = '' THEN '*****'
            WHEN length(trim(postal_code)) <= 3 THEN repeat('*', length(trim(postal_code)))
            ELSE substr(trim(postal_code), 1, 3) || repeat('*', length(trim(postal_code)) - 3) END AS postal_code,
       market, region, segment_id
FROM cur_customer"""


def _money_mask_sql(c: str) -> str:
    whole = f"regexp_replace(split_part(CAST({c} AS VARCHAR), '.', 1), '[^0-9]', '', 'g')"
    frac = f"split_part(CAST({c} AS VARCHAR), '.', 2)"
    return (f"CASE WHEN {c} IS NULL THEN '' ELSE (CASE WHEN length({whole}) > 2 "
            f"THEN repeat('*', length({whole}) - 2) || right({whole}, 2) ELSE {whole} END) || '.' || {frac} END")


MASK_LINE_MONEY_SQL = star_plans.STAR_SQL + f"""
SELECT order_id, product_id, {_money_mask_sql('sales')} AS sales, {_money_mask_sql('profit')} AS profit,
       {_money_mask_sql('shipping_cost')} AS shipping_cost, {_money_mask_sql('discount')} AS discount
FROM cur_line"""
