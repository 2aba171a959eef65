"""Loading a backlog of keyed-in order, line and return forms.

Entries apply in the order of ``entry_id``.  A name stands for the current customer or product of exactly that
name; an unknown name creates one, which later entries share.  Whether an entry is the first of its
name, or of its order line, comes from an aggregate joined back, so a name keyed in many times is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.masks import strip
from retailstar.operators.versions import current_state
from retailstar.plans import ingest
from retailstar.plans.changes import stamp_changes


def _present(c: Column) -> Column:
    return F.when(c != "", c)


def _ids_by_name(current: DataFrame, name: str, key: str, alias: str) -> DataFrame:
    return current.filter(F.col(name).isNotNull()).groupBy(name).agg(F.min(key).alias(alias))


def check_entries(entries: DataFrame, src: dict[str, DataFrame]) -> DataFrame:
    """Every entry with ``reason`` (null if accepted), ``created``, ``matched_id`` and ``profit``.

    ``src`` holds all captured versions of the source tables.
    """
    known = src["retail_order"].select("order_id").distinct().withColumn("_order", F.lit(True))
    lines = src["retail_order_line"].select("order_id", F.col("product_id").alias("_product")).distinct().withColumn("_line", F.lit(True))
    customers = _ids_by_name(current_state(src["retail_customer"], ("customer_id",)), "customer_name", "customer_id", "_customer")
    products = _ids_by_name(current_state(src["retail_product"], ("product_id",)), "product_name", "product_id", "_product")
    rows = entries.withColumn("customer_name", _present(F.col("customer_name"))) \
        .withColumn("order_id", _present(strip(F.col("order_id")))).withColumn("product_name", _present(strip(F.col("product_name")))) \
        .join(known, "order_id", "left").join(customers, "customer_name", "left").join(products, "product_name", "left") \
        .join(lines, ["order_id", "_product"], "left")
    form = F.coalesce("form", F.lit(""))
    missing = F.when(form == "order", F.col("customer_name").isNull() | F.col("order_date").isNull()) \
        .when(form == "line", F.col("order_id").isNull() | F.col("product_name").isNull() | (F.coalesce("sales", F.lit(0)) == 0)) \
        .otherwise(F.col("order_id").isNull())
    rows = rows.withColumn("reason", F.when(~form.isin("order", "line", "return"), "unknown form").when(missing, "missing field")
                           .when((form != "order") & F.col("_order").isNull(), "unknown order")
                           .when((form == "line") & F.col("_line").isNotNull(), "duplicate line"))
    passed = rows.filter("reason IS NULL")
    line = passed.filter("form = 'line'")
    first_line = line.groupBy("order_id", "product_name").agg(F.min("entry_id").alias("_first_line"))
    first_product = line.groupBy("product_name").agg(F.min("entry_id").alias("_first_product"))
    first_customer = passed.filter("form = 'order'").groupBy("customer_name").agg(F.min("entry_id").alias("_first_customer"))
    rows = rows.join(first_line, ["order_id", "product_name"], "left").join(first_product, "product_name", "left") \
        .join(first_customer, "customer_name", "left") \
        .withColumn("reason", F.coalesce("reason", F.when((form == "line") & (F.col("entry_id") != F.col("_first_line")), "duplicate line")))
    accepted = F.col("reason").isNull()
    matched = F.when(form == "order", F.col("_customer")).when(form == "line", F.col("_product"))
    first = F.when(form == "order", F.col("_first_customer")).when(form == "line", F.col("_first_product"))
    hundredths = F.lit(100) - F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)"))
    profit = F.round(F.col("sales") * hundredths * F.lit("0.01").cast("decimal(2,2)")
                     - F.coalesce("shipping_cost", F.lit(0).cast("decimal(12,2)")), 2).cast("decimal(22,2)")
    return rows.select(
        *entries.columns, F.when(accepted, matched).alias("matched_id"), "reason",
        F.coalesce(accepted & matched.isNull() & (F.col("entry_id") == first), F.lit(False)).alias("created"),
        F.when(accepted & (form == "line"), profit).alias("profit"))


def _hex_id(prefix: Column, identity: Column, attempt: int) -> Column:
    return F.concat(prefix, F.lit("-"), F.upper(F.substring(F.sha2(F.concat_ws("\u0001", identity, F.lit(str(attempt))), 256), 1, 12)))


def _id_of_name(names: DataFrame, kind: str) -> DataFrame:
    """Id of a reference row by its name, without regard to case and padding; null if there is none."""
    return F.broadcast(names.groupBy(F.lower(strip(F.col(f"{kind}_name"))).alias(f"_{kind}")).agg(F.min(f"{kind}_id").alias(f"{kind}_id")))


def new_source_rows(checked: DataFrame, src: dict[str, DataFrame], batch: str, now) -> dict[str, DataFrame]:
    """Rows to append to each source table, and ``rejects``.

    New ids are hashes that move on until they equal no existing id and no other new one.  ``checked`` must be
    stored, since it is read once per table.
    """
    ok = checked.filter("reason IS NULL")
    orders, lines, returns = (ok.filter(F.col("form") == f) for f in ("order", "line", "return"))

    people = orders.filter("created")
    ids = ingest.mint_distinct(people, ("entry_id",), lambda i, r: _hex_id(F.lit("LP"), F.concat(F.lit(batch), i), r),
                               src["retail_customer"], "customer_id")
    people = people.join(ids, "entry_id").withColumn("_segment", F.lower(strip(F.col("segment")))) \
        .join(_id_of_name(src["retail_segment"], "segment"), "_segment", "left")
    customers = people.select("customer_id", "customer_name", F.lit("United States").alias("country"), F.lit("NA").alias("state"),
                              F.lit("NA").alias("city"), F.lit("00000").alias("postal_code"), "market", "region", "segment_id")

    things = lines.filter("created")
    prefix = F.rpad(F.upper(F.substring(F.coalesce(strip(F.col("subcategory")), F.lit("")), 1, 2)), 2, "X")
    ids = ingest.mint_distinct(things, ("entry_id",), lambda i, r: _hex_id(prefix, F.concat(F.lit(batch), i), r),
                               src["retail_product"], "product_id")
    things = things.join(ids, "entry_id").withColumn("_subcategory", F.lower(strip(F.col("subcategory")))) \
        .join(_id_of_name(src["retail_subcategory"], "subcategory"), "_subcategory", "left")
    products = things.select("product_id", "product_name", "subcategory_id")

    headers = ingest.mint_order_ids(orders.drop("order_id"), src["retail_order"], batch) \
        .join(customers.select("customer_name", F.col("customer_id").alias("_new")), "customer_name", "left") \
        .select("order_id", "order_date", F.coalesce("order_priority", F.lit(ingest.DEFAULT_PRIORITY)).alias("order_priority"),
                F.coalesce("matched_id", "_new").alias("customer_id"))
    new_lines = lines.join(products.select("product_name", F.col("product_id").alias("_new")), "product_name", "left")
    new_lines = new_lines.select(
        "order_id", F.coalesce("matched_id", "_new").alias("product_id"), F.coalesce("quantity", F.lit(1)).alias("quantity"), "sales",
        (F.coalesce("discount_pct", F.lit(0)) / 100).cast(ingest.RATE).alias("discount"), F.col("profit").try_cast(ingest.MONEY).alias("profit"),
        "ship_date", F.coalesce("ship_mode", F.lit(ingest.DEFAULT_SHIP_MODE)).alias("ship_mode"), "shipping_cost")
    ids = ingest.mint_distinct(returns, ("entry_id",), lambda i, r: ingest.mint_return_id(F.concat_ws("\u0001", F.lit(batch), i, F.lit(str(r)))),
                               src["retail_return"], "return_id")
    new_returns = returns.join(ids, "entry_id").select(
        "return_id", F.coalesce(strip(F.col("return_status")), F.lit("No")).alias("return_status"), "order_id",
        F.col("region").alias("return_region"))
    tables = {"retail_customer": customers, "retail_product": products, "retail_order": headers, "retail_order_line": new_lines,
              "retail_return": new_returns}
    return {n: stamp_changes(df, now) for n, df in tables.items()} \
        | {"rejects": checked.filter("reason IS NOT NULL").select("entry_id", "reason")}


FORM_ENTRY_LOAD_SQL = r"""
WITH customers AS (SELECT customer_name, min(customer_id) AS id FROM (SELECT * FROM retail_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tbl_last_dt DESC) = 1) GROUP BY 1),
products AS (SELECT product_name, min(product_id) AS id FROM (SELECT * FROM retail_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY tbl_last_dt DESC) = 1) GROUP BY 1),
entry AS (SELECT * REPLACE (nullif(customer_name, '') AS customer_name, nullif(trim(order_id), '') AS order_id,
                            nullif(trim(product_name), '') AS product_name) FROM retail_form_entry),
base AS (
  SELECT e.*, CASE form WHEN 'order' THEN c.id WHEN 'line' THEN p.id END AS id,
    CASE WHEN coalesce(form, '') NOT IN ('order', 'line', 'return') THEN 'unknown form'
         WHEN form = 'order' AND (e.customer_name IS NULL OR order_date IS NULL) THEN 'missing field'
         WHEN form = 'line' AND (order_id IS NULL OR e.product_name IS NULL OR coalesce(sales, 0) = 0) THEN 'missing field'
         WHEN form = 'return' AND order_id IS NULL THEN 'missing field'
         WHEN form <> 'order' AND order_id NOT IN (SELECT order_id FROM retail_order WHERE order_id IS NOT NULL) THEN 'unknown order'
         WHEN form = 'line' AND EXISTS (SELECT 1 FROM retail_order_line l WHERE l.order_id = e.order_id AND l.product_id = p.id)
         THEN 'duplicate line' END AS base_reason
  FROM entry e LEFT JOIN customers c ON c.customer_name = e.customer_name LEFT JOIN products p ON p.product_name = e.product_name),
judged AS (
  SELECT *, CASE WHEN base_reason IS NOT NULL THEN base_reason
                 WHEN form = 'line' AND row_number() OVER (PARTITION BY form, base_reason, order_id, product_name ORDER BY entry_id) > 1
                 THEN 'duplicate line' END AS reason
  FROM base)
SELECT entry_id, reason,
       reason IS NULL AND form <> 'return' AND id IS NULL AND row_number() OVER (
         PARTITION BY form, reason, CASE form WHEN 'order' THEN customer_name ELSE product_name END ORDER BY entry_id) = 1 AS created,
       CASE WHEN reason IS NULL THEN id END AS matched_id,
       CASE WHEN reason IS NULL AND form = 'line' THEN CAST(round(sales * (100 - coalesce(discount_pct, 0)) * 0.01
            - coalesce(shipping_cost, 0), 2) AS DECIMAL(22,2)) END AS profit
FROM judged"""
