"""Refresh the stored warehouse although some source rows fail the checks.

Orders without their customer, lines without their product or order, and returns without their order are held back: written
apart with the reason, and checked again by every later run.  What they refer to may arrive then, and they are loaded.  A
row loaded earlier whose newer version fails leaves the warehouse, together with the lines and returns of such an order.

A run checks the changed rows, those held back so far, and the rows of orders that now fail.  Whether something exists is
looked up by key in the stored source rows, so no run joins whole tables after the first.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.versions import current_state, stamped_until
from retailstar.plans import changes as capture
from retailstar.plans import runlog, stored_warehouse
from retailstar.plans.deletions import as_removals
from retailstar.plans.warehouse import write_tables
from retailstar.sources.state_tables import GONE, natural_key
from retailstar.sources.tables import SCHEMAS

CHECKED = ("retail_order", "retail_order_line", "retail_return")
REASON = "held_reason"


def _refers_to_none(key: str, reason: str) -> Column:
    return F.when(F.col(key).isNull() | F.col(f"_no_{key}").isNotNull(), reason)


class _Check:
    """One run's check of changed and held rows against what is stored and what arrives."""

    def __init__(self, spark: SparkSession, stored, changes: dict[str, DataFrame], folder: str):
        self.spark, self.stored, self.changes, self.folder = spark, stored, changes, folder
        self.held = read_held(spark, stored.held if stored else None)

    def loaded(self, name: str, keys: DataFrame) -> DataFrame:
        """Stored rows of ``name`` for ``keys``."""
        return self.stored.source(name, keys) if self.stored else self.spark.createDataFrame([], SCHEMAS[name])

    def candidates(self, name: str, more: DataFrame | None = None) -> DataFrame:
        """Newest version of each changed or held row, and of the rows ``more``."""
        rows = self.changes[name].unionByName(self.held[name].drop(REASON))
        rows = current_state(rows if more is None else rows.unionByName(more), natural_key(name))
        return write_tables({f"{name}_candidates": rows}, self.folder)[f"{name}_candidates"]

    def missing(self, label: str, key: str, rows: DataFrame, known: DataFrame) -> DataFrame:
        """Ids that ``rows`` refer to and ``known`` lacks.

        They are stored, as they are mostly few: Spark then sends them to the rows, and the rows stay where they are.
        """
        ids = rows.select(key).filter(F.col(key).isNotNull()).distinct().join(known, key, "left_anti")
        return write_tables({label: ids.withColumn(f"_no_{key}", F.lit(True))}, self.folder)[label]

    def known(self, name: str, key: str, rows: DataFrame) -> DataFrame:
        """Ids of stored or arriving rows of ``name``, among them all that ``rows`` refer to."""
        return self.loaded(name, rows.filter(F.col(key).isNotNull())).select(key).unionByName(self.changes[name].select(key))

    def run(self) -> dict[str, DataFrame]:
        """Every candidate with the reason to hold it back, null if it passes."""
        orders = self.candidates("retail_order")
        customers = self.missing("missing_customers", "customer_id", orders, self.known("retail_customer", "customer_id", orders))
        checked = self._reasons("retail_order", orders.join(customers, "customer_id", "left"), _refers_to_none("customer_id", "customer is missing"))
        failing = write_tables({"failing_orders": checked.filter(f"{REASON} IS NOT NULL").select("order_id")}, self.folder)["failing_orders"]
        passing = checked.filter(f"{REASON} IS NULL").select("order_id")

        def missing_orders(name: str, rows: DataFrame) -> DataFrame:
            stored = self.loaded("retail_order", rows.filter("order_id IS NOT NULL")).select("order_id").join(failing, "order_id", "left_anti")
            return self.missing(f"{name}_missing_orders", "order_id", rows, stored.unionByName(passing))

        no_order = _refers_to_none("order_id", "order is missing or held back")
        lines = self.candidates("retail_order_line", self.loaded("retail_order_line", failing))
        products = self.missing("missing_products", "product_id", lines, self.known("retail_product", "product_id", lines))
        lines_checked = self._reasons(
            "retail_order_line", lines.join(missing_orders("retail_order_line", lines), "order_id", "left").join(products, "product_id", "left"),
            F.coalesce(_refers_to_none("product_id", "product is missing"), no_order))
        returns = self.candidates("retail_return", self.stored.returns_of(failing) if self.stored else None)
        returns_checked = self._reasons("retail_return", returns.join(missing_orders("retail_return", returns), "order_id", "left"), no_order)
        return {"retail_order": checked, "retail_order_line": lines_checked, "retail_return": returns_checked}

    def _reasons(self, name: str, rows: DataFrame, reason) -> DataFrame:
        rows = rows.select(*SCHEMAS[name].fieldNames(), reason.alias(REASON))
        return write_tables({f"{name}_checked": rows}, self.folder)[f"{name}_checked"]


def read_held(spark: SparkSession, folder: str | None) -> dict[str, DataFrame]:
    """Rows held back by a run, with ``held_reason``, per source table."""
    return {name: spark.read.parquet(os.path.join(folder, name)) if folder else
            spark.createDataFrame([], SCHEMAS[name]).withColumn(REASON, F.lit(None).cast("string")) for name in CHECKED}


def holding_refresh(spark: SparkSession, versions: dict[str, DataFrame], root: str, until: dt.datetime,
                    now: dt.datetime | None = None) -> list[dict]:
    """Bring the warehouse under ``root`` up to source rows stamped at or before ``until``, without those that fail.

    ``versions`` holds all captured rows of the eight source tables.  Returns, for orders, lines and returns, ``table_name``,
    ``current_rows``, ``held_rows`` and ``released_rows``, the keys held back by the run before and loaded by this one.  A
    second run with the same ``until`` changes nothing.  The warehouse must only be refreshed by this function.
    """
    log = stored_warehouse.read_log(spark, root)
    stored = stored_warehouse.last_state(spark, root, log)
    since = runlog.watermark_value(log) if log is not None else runlog.EPOCH_WATERMARK
    folder = os.path.join(root, f"checks-{uuid.uuid4().hex[:8]}")
    # Of the checked tables only the newest versions count, so their copies go with the older ones.
    changes = write_tables(capture.extract_changes(versions, since, until, tables=[n for n in versions if n not in CHECKED]), os.path.join(folder, "changes"))
    check = _Check(spark, stored, changes | {name: stamped_until(versions[name], until, since) for name in CHECKED}, folder)
    checked = check.run()

    held_dir = os.path.join(folder, "held")
    held = write_tables({name: rows.filter(f"{REASON} IS NOT NULL") for name, rows in checked.items()}, held_dir)
    keys = {name: list(natural_key(name)) for name in CHECKED}
    leaving = write_tables({name: as_removals(rows.join(check.loaded(name, rows).select(*keys[name]), keys[name], "left_semi"), name)
                            for name, rows in held.items()}, os.path.join(folder, "leaving"))
    released, load = {}, dict(changes)
    for name, rows in checked.items():
        passed = rows.filter(f"{REASON} IS NULL").drop(REASON)
        released[name] = passed.join(check.held[name], keys[name], "left_semi").count()
        load[name] = passed.unionByName(leaving[name], allowMissingColumns=True).fillna({GONE: False})
    stored_warehouse.load_changes(spark, load, root, until, now, held=held_dir, written=True)

    after = stored_warehouse.last_state(spark, root, stored_warehouse.read_log(spark, root))
    facts = {fact: sum(r["row_count"] for r in after.manifest if r["table_name"] == fact) for fact in ("fact_sales", "fact_return")}
    loaded = {"retail_order": after.order_days.agg(F.sum("orders")).first()[0] or 0,
              "retail_order_line": facts["fact_sales"], "retail_return": facts["fact_return"]}
    counts = {name: rows.count() for name, rows in held.items()}
    return [{"table_name": name, "current_rows": loaded[name] + counts[name], "held_rows": counts[name], "released_rows": released[name]}
            for name in CHECKED]


HELD_BACK_REFRESH_SQL = """
WITH marks AS (SELECT (SELECT min(tbl_last_dt) FROM retail_order) AS f, (SELECT max(t) FROM (
    SELECT max(tbl_last_dt) AS t FROM retail_segment UNION ALL SELECT max(tbl_last_dt) FROM retail_category
    UNION ALL SELECT max(tbl_last_dt) FROM retail_subcategory UNION ALL SELECT max(tbl_last_dt) FROM retail_product
    UNION ALL SELECT max(tbl_last_dt) FROM retail_customer UNION ALL SELECT max(tbl_last_dt) FROM retail_order
    UNION ALL SELECT max(tbl_last_dt) FROM retail_order_line UNION ALL SELECT max(tbl_last_dt) FROM retail_return)) AS l),
runs AS (SELECT 1 AS run_no, f + INTERVAL 30 DAY AS until FROM marks UNION ALL SELECT 2, l - INTERVAL 365 DAY FROM marks
         UNION ALL SELECT 3, l FROM marks),
customers AS (SELECT DISTINCT run_no, customer_id FROM runs JOIN retail_customer ON tbl_last_dt <= until),
products AS (SELECT DISTINCT run_no, product_id FROM runs JOIN retail_product ON tbl_last_dt <= until),
orders AS (SELECT run_no, order_id, customer_id FROM runs JOIN retail_order ON tbl_last_dt <= until
           QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY tbl_last_dt DESC) = 1),
lines AS (SELECT run_no, order_id, product_id FROM runs JOIN retail_order_line ON tbl_last_dt <= until
          QUALIFY row_number() OVER (PARTITION BY run_no, order_id, product_id ORDER BY tbl_last_dt DESC) = 1),
returns AS (SELECT run_no, return_id, order_id FROM runs JOIN retail_return ON tbl_last_dt <= until
            QUALIFY row_number() OVER (PARTITION BY run_no, return_id ORDER BY tbl_last_dt DESC) = 1),
good AS (SELECT run_no, order_id FROM orders SEMI JOIN customers USING (run_no, customer_id)),
checked AS (
  SELECT run_no, 'retail_order' AS table_name, order_id AS k, g.order_id IS NULL AS held
  FROM orders LEFT JOIN good g USING (run_no, order_id)
  UNION ALL
  SELECT run_no, 'retail_order_line', order_id || '|' || product_id, g.order_id IS NULL OR p.product_id IS NULL
  FROM lines LEFT JOIN good g USING (run_no, order_id) LEFT JOIN products p USING (run_no, product_id)
  UNION ALL
  SELECT run_no, 'retail_return', return_id, g.order_id IS NULL FROM returns LEFT JOIN good g USING (run_no, order_id))
SELECT r.run_no, t.table_name, count(c.k) AS current_rows, count(*) FILTER (c.held) AS held_rows,
       count(*) FILTER (NOT c.held AND b.held) AS released_rows
FROM runs r CROSS JOIN (VALUES ('retail_order'), ('retail_order_line'), ('retail_return')) t(table_name)
LEFT JOIN checked c ON c.run_no = r.run_no AND c.table_name = t.table_name
LEFT JOIN checked b ON b.run_no = r.run_no - 1 AND b.table_name = c.table_name AND b.k = c.k
GROUP BY ALL"""
