"""Star build on a hand-checkable order, and invariants on the small tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.plans import analytics, catalog, star
from retailstar.plans.warehouse import write_star
from retailstar.session import run_dir
from retailstar.sources.tables import SCHEMAS, current_sources, read_sources

NOW = dt.datetime(2025, 1, 1)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def worked_example(spark):
    t = dt.datetime(2024, 12, 5, 9, 0)
    return {
        "retail_segment": _table(spark, "retail_segment", [("SEG-CO", "Corporate", t)]),
        "retail_category": _table(spark, "retail_category", [("TEC", "Technology", t), ("FUR", "Furniture", t)]),
        "retail_subcategory": _table(spark, "retail_subcategory", [("TEC-PH", "Phones", "TEC", t),
                                                                   ("FUR-CH", "Chairs", "FUR", t)]),
        "retail_product": _table(spark, "retail_product", [("TEC-PH-1", "Phone", "TEC-PH", t),
                                                           ("FUR-CH-1", "Chair", "FUR-CH", t)]),
        "retail_customer": _table(spark, "retail_customer", [
            ("C1", "Pat Lee", "United States", "NY", "New York", "10001", "US", "East", "SEG-CO", t)]),
        "retail_order": _table(spark, "retail_order", [("EA-2024-PL000001-00001", dt.date(2024, 12, 5), "High", "C1", t)]),
        "retail_order_line": _table(spark, "retail_order_line", [
            ("EA-2024-PL000001-00001", "TEC-PH-1", 2, Decimal("4800.00"), Decimal("0.05"), Decimal("4410.00"),
             dt.date(2024, 12, 7), "First Class", Decimal("150.00"), t),
            ("EA-2024-PL000001-00001", "FUR-CH-1", 4, Decimal("1200.00"), Decimal("0.10"), Decimal("1000.00"),
             dt.date(2024, 12, 7), "First Class", Decimal("80.00"), t)]),
        "retail_return": _table(spark, "retail_return", [("RET-00000001", "Yes", "EA-2024-PL000001-00001", "East", t)]),
    }


def test_worked_example(spark):
    root = run_dir(spark, "worked")
    dw = write_star(current_sources(worked_example(spark)), root, NOW)
    assert [tuple(r) for r in catalog.sales_by_category(dw).collect()] == [
        ("Technology", Decimal("4800.00"), 2, 1), ("Furniture", Decimal("1200.00"), 4, 1)]
    assert [tuple(r) for r in analytics.sales_by_segment_region(dw).collect()] == [
        ("Corporate", "East", 1, 2, Decimal("6000.00"), Decimal("5410.00"), 90.2)]
    assert {r[0] for r in dw["fact_sales"].select("date_key").collect()} == {20241207}
    assert [r[0] for r in dw["fact_return"].select("date_key").collect()] == [20241205]
    assert dw["dim_date"].count() == 3
    # Both lines carry the order's return; the return links to the line with the smaller product id.
    assert dw["fact_sales"].filter(F.col("return_key").isNull()).count() == 0
    linked = dw["fact_return"].join(dw["fact_sales"].withColumnRenamed("sales_key", "order_key"), "order_key")
    assert [r["product_id"] for r in linked.select(dw["fact_sales"]["product_id"]).collect()] == ["FUR-CH-1"]


def test_lines_of_orders_without_a_return_are_not_grouped(spark):
    src = current_sources(worked_example(spark))
    dw = write_star(src, run_dir(spark, "returned"), NOW)
    rows = star.return_fact_rows(src["retail_return"], src["retail_order"], dw, dw["fact_sales"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("min_by(sales_key")[1]
    assert [r["order_key"] for r in rows.collect()] == [1]


def test_keys_dense_and_counts_reconcile(spark, small_dir):
    root = run_dir(spark, "small-star")
    src = current_sources(read_sources(spark, small_dir))
    dw = write_star(src, root, NOW)
    for name, key in star.SURROGATE_KEYS.items():
        n = dw[name].count()
        agg = dw[name].agg(F.min(key), F.max(key), F.count_distinct(key)).first()
        assert tuple(agg) == (1, n, n)
    assert dw["fact_sales"].count() == src["retail_order_line"].count()
    assert dw["fact_return"].count() == src["retail_return"].count()


def test_rebuild_is_identical(spark, small_dir):
    src = current_sources(read_sources(spark, small_dir))
    a = write_star(src, run_dir(spark, "rebuild-a"), NOW)
    b = write_star(src, run_dir(spark, "rebuild-b"), NOW)
    for name in star.WAREHOUSE_TABLES:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0


def test_stopped_phase_resumes(spark, small_dir):
    import os
    from retailstar.plans.warehouse import PHASES, run_phase, staged_build
    from retailstar.sources import sinks
    stage = run_dir(spark, "phases")
    run_phase(spark, "extract", small_dir, stage, NOW)
    # A stopped transform leaves an attempt folder without Spark's success marker.
    local = stage[len("file:"):] if stage.startswith("file:") else stage
    os.makedirs(os.path.join(local, "transform", "dim_customer", "attempt=a0stopped"))
    first = staged_build(spark, small_dir, stage, NOW)
    again = staged_build(spark, small_dir, stage, NOW)
    full = write_star(current_sources(read_sources(spark, small_dir)), run_dir(spark, "phases-full"), NOW)
    for name in star.WAREHOUSE_TABLES:
        assert first[name].exceptAll(full[name]).count() == 0 and full[name].exceptAll(first[name]).count() == 0
        assert again[name].exceptAll(first[name]).count() == 0
    assert sinks.finished_attempt(spark, f"{stage}/transform/dim_customer").endswith("attempt=a0stopped") is False
    assert PHASES == ("extract", "transform", "load")
