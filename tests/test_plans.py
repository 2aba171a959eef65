"""Plan checks: no Python UDFs, calendar broadcast, no single-partition window over a fact."""

from retailstar.plans import analytics, catalog
from retailstar.plans.warehouse import write_star
from retailstar.session import run_dir
from retailstar.sources.tables import current_sources, read_sources


def test_report_plans_stay_in_the_jvm(spark, small_dir):
    dw = write_star(current_sources(read_sources(spark, small_dir)), run_dir(spark, "plans"), "2027-01-01")
    for name, report in list(catalog.REPORTS.items()) + [("top_products_per_region", analytics.top_products_per_region)]:
        plan = report(dw)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    daily = catalog.daily_sales(dw)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in daily or "BroadcastExchange" in daily
    ranked = analytics.top_products_per_region(dw)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [row_number()" in ranked and "region" in ranked.split("Window [row_number()")[1][:400]


def test_hot_key_copies_are_cut_before_the_shuffle(spark):
    import datetime as dt
    from retailstar.operators.versions import current_state
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    # One key repeated thousands of times (copies of an old capture plus one newer capture), as a hot key would be.
    rows = [("HOT", "old", t0)] * 4000 + [("HOT", "new", t1)] + [(f"K{i}", "x", t0) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v string, tbl_last_dt timestamp_ntz").repartition(8)
    out = current_state(df, ("k",))
    assert out.count() == 201
    assert out.filter("k = 'HOT'").first().v == "new"
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
    below_exchange = plan.split("Exchange hashpartitioning(k")[1]
    assert "WindowGroupLimit" in below_exchange
