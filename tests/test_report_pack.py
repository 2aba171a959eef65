"""Saved reports equal the reports run alone, and each summary matches its rows."""

from retailstar.plans import catalog
from retailstar.plans.warehouse import shared_warehouse
from retailstar.session import run_dir


def test_saved_reports(spark, small_dir):
    dw, root = shared_warehouse(spark, small_dir), run_dir(spark, "test")
    summary = {r["report"]: r for r in catalog.save_reports(dw, root).collect()}
    assert list(summary) == list(catalog.REPORTS)
    for name in ("sales_by_region", "data_date_range", "monthly_sales"):
        alone = catalog.REPORTS[name](dw).collect()
        saved = spark.read.parquet(f"{root}/{name}").collect()
        assert sorted(map(repr, saved)) == sorted(map(repr, alone))
        row = summary[name]
        assert row["row_count"] == len(alone)
        if row["value_column"]:
            values = [float(r[row["value_column"]]) for r in alone if r[row["value_column"]] is not None]
            assert (row["min_value"], row["max_value"]) == (min(values), max(values))
            assert abs(row["mean_value"] - sum(values) / len(values)) <= 1e-9 * abs(row["mean_value"])
