"""Odd values in uploads, exports and free-form queries.  All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.plans import analytics, partitions, staging
from retailstar.sources.sinks import read_csv_text, write_csv
from retailstar.sources.tables import read_table


def test_csv_keeps_padding_quotes_and_line_breaks(spark, tmp_path):
    rows = [("a ", ' "x", y'), ("b\nc", "\\"), ("d", None)]
    path = write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv_text(spark, path).collect())) == sorted(rows)


def test_no_coverage_before_the_first_month(spark):
    table = spark.createDataFrame([("2025-03",)], f"{partitions.MONTH} string")
    assert partitions.partition_coverage(table, dt.datetime(2024, 1, 5)).count() == 0
    assert partitions.partition_coverage(table, dt.datetime(2025, 3, 5)).count() == 2


def test_star_query_keeps_every_line(spark, small_dir):
    dw = jobs.shared_warehouse(spark, small_dir)
    count = {"n": ("count", "*")}
    for column in ("return_status", "product_id", "region"):
        assert analytics.star_query(dw, by=(column,), measures=count).agg(F.sum("n")).first()[0] == dw["fact_sales"].count()
    recent = analytics.star_query(dw, measures=count, where=F.col("year") >= 2025, dims=("dim_date",)).first()["n"]
    assert 0 < recent < dw["fact_sales"].count()
    linked = {"n": ("count", "*"), "returns": ("sum", "linked_returns")}
    found = analytics.star_query(dw, measures=linked).first()
    assert found["n"] == dw["fact_sales"].count() and found["returns"] == dw["fact_return"].filter("order_key > 0").count() > 0



def test_caller_sql_is_masked_and_only_reads(spark, small_dir):
    dw = jobs.shared_warehouse(spark, small_dir)
    names = [r[0] for r in analytics.warehouse_sql(dw, "SELECT customer_name FROM dim_customer").collect()]
    assert names and all("*" in n or len(n) <= 1 or all(len(w) == 1 for w in n.split()) for n in names)
    with pytest.raises((AnalysisException, ParseException)):
        analytics.warehouse_sql(dw, "DROP VIEW dim_customer")
    with pytest.raises(AnalysisException):
        analytics.warehouse_sql(dw, f"SELECT * FROM parquet.`{small_dir}/retail_customer.parquet`")


def test_new_names_with_one_beginning_stay_apart(spark, small_dir):
    staged = read_table(spark, small_dir, "retail_staged_order").limit(2)
    first, second = [r.asDict() for r in staged.collect()]
    rows = [first | {"segment": "Zebra", "order_id": "N1"}, second | {"segment": "Zen", "order_id": "N2", "sales": "oops"}]
    refs = [read_table(spark, small_dir, f"retail_{n}") for n in ("segment", "category", "subcategory")]
    found = staging.normalize_staging(spark.createDataFrame(rows, staged.schema), *refs)
    assert {r["segment_name"] for r in found["retail_segment"].collect()} == {"Zebra", "Zen"}
    assert [r["order_id"] for r in found["retail_order_line"].collect()] == ["N1"]
    assert [r["order_id"] for r in found[staging.REJECTED_LINES].collect()] == ["N2"]
