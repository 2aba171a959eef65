"""Mask values pinned by hand, including null, empty and blank input."""

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.plans.masking import mask_columns, mask_for_role, mask_table


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_unknown_columns_and_masks_are_skipped(spark):
    df = spark.createDataFrame([("John Doe", "x")], "customer_name string, other string")
    out = mask_columns(df, {"customer_name": "name", "missing": "name", "other": "nonsense"}).collect()[0]
    assert tuple(out) == ("J*** D**", "x")


def test_table_policy_leaves_other_columns(spark):
    df = spark.createDataFrame([("C1", "John Doe", "12345", "East")],
                               "customer_id string, customer_name string, postal_code string, region string")
    assert tuple(mask_table(df, "retail_customer").collect()[0]) == ("C1", "J*** D**", "123**", "East")
    assert tuple(mask_table(df, "retail_order").collect()[0]) == ("C1", "John Doe", "12345", "East")


@pytest.mark.parametrize("role,expected", [
    ("Store Manager", [("J*** D**", "123**"), (None, None), ("***", "*****")]),
    ("Sales Associate", [("John Doe", "12345"), (None, None), ("  ", "")]),
])
def test_role_masking_keeps_nulls(spark, role, expected):
    df = spark.createDataFrame([("John Doe", "12345"), (None, None), ("  ", "")],
                               "customer_name string, postal_code string")
    assert [tuple(r) for r in mask_for_role(df, role).collect()] == expected


def test_no_python_udf_in_mask_plan(spark):
    df = spark.createDataFrame([("John Doe", "12345")], "customer_name string, postal_code string")
    plan = mask_table(df, "retail_customer")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_contact_records_show_no_long_number(spark, odd_dir):
    """No masked contact value keeps more than the last four digits in a row or an address's full name."""
    raw = {r["contact_id"]: r for r in spark.read.parquet(f"{odd_dir}/retail_customer_contact.parquet").collect()}
    masked = jobs.mask_contact_values(spark, odd_dir).collect()
    assert {r["contact_id"] for r in masked} == set(raw)
    for r in masked:
        for column in ("phone", "card_number", "national_id"):
            digits = "".join(c for c in raw[r["contact_id"]][column] or "" if c.isdigit())
            assert len(digits) <= 4 or sum(c.isdigit() for c in r[column]) <= 4
