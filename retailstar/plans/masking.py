"""Masking applied to whole tables: by column map, by table policy, by role.

All masks are column expressions (see :mod:`retailstar.functions.masks`), so
masking a table is a single projection that Spark fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.masks import MASKS, PARTIAL, mask_name, mask_postal_code

# What the default policy masks: who a customer is, and the money of an order line.
MASKED_COLUMNS = {
    "retail_customer": {"customer_name": "name", "postal_code": "postal_code"},
    "retail_order_line": dict.fromkeys(("sales", "discount", "shipping_cost", "profit"), "financial"),
}

STORE_MANAGER = "Store Manager"


def mask_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Apply ``{column: mask}``; unknown columns and unknown masks are skipped."""
    present = {c: m for c, m in mapping.items() if c in df.columns and m in MASKS}
    if not present:
        return df
    return df.withColumns({c: MASKS[m](F.col(c)) for c, m in present.items()})


def mask_table(df: DataFrame, table: str) -> DataFrame:
    """Mask a source table by the default policy; tables it does not name stay as they are."""
    return mask_columns(df, MASKED_COLUMNS.get(table, {}))


def mask_for_role(df: DataFrame, role: str | None) -> DataFrame:
    """Mask customer name and postal code for the store manager; nulls stay null.

    Other roles see values unchanged.
    """
    if role != STORE_MANAGER:
        return df
    masks = {"customer_name": lambda c: mask_name(c, PARTIAL), "postal_code": mask_postal_code}
    cols = {c: F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(m(F.col(c)))
            for c, m in masks.items() if c in df.columns}
    return df.withColumns(cols) if cols else df


def policy_change_count(df: DataFrame, table: str) -> F.Column:
    """Number of columns whose value the table policy changes, computed in one projection."""
    policy = MASKED_COLUMNS.get(table, {})
    terms = [(~F.col(c).cast("string").eqNullSafe(MASKS[m](F.col(c)))).cast("int")
             for c, m in policy.items() if c in df.columns]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total.cast("int")
