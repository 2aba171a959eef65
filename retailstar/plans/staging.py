"""Normalisation of the flat 24-column staging export into typed source rows.

The export repeats order, customer and product attributes on every line and
names segments, categories and subcategories instead of giving their ids.
Each entity is taken from its first export row (lowest numeric row_id) so
that rows of one order that disagree resolve the same way on every run;
names are matched to the reference tables ignoring case and surrounding
blanks, and unknown names get ids derived from the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.masks import strip

STAGED_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
                  "segment", "postal_code", "city", "state", "country", "region", "market", "product_id",
                  "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
                  "shipping_cost", "order_priority")

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)


def _text(c: str) -> F.Column:
    t = strip(F.col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def _date(c: str) -> F.Column:
    t = _text(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def _name_key(c: F.Column) -> F.Column:
    return F.lower(strip(c))


REJECTED_LINES = "rejected_lines"


def _first_per(df: DataFrame, keys) -> DataFrame:
    first = Window.partitionBy(*keys).orderBy(F.col("_row").asc_nulls_last(), "row_id")
    return df.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")


def typed_staging(staged: DataFrame) -> DataFrame:
    """Text cells trimmed and cast; repeated whole rows counted once."""
    content = [c for c in STAGED_COLUMNS if c != "row_id"]
    # The smallest row id of each repeated row, by number where it is one, so that every run keeps the same row.
    first = F.min(F.struct(F.col("row_id").try_cast("bigint").alias("n"), "row_id")).alias("first")
    cells = staged.select(*[_text(c).alias(c) for c in STAGED_COLUMNS]).groupBy(*content).agg(first) \
        .select(F.col("first.row_id").alias("row_id"), *content)
    return cells.select(
        "row_id", F.col("row_id").try_cast("bigint").alias("_row"), "order_id", _date("order_date").alias("order_date"),
        _date("ship_date").alias("ship_date"), "ship_mode", "customer_id", "customer_name", "segment", "postal_code",
        "city", "state", "country", "region", "market", "product_id", "category", "sub_category", "product_name",
        F.col("sales").try_cast(MONEY).alias("sales"),
        F.col("quantity").try_cast(T.DecimalType(18, 4)).try_cast(T.IntegerType()).alias("quantity"),
        F.col("discount").try_cast(RATE).alias("discount"), F.col("profit").try_cast(MONEY).alias("profit"),
        F.col("shipping_cost").try_cast(MONEY).alias("shipping_cost"), "order_priority")


def _new_id(prefix: str, *names: str) -> F.Column:
    """Id of a name that the source tables lack, from a hash of the whole normalised name; null without a name."""
    known = F.col(names[-1]).isNotNull()
    return F.when(known, F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(F.concat_ws("\u0001", *names), 256), 1, 16))))


def normalize_staging(staged: DataFrame, segments: DataFrame, categories: DataFrame,
                      subcategories: DataFrame) -> dict[str, DataFrame]:
    """The seven source tables derived from the export and, apart from them, the lines that fail with their reason."""
    rows = typed_staging(staged)
    seg_lookup = F.broadcast(segments.select(_name_key(F.col("segment_name")).alias("_seg"), "segment_id"))
    cat_lookup = F.broadcast(categories.select(_name_key(F.col("category_name")).alias("_cat"), "category_id"))
    sub_lookup = F.broadcast(subcategories.select(_name_key(F.col("subcategory_name")).alias("_sub"),
                                                  "category_id", "subcategory_id"))
    keyed = (rows.withColumn("_seg", _name_key(F.col("segment"))).join(seg_lookup, "_seg", "left")
             .withColumn("segment_id", F.coalesce("segment_id", _new_id("SEG-", "_seg")))
             .withColumn("_cat", _name_key(F.col("category"))).join(cat_lookup, "_cat", "left")
             .withColumn("category_id", F.coalesce("category_id", _new_id("CAT-", "_cat")))
             .withColumn("_sub", _name_key(F.col("sub_category")))
             .join(sub_lookup, ["_sub", "category_id"], "left")
             .withColumn("subcategory_id", F.coalesce("subcategory_id", _new_id("SUB-", "category_id", "_sub"))))
    segment_rows = _first_per(keyed.filter(F.col("segment").isNotNull()), ["segment_id"]).select(
        "segment_id", F.col("segment").alias("segment_name"))
    category_rows = _first_per(keyed.filter(F.col("category").isNotNull()), ["category_id"]).select(
        "category_id", F.col("category").alias("category_name"))
    subcategory_rows = _first_per(keyed.filter(F.col("sub_category").isNotNull()), ["subcategory_id"]).select(
        "subcategory_id", F.col("sub_category").alias("subcategory_name"), "category_id")
    product_rows = _first_per(keyed.filter(F.col("product_id").isNotNull()), ["product_id"]).select(
        "product_id", "product_name", "subcategory_id")
    customer_rows = _first_per(keyed.filter(F.col("customer_id").isNotNull()), ["customer_id"]).select(
        "customer_id", "customer_name", "country", "state", "city", "postal_code", "market", "region", "segment_id")
    order_rows = _first_per(keyed.filter(F.col("order_id").isNotNull()), ["order_id"]).select(
        "order_id", "order_date", "order_priority", "customer_id")
    lines = _first_per(keyed.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()),
                       ["order_id", "product_id"])
    reason = (F.when(F.col("sales").isNull(), F.lit("bad sales"))
              .when(F.col("quantity").isNull(), F.lit("bad quantity")))
    line_rows = lines.select("order_id", "product_id", "quantity", "sales", "discount", "profit", "ship_date",
                             "ship_mode", "shipping_cost", reason.alias("reject_reason"))
    rejected = line_rows.filter(F.col("reject_reason").isNotNull())
    line_rows = line_rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return {"retail_segment": segment_rows, "retail_category": category_rows, "retail_subcategory": subcategory_rows,
            "retail_product": product_rows, "retail_customer": customer_rows, "retail_order": order_rows,
            "retail_order_line": line_rows, REJECTED_LINES: rejected}
