"""Source tables and their current state.

The operational tables arrive as change extracts: every insert or update of a
row was captured again with a new ``tbl_last_dt`` stamp, and a capture may be
repeated as an exact copy.  The current state of a key is its row with the
latest stamp.  The three reference tables (segment, category, subcategory) are
clean and read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.versions import STAMP, current_state, stamped_until

REFERENCE_TABLES = ("retail_segment", "retail_category", "retail_subcategory")

# Natural key of each change-extract table.
CHANGE_KEYS = {
    "retail_customer": ("customer_id",),
    "retail_product": ("product_id",),
    "retail_order": ("order_id",),
    "retail_order_line": ("order_id", "product_id"),
    "retail_return": ("return_id",),
}


MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)
TS = T.TimestampNTZType()

SCHEMAS = {
    "retail_segment": T.StructType([
        T.StructField("segment_id", T.StringType()), T.StructField("segment_name", T.StringType()),
        T.StructField(STAMP, TS)]),
    "retail_category": T.StructType([
        T.StructField("category_id", T.StringType()), T.StructField("category_name", T.StringType()),
        T.StructField(STAMP, TS)]),
    "retail_subcategory": T.StructType([
        T.StructField("subcategory_id", T.StringType()), T.StructField("subcategory_name", T.StringType()),
        T.StructField("category_id", T.StringType()), T.StructField(STAMP, TS)]),
    "retail_product": T.StructType([
        T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType()),
        T.StructField("subcategory_id", T.StringType()), T.StructField(STAMP, TS)]),
    "retail_customer": T.StructType([
        T.StructField(c, T.StringType()) for c in (
            "customer_id", "customer_name", "country", "state", "city", "postal_code", "market",
            "region", "segment_id")] + [T.StructField(STAMP, TS)]),
    "retail_order": T.StructType([
        T.StructField("order_id", T.StringType()), T.StructField("order_date", T.DateType()),
        T.StructField("order_priority", T.StringType()), T.StructField("customer_id", T.StringType()),
        T.StructField(STAMP, TS)]),
    "retail_order_line": T.StructType([
        T.StructField("order_id", T.StringType()), T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()), T.StructField("sales", MONEY),
        T.StructField("discount", RATE), T.StructField("profit", MONEY),
        T.StructField("ship_date", T.DateType()), T.StructField("ship_mode", T.StringType()),
        T.StructField("shipping_cost", MONEY), T.StructField(STAMP, TS)]),
    "retail_return": T.StructType([
        T.StructField("return_id", T.StringType()), T.StructField("return_status", T.StringType()),
        T.StructField("order_id", T.StringType()), T.StructField("return_region", T.StringType()),
        T.StructField(STAMP, TS)]),
    "retail_etl_run_log": T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("run_timestamp", TS),
        T.StructField("status", T.StringType()), T.StructField("phase", T.StringType()),
        T.StructField("records_extracted", T.LongType()),
        T.StructField("records_transformed", T.LongType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("created_at", TS), T.StructField("updated_at", TS)]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table, projected and cast to its declared schema."""
    df = spark.read.parquet(table_path(source_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """All (or the named) source tables as they are stored, versions included."""
    names = names or (REFERENCE_TABLES + tuple(CHANGE_KEYS))
    return {n: read_table(spark, source_dir, n) for n in names}


def current_sources(versions: dict[str, DataFrame], until=None) -> dict[str, DataFrame]:
    """Current state of every change-extract table, as of ``until`` when given.

    Reference tables pass through whole.
    """
    out = {}
    for name, df in versions.items():
        if name in CHANGE_KEYS:
            df = stamped_until(df, until)
            out[name] = current_state(df, CHANGE_KEYS[name])
        else:
            out[name] = df
    return out


def snapshot_extract(spark: SparkSession, source_dir: str, until=None) -> dict[str, DataFrame]:
    """Current state of all eight source tables (lazy)."""
    return current_sources(read_sources(spark, source_dir), until)


def record_key(name: str) -> F.Column:
    """One text key per row: the natural key, parts joined by '|'."""
    keys = CHANGE_KEYS[name]
    if len(keys) == 1:
        return F.col(keys[0])
    return F.concat_ws("|", *[F.col(k) for k in keys])
