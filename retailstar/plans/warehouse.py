"""Warehouse runs: full build, phase-by-phase build and the shared built copy.

A run writes each dimension, reads it back, builds the facts from the written
dimensions (so fact keys always agree with the stored dimension keys), writes
the facts and appends the run-log row last, as the commit marker.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import session as sess
from retailstar.plans import runlog, star
from retailstar.sources import sinks
from retailstar.sources.tables import read_sources, current_sources, read_table


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_dir(root, name)) for name in star.WAREHOUSE_TABLES}


def record_counts(tables: dict[str, DataFrame], names=None) -> DataFrame:
    """One row per table with its row count, as a single union of counts."""
    names = list(names or tables)
    parts = [tables[n].agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(n).alias("table_name"), "record_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# What the build reads of the sources that it uses more than once.
REUSED_SOURCES = {
    "retail_order": ("order_id", "order_date", "customer_id"),
    "retail_order_line": ("order_id", "product_id", "quantity", "sales", "discount", "profit", "ship_date", "shipping_cost"),
    "retail_return": ("return_id", "return_status", "order_id", "return_region", "tbl_last_dt"),
}


def write_star(src: dict[str, DataFrame], root: str, now, today=None) -> dict[str, DataFrame]:
    """Write the six tables under ``root`` and return them read back.

    The current state of orders, lines and returns feeds the calendar and
    both facts; it is persisted for the duration of the build (memory, then
    local disk; a lost block is recomputed from the same deterministic plan)
    so the de-duplication runs once.
    """
    spark = next(iter(src.values())).sparkSession
    held = {n: src[n].select(*columns).persist(StorageLevel.MEMORY_AND_DISK) for n, columns in REUSED_SOURCES.items() if n in src}
    try:
        return _write_star(spark, src | held, root, now, today)
    finally:
        for df in held.values():
            df.unpersist()


def _write_star(spark, src, root, now, today):
    def write_dimension(name, build):
        sinks.write_parquet(build(), table_dir(root, name))
        return spark.read.parquet(table_dir(root, name))

    builders = star.dimension_builders(src, now, today)
    written = sinks.run_concurrently({name: (lambda n=name, b=b: write_dimension(n, b))
                                      for name, b in builders.items()})
    sales = star.fact_sales(src["retail_order_line"], src["retail_order"], src["retail_return"],
                            written, now)
    sinks.write_parquet(sales, table_dir(root, "fact_sales"))
    written["fact_sales"] = spark.read.parquet(table_dir(root, "fact_sales"))
    returns = star.fact_return(src["retail_return"], src["retail_order"], written,
                               written["fact_sales"], now)
    sinks.write_parquet(returns, table_dir(root, "fact_return"))
    written["fact_return"] = spark.read.parquet(table_dir(root, "fact_return"))
    return written


def append_run(spark: SparkSession, root: str, base_log: DataFrame, status: str, phase: str, now,
               extracted=None, transformed=None, loaded=None, error=None, watermark=None) -> DataFrame:
    """Append one run row to the warehouse's log (seeded from ``base_log`` on first use).

    The row is the last thing a run writes: its presence marks the run as done.
    """
    path = table_dir(root, "etl_log")
    if path_exists(spark, path):
        log = spark.read.parquet(path)
    else:
        log = runlog.with_watermark_column(base_log).select(*runlog.LOG_COLUMNS)
        sinks.write_parquet(log, path)
        log = spark.read.parquet(path)
    row = runlog.run_row(spark, runlog.next_run_id(log), status, phase, now, extracted, transformed,
                         loaded, error, watermark)
    sinks.write_parquet(row, path, mode="append")
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def full_star_build(spark: SparkSession, source_dir: str, root: str, now=None, until=None) -> DataFrame:
    """Build the warehouse from the current state of every source table and log the run.

    Returns the row count of each warehouse table.  A failure logs FAILED with
    0 loaded rows and re-raises.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    versions = read_sources(spark, source_dir)
    base_log = read_table(spark, source_dir, "retail_etl_run_log")
    src = current_sources(versions, until)
    try:
        written = write_star(src, root, now)
    except Exception as exc:
        append_run(spark, root, base_log, "FAILED", "full", now, loaded=0, error=str(exc),
                   watermark=until)
        raise
    counts = record_counts(written, star.WAREHOUSE_TABLES)
    loaded = written["fact_sales"].count()
    append_run(spark, root, base_log, "SUCCESS", "full", now, extracted=None, transformed=None,
               loaded=loaded, watermark=until)
    return counts


_BUILT: dict[tuple[str, str], str] = {}


def shared_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The warehouse built from ``source_dir``, built once per session and reused.

    Reports run over this stored copy, as they would over a production
    warehouse, instead of re-deriving the star for every question.
    """
    key = (os.path.abspath(source_dir), sess.checkpoint_dir(spark) or "")
    root = _BUILT.get(key)
    if root is None or not path_exists(spark, table_dir(root, "fact_return")):
        root = sess.run_dir(spark, "warehouse")
        versions = read_sources(spark, source_dir)
        write_star(current_sources(versions), root, dt.datetime.now().replace(microsecond=0))
        _BUILT[key] = root
    return read_warehouse(spark, root)


# ---------------------------------------------------------------- incremental runs

def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write tables that don't depend on each other side by side; returns them read back."""
    def write(name: str, df: DataFrame) -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(sinks.write_parquet(df, table_dir(root, name)))

    return sinks.run_concurrently({name: partial(write, name, df) for name, df in tables.items()})


def incremental_refresh(versions_until: dict[str, DataFrame], changes: dict[str, DataFrame],
                        dw: dict[str, DataFrame], root: str, now, mode: str = "upsert") -> dict[str, DataFrame]:
    """Apply one set of change rows to the warehouse ``dw``; write the new version under ``root``.

    ``mode`` is the fact load mode: "upsert" (default) or "append" (audit
    trail).  Returns the new tables read back, plus ``_touched_lines``: the
    sales-fact rows rebuilt by this run.
    """
    from retailstar.plans import refresh
    spark = next(iter(dw.values())).sparkSession
    dims = write_tables(refresh.refresh_dimensions(versions_until, changes, dw, now), root)
    work = table_dir(root, "_work")
    touched = write_tables({"touched": refresh.touched_orders(versions_until, changes, dw)}, work)["touched"]
    state = write_tables(refresh.touched_state(versions_until, touched), work)
    sales = write_tables({"fact_sales": refresh.refresh_sales(state, touched, dw, dims, now, mode)},
                         root)["fact_sales"]
    returns = write_tables({"fact_return": refresh.refresh_returns(state, touched, dw, dims, sales, now, mode)},
                           root)["fact_return"]
    out = {**dims, "fact_sales": sales, "fact_return": returns}
    out["_touched_lines"] = sales.join(touched, "order_id", "left_semi")
    return out


def refresh_counts(tables: dict[str, DataFrame], changed: dict[str, int]) -> DataFrame:
    """Per warehouse table: change rows extracted from the sources that feed it, and final rows."""
    from retailstar.plans import refresh
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, sum(changed.get(t, 0) for t in refresh.FEEDS[name])) for name in star.WAREHOUSE_TABLES]
    changes = spark.createDataFrame(rows, "table_name string, changed_rows bigint")
    return changes.join(record_counts(tables, star.WAREHOUSE_TABLES), "table_name")


# ---------------------------------------------------------------- phase-by-phase runs

PHASES = ("extract", "transform", "load")


def phase_table(spark: SparkSession, phase_dir: str, name: str) -> DataFrame:
    """A table saved by a phase: its finished attempt."""
    path = sinks.finished_attempt(spark, table_dir(phase_dir, name))
    if path is None:
        raise RuntimeError(f"{name} has no finished output under {phase_dir}")
    return spark.read.parquet(path)


def run_phase(spark: SparkSession, phase: str, source_dir: str, stage_dir: str, now) -> None:
    """Run one phase from the saved output of the previous one; finished tables are skipped.

    extract: current source rows -> stage/extract; transform: star tables ->
    stage/transform (dimensions first, facts from the saved dimensions); load:
    saved transform output -> stage/load.  Each table is written once into an
    attempt folder; a stopped run's unfinished attempt is left aside, never
    overwritten.
    """
    extract_dir, transform_dir, load_dir = (table_dir(stage_dir, p) for p in PHASES)
    if phase == "extract":
        src = current_sources(read_sources(spark, source_dir))
        for name, df in src.items():
            sinks.write_once(spark, table_dir(extract_dir, name), lambda df=df: df)
    elif phase == "transform":
        src = {n: phase_table(spark, extract_dir, n) for n in _extract_names()}
        for name, build in star.dimension_builders(src, now).items():
            sinks.write_once(spark, table_dir(transform_dir, name), build)
        saved = {n: phase_table(spark, transform_dir, n) for n in star.DIMENSIONS}
        sinks.write_once(spark, table_dir(transform_dir, "fact_sales"), lambda: star.fact_sales(
            src["retail_order_line"], src["retail_order"], src["retail_return"], saved, now))
        sales = phase_table(spark, transform_dir, "fact_sales")
        sinks.write_once(spark, table_dir(transform_dir, "fact_return"), lambda: star.fact_return(
            src["retail_return"], src["retail_order"], saved, sales, now))
    elif phase == "load":
        for name in star.WAREHOUSE_TABLES:
            sinks.write_once(spark, table_dir(load_dir, name),
                             lambda name=name: phase_table(spark, transform_dir, name))
    else:
        raise ValueError(f"unknown phase {phase!r}")


def _extract_names():
    from retailstar.sources.tables import CHANGE_KEYS, REFERENCE_TABLES
    return REFERENCE_TABLES + tuple(CHANGE_KEYS)


def staged_build(spark: SparkSession, source_dir: str, stage_dir: str, now) -> dict[str, DataFrame]:
    """All three phases in order; rerunning after a stop resumes at the first unfinished table."""
    for phase in PHASES:
        run_phase(spark, phase, source_dir, stage_dir, now)
    return {n: phase_table(spark, table_dir(stage_dir, "load"), n) for n in star.WAREHOUSE_TABLES}
