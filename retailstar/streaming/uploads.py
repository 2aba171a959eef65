"""Order uploads ingested as they arrive, with the bulk load's accept and reject rules.

Upload rows arrive as files in a folder; each micro-batch is applied with
``foreachBatch``.  The rows accepted by earlier batches count as existing
source rows, so a replayed or restarted batch produces
exactly the same rows: nothing is applied twice and nothing is lost.  Each
batch writes into a new attempt folder and is made visible by a commit row,
so a replay never overwrites what an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.plans import ingest
from retailstar.sources import sinks

UPLOAD_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("file_row", T.IntegerType())]
                             + [T.StructField(c, T.StringType()) for c in ingest.ORDER_UPLOAD_COLUMNS])


OUTPUTS = ("status", "retail_order", "retail_order_line", "rejects")


def _commits(spark: SparkSession, out_root: str) -> DataFrame | None:
    if not sinks.path_exists(spark, f"{out_root}/commits"):
        return None
    return spark.read.parquet(f"{out_root}/commits")


def committed(spark: SparkSession, out_root: str, name: str) -> DataFrame | None:
    """Rows of one output written by committed batches (columns ``batch`` and the output's own)."""
    commits = _commits(spark, out_root)
    if commits is None or not sinks.path_exists(spark, f"{out_root}/{name}"):
        return None
    rows = spark.read.parquet(f"{out_root}/{name}")
    return rows.join(commits.select("batch", "attempt"), ["batch", "attempt"], "left_semi").drop("attempt")


def apply_upload_batch(batch: DataFrame, batch_id: int, versions: dict[str, DataFrame], out_root: str, now) -> None:
    """Apply one micro-batch of upload rows against the sources plus earlier accepted rows.

    Outputs go to a new attempt folder per batch; the commit row, appended
    last, makes them visible.  A batch already committed is skipped, so a
    replay changes nothing.
    """
    spark = batch.sparkSession
    commits = _commits(spark, out_root)
    if commits is not None and not commits.filter(F.col("batch") == batch_id).isEmpty():
        return
    earlier = {name: committed(spark, out_root, name) for name in ("retail_order", "retail_order_line")}
    earlier = {name: df.filter(F.col("batch") < batch_id).select(*versions[name].columns) for name, df in earlier.items() if df is not None}
    src = dict(versions)
    if "retail_order_line" in earlier:
        src["retail_order_line"] = versions["retail_order_line"].unionByName(earlier["retail_order_line"])
    attempt = sinks.new_attempt()

    def folder(name: str) -> str:
        return f"{out_root}/{name}/batch={batch_id}/attempt={attempt}"

    status = ingest.order_upload_status(ingest.coerce_order_rows(batch), src, earlier.get("retail_order"))
    sinks.write_parquet(status, folder("status"))
    stored = spark.read.parquet(folder("status"))
    headers, lines = ingest.accepted_orders(stored, now)
    sinks.write_parquet(headers, folder("retail_order"))
    sinks.write_parquet(lines, folder("retail_order_line"))
    sinks.write_parquet(ingest.rejects(stored), folder("rejects"))
    commit = spark.createDataFrame([(batch_id, attempt, now)], "batch int, attempt string, committed_at timestamp_ntz")
    sinks.write_parquet(commit, f"{out_root}/commits", mode="append")


def upload_stream_ingest(spark: SparkSession, upload_dir: str, versions: dict[str, DataFrame], out_root: str,
                         checkpoint: str, max_files_per_batch: int | None = None, now=None) -> DataFrame:
    """Drain the upload folder (available-now trigger), then return the per-row answers so far.

    ``upload_dir`` receives Parquet files of upload rows; each file holds whole
    upload files, and files are taken oldest first.  One batch takes all files that
    have arrived, or ``max_files_per_batch`` of them: rows are judged in file order within a
    batch too, so the answers are the same.  ``checkpoint`` records
    progress, so a stopped run resumes with the next unprocessed file.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    limit = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    stream = spark.readStream.schema(UPLOAD_SCHEMA).options(recursiveFileLookup=True, **limit).parquet(upload_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: apply_upload_batch(df, batch_id, versions, out_root, now))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return upload_results(spark, out_root)


def upload_results(spark: SparkSession, out_root: str) -> DataFrame:
    """The per-row answers of all committed batches."""
    return ingest.order_upload_result(committed(spark, out_root, "status"))
