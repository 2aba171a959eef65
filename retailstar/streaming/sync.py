"""The stored warehouse kept current from streams of source change rows.

The five change-extract tables are read as file streams and unioned into one stream.  Each micro-batch is loaded into the
stored warehouse as a run of its own, with a row in the run log that carries the batch's number.  A batch that the
log holds is skipped, so replaying a batch or restarting the query changes nothing.  Late rows (old orders with new
stamps) are ordinary changes: nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.versions import STAMP
from retailstar.plans import runlog, stored_warehouse
from retailstar.session import run_dir
from retailstar.sources.tables import CHANGE_KEYS, SCHEMAS

ENVELOPE_FIELDS: list[T.StructField] = []
for _name in CHANGE_KEYS:
    for _f in SCHEMAS[_name].fields:
        if _f.name not in {f.name for f in ENVELOPE_FIELDS}:
            ENVELOPE_FIELDS.append(T.StructField(_f.name, _f.dataType))
ENVELOPE = T.StructType([T.StructField("source_table", T.StringType())] + ENVELOPE_FIELDS)


def _to_envelope(df: DataFrame, name: str) -> DataFrame:
    cols = set(SCHEMAS[name].fieldNames())
    return df.select(F.lit(name).alias("source_table"),
                     *[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in ENVELOPE_FIELDS])


def _by_table(batch: DataFrame) -> DataFrame:
    """The rows of a batch stored by source table, so that each table is read alone and the stream's files only once."""
    path = run_dir(batch.sparkSession, "batch")
    batch.write.partitionBy("source_table").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def _from_envelope(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("source_table") == name).select(*SCHEMAS[name].fieldNames())


def apply_change_batch(batch: DataFrame, batch_id: int, reference: dict[str, DataFrame], root: str) -> None:
    """Load one micro-batch of change rows; the first one brings the reference tables along."""
    spark = batch.sparkSession
    batch = _by_table(batch)
    changes = {n: _from_envelope(batch, n).distinct() for n in CHANGE_KEYS}
    if stored_warehouse.read_log(spark, root) is None:
        changes |= reference
    until = batch.agg(F.max(STAMP)).first()[0] or runlog.EPOCH_WATERMARK
    stored_warehouse.load_changes(spark, changes, root, until, batch=batch_id)


def change_stream_sync(spark: SparkSession, change_dirs: dict[str, str], reference: dict[str, DataFrame],
                       root: str, checkpoint: str, max_files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Drain the change folders (available-now trigger) into the warehouse; return its tables.

    ``change_dirs`` maps each change-extract table to a folder receiving
    Parquet files of its change rows, oldest first.  One batch takes all files that have arrived, or
    ``max_files_per_batch`` of each table.
    """
    limit = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    streams = [_to_envelope(spark.readStream.schema(SCHEMAS[n]).options(recursiveFileLookup=True, **limit).parquet(path), n)
               for n, path in change_dirs.items()]
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s)
    query = (unioned.writeStream
             .foreachBatch(lambda df, batch_id: apply_change_batch(df, batch_id, reference, root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return stored_warehouse.read_warehouse(spark, root)
