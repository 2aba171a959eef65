"""Table and file sinks.

Warehouse tables are Parquet folders.  A table is never overwritten while a
plan reads it: each write goes to a new folder and readers are pointed at it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 5_000_000
PARQUET = {"compression": "zstd"}
EXACT_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    writer = df.write.mode(mode).options(maxRecordsPerFile=ROWS_PER_FILE, **PARQUET)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header row, one folder of part files; padding, quotes and line breaks survive."""
    df.write.mode(mode).options(header=True, **EXACT_CSV).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV with a header, every column read as text (no inference)."""
    reader = spark.read.options(header=True, inferSchema=False, multiLine=True, **EXACT_CSV)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent zero-argument tasks (each submitting its own Spark jobs) side by side.

    Spark schedules jobs from several threads at once, so small independent
    writes fill the executors instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


# ---------------------------------------------------------------- write-once attempts
#
# A step that may be rerun (a stopped phase, a replayed stream batch) writes
# into a new ``attempt=<id>`` folder and never overwrites: the finished attempt
# is the one with Spark's ``_SUCCESS`` marker, or the one a commit record
# names.  Nothing earlier runs wrote is ever deleted.

def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the file system it lies on, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def new_attempt() -> str:
    import uuid
    return "a" + uuid.uuid4().hex[:16]


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The first attempt folder under ``base`` whose write finished, or None."""
    p, fs = hadoop_path(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.isDirectory() and s.getPath().getName().startswith("attempt="))
    for name in names:
        if path_exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def write_once(spark: SparkSession, base: str, build) -> str:
    """Write ``build()`` to a new attempt under ``base`` unless one already finished.

    ``build`` is only called when a write is needed.  Returns the finished folder.
    """
    done = finished_attempt(spark, base)
    if done is not None:
        return done
    path = f"{base}/attempt={new_attempt()}"
    write_parquet(build(), path)
    return path
