"""Folders of CSV files read exactly, each file by as many tasks as it has blocks.

A line break inside a quoted cell looks like the end of a record, so Spark's own reader takes a file with such cells as a
whole.  Here files are read as plain lines, and the quotes decide: a line begins a record if an even number of quotes
stand before it in its file.  Each block counts its quotes and record starts, running totals over the blocks of a file
carry both on, and only the lines of records that span several lines are brought together.

Cells come by header name, as text: quotes, commas, line breaks and padding inside cells survive, and a blank cell is
null.  Files keep their names relative to the folder, so equal names in two subfolders stay apart.

Defined results for odd input: the header is the first line that isn't blank; other blank lines don't count as
rows; a file whose quotes don't pair up is read line by line; missing columns are null and unknown ones ignored; of two
columns with one name the first counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.session import run_dir
from retailstar.sources import sinks

def _name(path: Column, root: str) -> Column:
    """Name of a file relative to ``root``; Spark gives paths encoded as in urls, but for plus signs."""
    path = F.regexp_replace(path, "^(\\w+):///", "$1:/")
    return F.substring(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), len(root) + 2, 1 << 30)


def _root(spark: SparkSession, folder: str) -> str:
    path, files = sinks.hadoop_path(spark, folder)
    return files.makeQualified(path).toString()


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of every file in ``folder`` and its subfolders, empty files included."""
    paths = spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()
    return spark.createDataFrame([(p,) for p in paths], "path string").select(_name(F.col("path"), _root(spark, folder)).alias("file_name"))


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"')))


def _parsed(text: Column, width: int) -> Column:
    """Cells of one record as an array of ``width`` texts."""
    cells = [f"c{k}" for k in range(width)]
    record = F.from_csv(text, ", ".join(f"{c} string" for c in cells), {"multiLine": "true", "escape": '"'})
    return F.array(*(record[c] for c in cells))


def read_csv_files(spark: SparkSession, folder: str, columns, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rows of all CSV files in ``folder``: file_name, file_row (1-based within the file) and ``columns``.

    ``aliases`` maps other header names to those in ``columns``.
    """
    # Only a line feed ends a line here, so that carriage returns inside cells survive.
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(folder).select(
        _name(F.col("_metadata.file_path"), _root(spark, folder)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_line"), "value")
    of_block = Window.partitionBy("file_name", "_block").orderBy("_line")
    earlier = F.coalesce(F.sum(_quotes(F.col("value"))).over(of_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("_odd", earlier % 2 == 1).withColumn("_blank", F.col("value").isin("", "\r"))

    # Both cases are counted, as only the running totals tell whether a block begins inside a cell.
    def starts(inside: Column) -> Column:
        return F.count_if((F.col("_odd") == inside) & ~F.col("_blank"))

    in_file = Window.partitionBy("file_name").orderBy("_block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file_name", "_block").agg(
        F.sum(_quotes(F.col("value"))).alias("_quotes"), starts(F.lit(False)).alias("_even_starts"), starts(F.lit(True)).alias("_odd_starts"),
        F.count_if(~F.col("_blank")).alias("_filled"),
        F.min_by(F.when(~F.col("_blank"), F.col("value")), F.when(~F.col("_blank"), F.col("_line"))).alias("_first"))
    paired = F.sum("_quotes").over(Window.partitionBy("file_name")) % 2 == 0
    blocks = counts.withColumn("_paired", paired) \
        .withColumn("_inside", F.col("_paired") & (F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2 == 1)) \
        .withColumn("_starts", F.when(~F.col("_paired"), F.col("_filled")).when(F.col("_inside"), F.col("_odd_starts")).otherwise(F.col("_even_starts"))) \
        .withColumn("_records", F.coalesce(F.sum("_starts").over(before), F.lit(0))) \
        .withColumn("_header", F.regexp_replace(F.first("_first", True).over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), "^﻿|\r$", "")) \
        .select("file_name", "_block", "_paired", "_inside", "_records", "_header")
    work = run_dir(spark, "csv-blocks")
    blocks = sinks.read_parquet(spark, sinks.write_parquet(blocks, work))
    width = 1 + (blocks.agg(F.max(F.length("_header") - F.length(F.replace("_header", F.lit(","))))).first()[0] or 0)

    begins = ~F.col("_paired") | (F.col("_odd") == F.col("_inside"))
    lines = lines.join(blocks, ["file_name", "_block"]).withColumn("_begins", begins) \
        .withColumn("_record", F.col("_records") + F.count_if(F.col("_begins") & ~F.col("_blank")).over(of_block)) \
        .filter(~(F.col("_begins") & F.col("_blank")))
    whole = F.col("_begins") & (~F.col("_paired") | (_quotes(F.col("value")) % 2 == 0))
    parts = F.sort_array(F.collect_list(F.struct("_block", "_line", "value")))
    joined = lines.filter(~whole).groupBy("file_name", "_record", "_header").agg(
        F.array_join(F.transform(parts, lambda part: part.value), "\n").alias("value"))
    records = lines.filter(whole).select("file_name", "_record", "_header", "value").unionByName(joined).filter("_record > 1")

    names = F.transform(_parsed(F.col("_header"), width), lambda name: F.trim(name))
    if aliases:
        known = F.create_map(*(F.lit(text) for pair in aliases.items() for text in pair))
        names = F.transform(names, lambda name: F.coalesce(known[name], name))
    records = records.select("file_name", (F.col("_record") - 1).cast("int").alias("file_row"), names.alias("_names"),
                             _parsed(F.regexp_replace("value", "\r$", ""), width).alias("_cells"))
    return records.select("file_name", "file_row", *(F.get("_cells", F.array_position("_names", c).cast("int") - 1).alias(c) for c in columns))
