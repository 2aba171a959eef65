"""Monthly partitions: counts add up, reads are pruned, upkeep reports gaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar.plans import archives, partitions
from retailstar.session import run_dir
from retailstar.sources import month_tables
from retailstar.sources.tables import current_sources, read_sources


def test_partitioned_reads(spark, small_dir, tmp_path):
    src = current_sources(read_sources(spark, small_dir))
    path = run_dir(spark, "wide")
    counts = month_tables.write_table(partitions.wide_order_lines(src), path)
    lines_with_order = src["retail_order_line"].join(src["retail_order"].select("order_id"), "order_id").count()
    assert counts.agg(F.sum("row_count")).first()[0] == lines_with_order
    start, end = dt.date(2025, 1, 15), dt.date(2025, 3, 10)
    got = partitions.read_months(spark, path, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1][:200]
    full = (spark.read.parquet(path).filter((F.col("order_date") >= start) & (F.col("order_date") <= end))
            .select("order_id", "product_id", "order_date", "sales"))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    coverage = partitions.partition_coverage(spark.read.parquet(path), dt.datetime(2026, 12, 3))
    last = coverage.orderBy(F.col("range_start").desc()).first()
    assert (last.partition_name, last.range_end, last.row_count) == ("orders_2027_01", dt.date(2027, 2, 1), 0)


def _files(path):
    return {f: f.stat().st_mtime_ns for f in path.rglob("*") if f.is_file()}


@pytest.fixture()
def stored(spark, tmp_path):
    """A table of four months with odd cells, made up for the tests."""
    rows = [("2020-01", "a", None), ("2020-01", "b", ""), ("2020-01", "b", ""), ("2020-02", " x ", 'say "no",\r\nor\n'),
            ("2020-03", "c", "\\"), ("2020-04", "d", "é")]
    path = tmp_path / "table"
    month_tables.write_table(spark.createDataFrame(rows, "month string, order_id string, note string"), str(path))
    return path


def test_archive_and_drop_one_month(spark, stored, tmp_path):
    assert tuple(archives.archive_month(spark, str(stored), "2020-02", str(tmp_path / "archive")).first()) == ("2020-02", 1)
    assert tuple(archives.archive_month(spark, str(stored), "2019-01", str(tmp_path / "none")).first()) == ("2019-01", 0)
    kept = archives.read_archive(spark, str(tmp_path / "archive"), ["order_id", "note", "month"]).first()
    assert tuple(kept) == (" x ", 'say "no",\r\nor\n', "2020-02")
    before = _files(stored)
    assert tuple(archives.drop_month(spark, str(stored), "2020-02").first()) == ("2020-02", False, 0)
    assert month_tables.read_table(spark, str(stored)).count() == 6
    assert tuple(archives.drop_month(spark, str(stored), "2020-02", confirm=True).first()) == ("2020-02", True, 1)
    assert _files(stored) == before
    assert {r["month"] for r in month_tables.read_table(spark, str(stored)).collect()} == {"2020-01", "2020-03", "2020-04"}


def test_old_months_are_archived_then_removed(spark, stored, tmp_path):
    def retire(keep, folder):
        report = archives.retire_old_months(spark, {"notes": str(stored)}, str(tmp_path / folder), keep)
        return {tuple(r)[1:] for r in report.collect()}

    assert retire(2, "one") == {("2020-01", 3, 3, 0), ("2020-02", 1, 1, 0), ("2020-03", 1, 0, 1), ("2020-04", 1, 0, 1)}
    assert retire(2, "two") == {("2020-03", 1, 0, 1), ("2020-04", 1, 0, 1)}
    assert not (tmp_path / "two").exists()


@pytest.mark.parametrize("damage", ["dropDuplicates", "fewer", "other cell"])
def test_damaged_archive_keeps_its_month(spark, stored, tmp_path, monkeypatch, damage):
    write = archives.write_archive

    def damaged(rows, folder):
        first = F.col("month") == "2020-01"
        changed = {"dropDuplicates": rows.dropDuplicates(), "fewer": rows.filter(~first | (F.col("order_id") != "a")),
                   "other cell": rows.withColumn("note", F.when(first, F.coalesce("note", F.lit(""))).otherwise(F.col("note")))}
        write(changed[damage], folder)

    monkeypatch.setattr(archives, "write_archive", damaged)
    report = archives.retire_old_months(spark, {"notes": str(stored)}, str(tmp_path / "archive"), 2).collect()
    assert {tuple(r)[1:] for r in report if r["month"] < "2020-03"} == {("2020-01", 3, 0, 3), ("2020-02", 1, 1, 0)}
    assert set(month_tables.listed_months(spark, str(stored))) == {"2020-01", "2020-03", "2020-04"}


def test_distribution_and_health_match_the_files(spark, stored):
    table = month_tables.read_table(spark, str(stored))
    found = {r["month"]: r for r in partitions.partition_distribution({"notes": table}).collect()}
    for month, rows in month_tables.listed_months(spark, str(stored)).items():
        sizes = [f.stat().st_size for f in (stored / f"month={month}").glob("*.parquet")]
        assert (found[month]["row_count"], found[month]["size_bytes"]) == (rows, sum(sizes))
    health = partitions.partition_health(partitions.partition_distribution({"notes": table})).first()
    assert (health["table_name"], health["partition_count"], health["total_rows"]) == ("notes", 4, 6)


def test_next_month_rolls_over():
    assert partitions.next_month(dt.datetime(2026, 12, 31)) == dt.date(2027, 1, 1)
    assert partitions.next_month(dt.date(2026, 3, 5)) == dt.date(2026, 4, 1)
