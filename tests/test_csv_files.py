"""CSV folders read by blocks, against Python's own CSV reader.  All cells are made up for these tests."""

import csv
import random

import pytest

from retailstar.sources.csv_files import file_names, read_csv_files

COLUMNS = ("a", "b", "c")


@pytest.fixture()
def small_blocks(spark):
    """Blocks of a few bytes, so that cells, quotes and line ends fall on their edges."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_cells_survive_block_edges(spark, tmp_path, small_blocks):
    rng = random.Random(6)
    expected = {}
    for name, end in (("one two+three.csv", "\n"), ("sub/one two+three.csv", "\r\n")):
        rows = [["".join(rng.choices(["x", '"', ",", "\n", "\r\n", " ", "é"], k=rng.randint(1, 9))) for _ in COLUMNS] for _ in range(60)]
        rows = [[cell if cell.strip() else "y" for cell in row] for row in rows]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([["b", "extra", "a"], *[[r[1], "?", r[0]] for r in rows]])
        expected |= {(name, k + 1): (r[0], r[1], None) for k, r in enumerate(rows)}
    table = read_csv_files(spark, str(tmp_path), COLUMNS)
    assert spark.read.option("recursiveFileLookup", True).text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert {(r["file_name"], r["file_row"]): (r["a"], r["b"], r["c"]) for r in table.collect()} == expected


def test_odd_files(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "header.csv").write_text("a,b\n")
    (tmp_path / "blank.csv").write_bytes("﻿\n\n A ,b\n1,\n\n\"\",2".encode())
    (tmp_path / "open.csv").write_text('a,b\n1,"2\n3,4\n')
    rows = read_csv_files(spark, str(tmp_path), COLUMNS, {"A": "a"}).collect()
    found = {(r["file_name"], r["file_row"]): (r["a"], r["b"]) for r in rows}
    assert found[("open.csv", 2)] == ("3", "4") and len(found) == 4
    assert sorted(r["file_name"] for r in file_names(spark, str(tmp_path)).collect()) == ["blank.csv", "header.csv", "none.csv", "open.csv"]


def test_folder_of_empty_files(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    assert read_csv_files(spark, str(tmp_path), COLUMNS).count() == 0
