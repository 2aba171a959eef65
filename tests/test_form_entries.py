"""Rows that a load of keyed-in forms adds to the source tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retailstar.plans import form_entries
from retailstar.plans.warehouse import write_tables
from retailstar.session import run_dir
from retailstar.sources.tables import CHANGE_KEYS, read_sources, read_table


def test_new_rows_fit_the_source_tables(spark, small_dir):
    src = read_sources(spark, small_dir)
    root = run_dir(spark, "test")
    entries = read_table(spark, small_dir, "retail_form_entry")
    checked = write_tables({"checked": form_entries.check_entries(entries, src)}, root)["checked"]
    new = write_tables(form_entries.new_source_rows(checked, src, "batch", dt.datetime(2027, 1, 6)), os.path.join(root, "new"))
    counts = {(r["form"], r["ok"]): r["count"] for r in checked.groupBy("form", F.col("reason").isNull().alias("ok")).count().collect()}
    assert new["retail_order"].count() == counts["order", True]
    assert new["retail_order_line"].count() == counts["line", True]
    assert new["retail_return"].count() == counts["return", True]
    assert new["rejects"].count() + sum(n for (_, ok), n in counts.items() if ok) == entries.count()
    for name, keys in CHANGE_KEYS.items():
        assert set(new[name].columns) == set(src[name].columns), name
        assert new[name].select(*keys).distinct().count() == new[name].count() > 0, name
        assert new[name].join(src[name], list(keys), "left_semi").isEmpty(), name
        assert new[name].filter(" OR ".join(f"{k} IS NULL" for k in keys)).isEmpty(), name
    people = src["retail_customer"].select("customer_id").unionByName(new["retail_customer"].select("customer_id"))
    assert new["retail_order"].join(people, "customer_id", "left_anti").isEmpty()
    assert new["retail_order"].filter(r"NOT order_id RLIKE '^(CE|EA|SO|WE|XX)-[0-9]{4}-.{2}[0-9]{6}-[0-9]{5}$'").isEmpty()
