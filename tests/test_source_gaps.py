"""Failing rows are held back and released; rows deleted at the source leave the stored warehouse."""

import datetime as dt

from retailstar import jobs
from retailstar.plans import held_rows
from retailstar.session import run_dir
from retailstar.sources.tables import SCHEMAS

from duck import duck_for

DAY = dt.datetime(2024, 1, 1)


def test_runs_match_sql(spark, small_dir):
    got = sorted(map(tuple, jobs.held_back_refresh(spark, small_dir).collect()))
    assert got == sorted(map(tuple, duck_for(small_dir).execute(held_rows.HELD_BACK_REFRESH_SQL).fetchall()))
    assert any(r[3] for r in got)


def _made_up(spark, **tables):
    """Source tables with a few rows made up for the test; columns left out are null."""
    out = {}
    for name, schema in SCHEMAS.items():
        if name != "retail_etl_run_log":
            rows = [tuple(row.get(f) for f in schema.fieldNames()) for row in tables.get(name, [])]
            out[name] = spark.createDataFrame(rows, schema)
    return out
