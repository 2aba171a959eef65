"""The source tables of a folder as DuckDB views, for comparing jobs with their reference SQL."""

import glob
import os

import duckdb


def duck_for(folder: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con
