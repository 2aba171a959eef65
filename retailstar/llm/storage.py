"""Intermediate results kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailstar.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither compute it again nor depend on executors that may be lost.
    """
    path = run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
