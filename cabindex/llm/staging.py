"""Intermediate tables that several later steps read, kept where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabindex.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as a table under the session's checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on shuffle files of
    executors that may be lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
