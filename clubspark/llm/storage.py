"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clubspark.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame, written as Parquet to the shared folder and read back: computed once, lineage cut."""
    folder = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
