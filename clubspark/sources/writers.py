"""Sinks: curated table folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Large fact tables are laid out by month of their main date column.
MONTH_PARTITIONS = {"booking": "booking_date", "payment": "payment_date", "notification": "send_date",
                    "api_request": "ts"}
PARTITION_COL = "part_month"


def write_table(df: DataFrame, path: str, name: str | None = None, mode: str = "overwrite") -> None:
    """Write one table as Parquet; large facts are partitioned by month (``part_month``)."""
    w = df
    if name in MONTH_PARTITIONS:
        w = df.withColumn(PARTITION_COL, F.coalesce(F.date_format(MONTH_PARTITIONS[name], "yyyy-MM"), F.lit("none")))
        w.write.mode(mode).partitionBy(PARTITION_COL).parquet(path)
    else:
        w.write.mode(mode).parquet(path)


def read_written(spark, path: str) -> DataFrame:
    """Read a table written by ``write_table`` without its layout column."""
    df = spark.read.parquet(path)
    return df.drop(PARTITION_COL) if PARTITION_COL in df.columns else df


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, mode: str = "overwrite") -> None:
    for name, df in tables.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}", name, mode)
