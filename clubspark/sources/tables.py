"""Typed loading of the club tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubspark.session import python_workers_can_import, use_utc
from clubspark.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; no inference, pushdown stays on."""
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


class Tables:
    """Lazily read club tables of one folder: ``Tables(spark, d).booking``."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        use_utc(spark)
        python_workers_can_import(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, self.fmt)
        return self._cache[name]
