"""Data-quality jobs: row, unique and reference checks, defaults, curated ingest, dense numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.functions.ids import dense_numbers
from clubspark.operators import quality as Q
from clubspark.plans.params import LOAD_TIME
from clubspark.session import checkpoint_dir, scratch_dir
from clubspark.sources.requests import distinct_seq
from clubspark.sources.schemas import CLUB_TABLES
from clubspark.sources.tables import Tables
from clubspark.sources.writers import read_written, write_table


def _club(spark, tables_dir) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: getattr(t, name) for name in CLUB_TABLES}


def check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_rows(_club(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique(_club(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_references(_club(spark, tables_dir))


def apply_defaults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill defaults, write the filled tables and return the per-column fill counts."""
    filled, counts = Q.apply_defaults(_club(spark, tables_dir), LOAD_TIME)
    out = out_dir or scratch_dir(spark, "defaults")
    for name, df in filled.items():
        write_table(df, f"{out}/{name}", name)
    return counts


def ingest_club_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, normalise, check and quarantine the eight tables; write curated and quarantine folders.

    The output folder is fixed per source folder unless given, and each run
    overwrites it, so a rerun replaces its own output.
    """
    import hashlib

    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    out = out_dir or f"{checkpoint_dir(spark)}/curated-{tag}"
    source = _club(spark, tables_dir)
    flagged = Q.quarantine_flags(source)
    for name in CLUB_TABLES:
        df = flagged[name].persist()
        write_table(df.where(F.size("__rules") == 0).drop("__rules"), f"{out}/curated/{name}", name)
        df.where(F.size("__rules") > 0).withColumnRenamed("__rules", "broken_rules").write.mode("overwrite").parquet(
            f"{out}/quarantine/{name}")
        df.unpersist()
    dup = Q.check_unique(_club(spark, tables_dir))
    dup.write.mode("overwrite").parquet(f"{out}/duplicate_keys")
    parts = []
    for name in CLUB_TABLES:
        kept = read_written(spark, f"{out}/curated/{name}").agg(F.count(F.lit(1)).alias("w"))
        bad = spark.read.parquet(f"{out}/quarantine/{name}").agg(F.count(F.lit(1))).scalar()
        parts.append(kept.select(
            F.lit(name).alias("table_name"), source[name].agg(F.count(F.lit(1))).scalar().alias("rows_read"),
            bad.alias("rows_quarantined"), F.col("w").alias("rows_written"),
        ))
    return Q._union(parts)


def load_seed_if_absent(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the rows of ``seed_row`` that the club tables lack; writes the tables to ``out_dir`` if given."""
    checkpoint_dir(spark)
    tables, report = Q.load_if_absent(_club(spark, tables_dir), Tables(spark, tables_dir).seed_row)
    for name, df in tables.items() if out_dir else ():
        write_table(df, f"{out_dir}/{name}", name)
    return report


def assign_ids(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Dense request numbers after ``start`` in seq order over the distinct seqs of the request log."""
    seqs = distinct_seq(Tables(spark, tables_dir).api_request.select("seq"))
    return dense_numbers(seqs, "seq", "request_no", start)


# Reference SQL (DuckDB dialect): dense request numbers in seq order.
ASSIGN_IDS_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS request_no FROM (SELECT DISTINCT seq FROM api_request)
"""
