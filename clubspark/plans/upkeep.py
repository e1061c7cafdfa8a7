"""Jobs for daily upkeep, free slots, retention and token e-mails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clubspark.operators import demand, linked_accounts
from clubspark.operators import upkeep as U
from clubspark.plans.params import REPORT_AS_OF, SITE_URL
from clubspark.session import scratch_dir
from clubspark.sources.tables import Tables
from clubspark.sources.writers import write_table


def free_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.free_slots(t.equipment, t.booking)


def renewal_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.renewal_cohorts(Tables(spark, tables_dir).membership)


def daily_upkeep(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One row per changed row; the changed tables and the outbox go to ``out_dir`` (default: a new checkpoint folder)."""
    t = Tables(spark, tables_dir)
    changed, report, outbox = U.daily_upkeep({n: getattr(t, n) for n in ("membership", "booking", "notification")}, as_of)
    out_dir = out_dir or scratch_dir(spark, "upkeep")
    for name, df in changed.items():
        write_table(df, f"{out_dir}/tables/{name}", name)
    outbox.write.mode("overwrite").parquet(f"{out_dir}/outbox")
    return report


def render_token_emails(spark: SparkSession, tables_dir: str, base_url: str = SITE_URL) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.render_token_emails(t.verification_token, t.student, base_url)


def equipment_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand.equipment_peak_demand(t.equipment, t.booking)


def link_member_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_accounts.link_member_accounts(Tables(spark, tables_dir).student)
