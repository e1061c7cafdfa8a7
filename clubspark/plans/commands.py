"""Command jobs: apply one route's logged commands to the club tables.

Each job writes the changed tables, the outcome per command and any outbox rows under
``out_dir`` (``tables/<name>``, ``outcomes``, ``outbox``), and returns the outcomes as
written.  Without ``out_dir`` they go to a new folder in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubspark.operators.commands import accounts, bookings, cards, equipment, members, notifications, payments
from clubspark.operators.commands.common import CommandResult
from clubspark.operators.demand import rebook_double_bookings as rebook
from clubspark.session import scratch_dir
from clubspark.sources.schemas import CLUB_TABLES
from clubspark.sources.tables import Tables
from clubspark.sources.writers import read_written, write_table


def _write(tables: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in tables.items():
        if not name.startswith("_"):
            write_table(df, f"{out_dir}/tables/{name}", name)


def _finish(result: CommandResult, out_dir: str | None) -> DataFrame:
    spark = result.outcomes.sparkSession
    out_dir = out_dir or scratch_dir(spark, "commands")
    _write(result.tables, out_dir)
    if result.outbox is not None:
        result.outbox.write.mode("overwrite").parquet(f"{out_dir}/outbox")
    result.outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes")


def _updated(table: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Write one changed table and return it as written."""
    _write({name: table}, out_dir)
    return read_written(table.sparkSession, f"{out_dir}/tables/{name}")


def confirm_emails(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(accounts.confirm_emails(t.api_request, t.verification_token, t.student), out_dir)


def resend_verifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(accounts.resend_verifications(t.api_request, t.student, t.verification_token), out_dir)


def request_password_resets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(accounts.request_password_resets(t.api_request, t.student, t.verification_token), out_dir)


def reset_passwords(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(accounts.reset_passwords(t.api_request, t.verification_token, t.student), out_dir)


def register_students(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(accounts.register_students(t.api_request, t.student, t.verification_token), out_dir)


def block_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(members.block_members(t.api_request, t.student, t.membership), out_dir)


def unblock_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(members.unblock_members(t.api_request, t.student, t.membership), out_dir)


def delete_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    tables = {name: getattr(t, name) for name in CLUB_TABLES}
    return _finish(members.delete_members(t.api_request, tables), out_dir)


def activate_memberships(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(members.activate_memberships(t.api_request, t.payment, t.student, t.membership), out_dir)


def request_renewals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(members.request_renewals(t.api_request, t.membership, t.student, t.verification_token), out_dir)


def process_renewals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(members.process_renewals(t.api_request, t.verification_token, t.membership), out_dir)


def admit_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    result = bookings.admit_bookings(t.api_request, t.booking, t.equipment, t.membership, t.student)
    reminders = bookings.schedule_reminders(result.tables["_accepted"], t.equipment, t.student, t.notification)
    result.tables["notification"] = t.notification.unionByName(reminders.drop("seq"))
    return _finish(result, out_dir)


def schedule_reminders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reminders of the admitted bookings, also appended to the notification table."""
    t = Tables(spark, tables_dir)
    result = bookings.admit_bookings(t.api_request, t.booking, t.equipment, t.membership, t.student)
    reminders = bookings.schedule_reminders(result.tables["_accepted"], t.equipment, t.student, t.notification)
    _write({"notification": t.notification.unionByName(reminders.drop("seq"))}, out_dir or scratch_dir(spark, "commands"))
    return reminders


def rebook_double_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(rebook(t.equipment, t.booking), out_dir)


def cancel_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(bookings.cancel_bookings(t.api_request, t.booking, t.notification), out_dir)


def add_equipment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(equipment.add_equipment(t.api_request, t.equipment), out_dir)


def patch_equipment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(equipment.patch_equipment(t.api_request, t.equipment), out_dir)


def delete_equipment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(equipment.delete_equipment(t.api_request, t.equipment, t.booking), out_dir)


def delete_by_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(equipment.delete_by_key(t.api_request, t.booking, t.membership_card, t.notification), out_dir)


def send_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(notifications.send_notifications(t.api_request, t.student, t.membership, t.notification), out_dir)


def retry_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(notifications.retry_notifications(t.api_request, t.notification), out_dir)


def apply_delivery_receipts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The notification table after its receipts, as written."""
    t = Tables(spark, tables_dir)
    updated = notifications.apply_delivery_receipts(t.notification, t.delivery_receipt)
    return _updated(updated, "notification", out_dir or scratch_dir(spark, "commands"))


def render_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notifications.render_messages(t.notification, t.student)


def initiate_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(payments.initiate_payments(t.api_request, t.student, t.payment), out_dir)


def checkout_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The requests to the payment gateway, as written to the outbox."""
    t = Tables(spark, tables_dir)
    result = payments.initiate_payments(t.api_request, t.student, t.payment)
    outbox = f"{out_dir or scratch_dir(spark, 'commands')}/outbox"
    payments.checkout_requests(result.tables["_accepted"], t.student).write.mode("overwrite").parquet(outbox)
    return spark.read.parquet(outbox)


def apply_gateway_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payment table after the gateway's events, as written; events without effect go to ``rejected``."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "commands")
    result = payments.apply_gateway_events(t.gateway_event, t.payment)
    result.outbox.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return _updated(result.tables["payment"], "payment", out_dir)


def stale_payment_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payments.stale_payment_statuses(t.gateway_event, t.payment)


def delete_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(payments.delete_payments(t.api_request, t.payment, t.membership, t.membership_card), out_dir)


def issue_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _finish(cards.issue_cards(t.api_request, t.membership, t.membership_card), out_dir)

