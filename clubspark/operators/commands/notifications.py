"""Notification commands: sending, retrying, delivery receipts and the mail merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubspark.functions.columns import date_text, html_escape, only_digits_to_long, trim_ws, valid_email
from clubspark.operators.commands.common import CommandResult, commands, first_error, first_per_key, number_accepted
from clubspark.operators.windows import current_membership
from clubspark.sources.requests import text_field

RENEWAL_REMINDER = "membership_renewal_reminder"
NOTIFICATION_COLS = ["notification_id", "student_id", "notification_type", "message", "recipient_email", "send_date",
                     "delivery_status"]
MESSAGE_LIMIT = 4000
RETRY_FALLBACK = "Something changed in your club account. Sign in to see what."


def send_notifications(api: DataFrame, student: DataFrame, membership: DataFrame,
                       notification: DataFrame) -> CommandResult:
    """Add pending notifications after checking the recipient; renewal reminders need an active membership."""
    cmds = commands(api, "POST", exact="/notifications/send").select(
        "seq", "ts", text_field("v", "studentId").alias("student_id"),
        text_field("v", "notificationType").alias("notification_type"),
        text_field("v", "recipientEmail").alias("recipient_email"))
    cur = current_membership(membership).select("student_id", F.col("end_date").alias("__end"))
    known = student.select("student_id", "first_name", F.lit(True).alias("__known")).dropDuplicates(["student_id"])
    out = cmds.join(cur, "student_id", "left").join(known, "student_id", "left").withColumn("error_code", first_error(
        (F.col("student_id").isNull() | F.col("notification_type").isNull() | ~valid_email("recipient_email"),
         "VALIDATION_ERROR"),
        ((F.col("notification_type") == RENEWAL_REMINDER) & F.col("__end").isNull(), "NOT_FOUND"),
        (F.col("__known").isNull(), "FK_VIOLATION"),
    )).withColumn("accepted", F.col("error_code").isNull())
    out = number_accepted(out, notification, "notification_id")
    outcomes = out.select("seq", "accepted", "error_code", "notification_id")
    message = F.when(
        F.col("notification_type") == RENEWAL_REMINDER,
        F.format_string("Your club membership ends on %s. Renew it to keep booking equipment.", date_text("__end")),
    ).otherwise(F.concat(F.lit("Something changed in your club account: "), F.regexp_replace("notification_type", "_", " "), F.lit(".")))
    new_rows = out.where("accepted").select(
        "notification_id", "student_id", "notification_type", message.alias("message"), "recipient_email",
        F.col("ts").alias("send_date"), F.lit("pending").alias("delivery_status"))
    outbox = new_rows.select(F.col("recipient_email").alias("to"), "notification_id", "notification_type", "message")
    return CommandResult(outcomes, {"notification": notification.unionByName(new_rows)}, outbox)


def retry_notifications(api: DataFrame, notification: DataFrame) -> CommandResult:
    """Re-queue failed notifications (each once) with the stored message cut to 4,000 characters."""
    cmds = commands(api, "POST", pattern=r"/notifications/([^/]+)/retry").select(
        "seq", only_digits_to_long("p1").alias("notification_id"))
    n = notification.select("notification_id", F.col("delivery_status").alias("__status"), F.lit(True).alias("__found"))
    out = cmds.join(n, "notification_id", "left").withColumn("pre", first_error(
        (F.col("__found").isNull(), "NOT_FOUND"),
        (~F.coalesce(F.col("__status") == "failed", F.lit(False)), "INVALID_STATUS"),
    ))
    ok = first_per_key(out.where(F.col("pre").isNull()), ["notification_id"])
    out = ok.unionByName(out.where(F.col("pre").isNotNull()).withColumn("__first", F.lit(False))).withColumn(
        "error_code", F.coalesce("pre", F.when(~F.col("__first"), F.lit("INVALID_STATUS")))
    ).withColumn("accepted", F.col("error_code").isNull())
    outcomes = out.select("seq", "accepted", "error_code", "notification_id")
    requeued = out.where("accepted").select("seq", "notification_id")
    flip = requeued.select("notification_id").withColumn("__q", F.lit(True))
    new_n = notification.join(flip, "notification_id", "left").withColumn(
        "delivery_status", F.when(F.col("__q"), F.lit("pending")).otherwise(F.col("delivery_status"))).drop("__q")
    outbox = requeued.join(notification, "notification_id").select(
        "seq", "notification_id", F.col("recipient_email").alias("to"),
        F.concat(F.lit("Club Notification: "), F.col("notification_type")).alias("subject"),
        F.coalesce(F.substring("message", 1, MESSAGE_LIMIT), F.lit(RETRY_FALLBACK)).alias("body"))
    return CommandResult(outcomes, {"notification": new_n}, outbox)


def apply_delivery_receipts(notification: DataFrame, receipt: DataFrame) -> DataFrame:
    """Latest receipt per notification decides: delivered -> sent at the report time, else failed.

    Receipts are reduced to one row per notification (``max_by`` over
    (reported_at, delivered)) before the join, so repeated receipts cost one
    partial aggregate, not a join fan-out.
    """
    latest = receipt.groupBy("notification_id").agg(
        F.max_by(F.struct("reported_at", "delivered"), F.struct("reported_at", "delivered")).alias("r")
    ).select("notification_id", F.col("r.reported_at").alias("__at"), F.col("r.delivered").alias("__ok"))
    return notification.join(latest, "notification_id", "left").select(
        "notification_id", "student_id", "notification_type", "message", "recipient_email",
        F.when(F.col("__ok"), F.col("__at")).otherwise(F.col("send_date")).alias("send_date"),
        F.when(F.col("__ok").isNull(), F.col("delivery_status"))
        .when(F.col("__ok"), F.lit("sent")).otherwise(F.lit("failed")).alias("delivery_status"),
    )


# Subject line per notification type; other types get the generic one.
SUBJECTS = {
    "email_verification": "Verify your club e-mail address",
    "password_reset": "Reset your club password",
    "booking_reminder": "Your equipment booking is coming up",
    "membership_renewal_reminder": "Your club membership is ending soon",
    "membership_renewal": "Renew your club membership",
}
GENERIC_SUBJECT = "A message from the club"


def render_messages(notification: DataFrame, student: DataFrame, base_url: str = "https://club.example.org") -> DataFrame:
    """Mail-merge queued notifications into (to, subject, html), escaping every data value."""
    s = student.select("student_id", trim_ws("first_name").alias("__fn")).dropDuplicates(["student_id"])
    q = notification.where(F.col("delivery_status").isin("pending", "scheduled") & F.col("recipient_email").isNotNull())
    subject = F.lit(GENERIC_SUBJECT)
    for t, text in reversed(list(SUBJECTS.items())):
        subject = F.when(F.col("notification_type") == t, F.lit(text)).otherwise(subject)
    greeting = F.when(F.col("__fn").isNotNull(), F.concat(F.lit("<p>Hello "), html_escape("__fn"), F.lit(",</p>"))) \
        .otherwise(F.lit("<p>Hello,</p>"))
    body = F.when(F.col("message").isNotNull(),
                  F.concat(F.lit("<p>"), html_escape(F.substring("message", 1, MESSAGE_LIMIT)), F.lit("</p>"))) \
        .otherwise(F.lit(""))
    link = F.when(F.col("notification_type").isin("membership_renewal_reminder", "membership_renewal"),
                  F.lit(f'<p><a href="{base_url}/memberships/renew">Renew your membership</a></p>')).otherwise(F.lit(""))
    return q.join(s, "student_id", "left").select(
        "notification_id", F.col("recipient_email").alias("to"), subject.alias("subject"),
        F.concat(F.lit("<html><body>"), greeting, body, link,
                 F.lit("<p>The club team</p></body></html>")).alias("html"),
    )


# Reference SQL (DuckDB dialect): the notification table after its latest receipts.
APPLY_DELIVERY_RECEIPTS_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notification_id ORDER BY reported_at DESC, delivered DESC)
                   AS rn FROM delivery_receipt) WHERE rn = 1)
SELECT n.notification_id, n.student_id, n.notification_type, n.message, n.recipient_email,
       CASE WHEN l.delivered THEN l.reported_at ELSE n.send_date END AS send_date,
       CASE WHEN l.notification_id IS NULL THEN n.delivery_status WHEN l.delivered THEN 'sent' ELSE 'failed' END
         AS delivery_status
FROM notification n LEFT JOIN last l ON l.notification_id = n.notification_id
"""
