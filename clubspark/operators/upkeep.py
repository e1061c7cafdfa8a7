"""Daily upkeep of statuses, free equipment slots, member retention and e-mails that carry tokens."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubspark.functions.columns import html_escape, instant, trim_ws, valid_hhmm

#: Last minute of the day that can be booked.
LAST_MINUTE = 23 * 60 + 59


def minute_of_day(time: str) -> Column:
    return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")


def clock_text(minute: str) -> Column:
    return F.format_string("%02d:%02d", F.floor(F.col(minute) / 60), F.col(minute) % 60)


def blocking_bookings(booking: DataFrame) -> DataFrame:
    """Bookings that take their item's time: not cancelled, with well-formed and ordered times."""
    return booking.where("(booking_status IS NULL OR booking_status <> 'cancelled') AND start_time < end_time").where(
        valid_hhmm("start_time") & valid_hhmm("end_time"))


def free_slots(equipment: DataFrame, booking: DataFrame) -> DataFrame:
    """The stretches between 00:00 and 23:59 that no booking covers, on each available item's booked days.

    Cancelled bookings and those without well-formed, ordered times are ignored.
    Equal slots are merged before the day is put in order, so a busy item-day holds
    at most one row for each pair of minutes.
    """
    taken = blocking_bookings(booking).groupBy("equipment_id", "booking_date", minute_of_day("start_time").alias("from")).agg(F.max(minute_of_day("end_time")).alias("to"))
    items = equipment.where("availability_status = 'available'").select("equipment_id").distinct()
    day = Window.partitionBy("equipment_id", "booking_date").orderBy("from")
    covered = F.coalesce(F.max("to").over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gaps = taken.join(items, "equipment_id", "left_semi").select(
        "equipment_id", "booking_date", covered.alias("free"), F.col("from").alias("until"), "to")
    ends = gaps.groupBy("equipment_id", "booking_date").agg(F.max("to").alias("free")).withColumn("until", F.lit(LAST_MINUTE))
    return gaps.drop("to").unionByName(ends).where("free < until").select(
        "equipment_id", "booking_date", clock_text("free").alias("free_from"), clock_text("until").alias("free_to"),
        (F.col("until") - F.col("free")).cast("long").alias("minutes"))


def renewal_cohorts(membership: DataFrame) -> DataFrame:
    """For each joining month, how many of its members hold a membership in each month from then on."""
    months = F.sequence(F.trunc("start_date", "MM"), F.trunc(F.date_sub("end_date", 1), "MM"), F.expr("INTERVAL 1 MONTH"))
    held = membership.where("start_date < end_date").select("student_id", F.explode(months).alias("month")).distinct()
    joined = membership.groupBy("student_id").agg(F.trunc(F.min("start_date"), "MM").alias("joined"))
    sizes = joined.groupBy("joined").agg(F.count("*").alias("members"))
    kept = held.join(joined, "student_id").groupBy("joined", "month").agg(F.count("*").alias("retained"))
    return kept.join(sizes, "joined").select(
        F.date_format("joined", "yyyy-MM").alias("cohort"), F.months_between("month", "joined").cast("int").alias("month_offset"),
        "members", "retained")


def daily_upkeep(tables: Mapping[str, DataFrame], as_of: dt.datetime) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Expire ended memberships, complete past bookings and release due notifications.

    Returns the changed tables, one row per changed row and an e-mail for each
    released notification that has an address.
    """
    today = F.lit(as_of.date())
    changes = {
        "membership": ("status", "active", "expired", F.col("end_date") < today),
        "booking": ("booking_status", "confirmed", "completed", F.col("booking_date") < today),
        "notification": ("delivery_status", "scheduled", "pending", F.col("send_date") <= instant(as_of)),
    }
    changed, report = {}, None
    for name, (column, old, new, due) in changes.items():
        due = F.coalesce((F.col(column) == old) & due, F.lit(False))
        changed[name] = tables[name].withColumn(column, F.when(due, F.lit(new)).otherwise(F.col(column)))
        rows = tables[name].where(due).select(
            F.lit(name).alias("table_name"), F.col(tables[name].columns[0]).alias("row_key"),
            F.lit(old).alias("old_status"), F.lit(new).alias("new_status"))
        report = rows if report is None else report.unionByName(rows)
    outbox = tables["notification"].where(
        (F.col("delivery_status") == "scheduled") & (F.col("send_date") <= instant(as_of)) & F.col("recipient_email").isNotNull()
    ).select(F.col("recipient_email").alias("to"), "notification_id", "notification_type", "message")
    return changed, report, outbox


#: Per token type: subject, sentence, lifetime and the path of its link.
_TOKEN_MAILS = {
    "email_verification": ("Confirm your e-mail address", "Please confirm your address.", "24 hours", "/registrations/{id}/confirm-email?token="),
    "password_reset": ("Choose a new password", "Someone asked to reset your password.", "1 hour", "/reset-password?token="),
    "membership_renewal": ("Renew your membership", "Your renewal is one step away.", "48 hours", "/renew?token="),
    "2fa_otp": ("Your sign-in code", "Enter this code to sign in:", "10 minutes", None),
}


def render_token_emails(token: DataFrame, student: DataFrame, base_url: str) -> DataFrame:
    """The e-mail that carries each token of a known student: a link, or for sign-in codes the code itself."""
    rows = token.join(student.select("student_id", "email", "first_name"), "student_id").where(F.col("token_type").isin(*_TOKEN_MAILS))
    subject = link = text = life = F.lit(None).cast("string")
    for kind, (title, sentence, lifetime, path) in _TOKEN_MAILS.items():
        own = F.col("token_type") == kind
        subject, text, life = (F.when(own, F.lit(v)).otherwise(rest) for v, rest in ((title, subject), (sentence, text), (lifetime, life)))
        if path:
            before, _, after = path.partition("{id}")
            student_part = [F.col("student_id"), F.lit(after)] if after else []
            link = F.when(own, F.concat(F.lit(base_url + before), *student_part, F.col("token_value"))).otherwise(link)
    rows = rows.withColumns({"link": link, "subject": subject})
    action = F.when(F.col("link").isNull(), F.concat(F.lit("<b>"), html_escape("token_value"), F.lit("</b>"))).otherwise(
        F.concat(F.lit('<a href="'), html_escape("link"), F.lit('">Continue</a>')))
    html = F.concat(F.lit("<p>Hello "), F.coalesce(html_escape(trim_ws("first_name")), F.lit("")), F.lit(",</p><p>"), text,
                    F.lit("</p><p>"), action, F.lit("</p><p>Valid for "), life, F.lit(".</p>"))
    return rows.select("token_id", F.col("email").alias("to"), "subject", "link", html.alias("html"))


# Reference SQL (DuckDB dialect): free minutes found minute by minute, then joined to stretches.
FREE_SLOTS_SQL = """
WITH live AS (
  SELECT DISTINCT equipment_id, booking_date, start_time AS s, end_time AS e FROM booking
  WHERE coalesce(booking_status, '') <> 'cancelled' AND start_time < end_time
    AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND equipment_id IN (SELECT equipment_id FROM equipment WHERE availability_status = 'available')),
edges AS (SELECT DISTINCT equipment_id, booking_date, unnest([e, '00:00']) AS f FROM live),
free AS (
  SELECT f.*, coalesce((SELECT min(s) FROM live l WHERE l.equipment_id = f.equipment_id AND l.booking_date = f.booking_date AND l.s >= f.f),
                       '23:59') AS t
  FROM edges f WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.equipment_id = f.equipment_id AND l.booking_date = f.booking_date
                                 AND l.s <= f.f AND l.e > f.f))
SELECT equipment_id, booking_date, f AS free_from, t AS free_to,
       CAST(substr(t, 1, 2) AS BIGINT) * 60 + CAST(substr(t, 4, 2) AS BIGINT)
       - CAST(substr(f, 1, 2) AS BIGINT) * 60 - CAST(substr(f, 4, 2) AS BIGINT) AS minutes
FROM free WHERE f < t
"""

# Reference SQL (DuckDB dialect): every covered month, counted per joining month.
RENEWAL_COHORTS_SQL = """
WITH joined AS (SELECT student_id, date_trunc('month', min(start_date)) AS j FROM membership GROUP BY 1),
held AS (
  SELECT DISTINCT student_id, unnest(generate_series(date_trunc('month', start_date)::TIMESTAMP,
    date_trunc('month', end_date - 1)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM membership WHERE start_date < end_date)
SELECT strftime(j, '%Y-%m') AS cohort, CAST(datediff('month', j, m) AS INTEGER) AS month_offset,
       (SELECT count(*) FROM joined o WHERE o.j = joined.j) AS members, count(*) AS retained
FROM held JOIN joined USING (student_id) GROUP BY j, m
"""

# Reference SQL (DuckDB dialect): the rows whose status is out of date on 2026-04-14 at noon.
DAILY_UPKEEP_SQL = """
SELECT 'membership' AS table_name, membership_id AS row_key, 'active' AS old_status, 'expired' AS new_status
FROM membership WHERE status = 'active' AND end_date < DATE '2026-04-14'
UNION ALL SELECT 'booking', booking_id, 'confirmed', 'completed' FROM booking
WHERE booking_status = 'confirmed' AND booking_date < DATE '2026-04-14'
UNION ALL SELECT 'notification', notification_id, 'scheduled', 'pending' FROM notification
WHERE delivery_status = 'scheduled' AND send_date <= TIMESTAMP '2026-04-14 12:00:00'
"""
