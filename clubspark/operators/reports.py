"""The six admin reports: members, bookings, payments, financial summary, audit log, expiring memberships.

Every report takes its parameters (report instant, date range, page) as
arguments; nothing reads the clock.  Summary counters are global
aggregates (partial aggregation on every task, one tiny final merge).
Monthly series are grouped by month first, so only one row per month
reaches the single array that the report row holds; the series joins the
summary row as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubspark.functions.columns import date_text, instant, is_paid, midnight, month_text, ts_text

MONEY = "decimal(10,2)"
SUM_MONEY = "decimal(20,2)"


def month_window_start(as_of: dt.datetime) -> dt.datetime:
    """First day of the month eleven months before ``as_of`` (UTC), as an instant."""
    y, m = as_of.year, as_of.month - 11
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.datetime(y, m, 1)


def _count_when(cond: Column) -> Column:
    """SUM(CASE WHEN c THEN 1 ELSE 0 END): NULL over no rows."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _money_when(cond: Column, amount: str = "amount") -> Column:
    """Sum of amount where cond, 0.00 where not; NULL over no rows."""
    return F.sum(F.when(cond, F.col(amount)).otherwise(F.lit(0).cast(MONEY))).cast(SUM_MONEY)


def membership_report(student: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Account counts by exact status and new registrations per month since 11 months before ``as_of``."""
    summary = student.agg(
        F.count(F.lit(1)).alias("total_students"),
        *[_count_when(F.col("account_status") == s).alias(s) for s in ("active", "blocked", "pending", "verified")],
    )
    monthly = (
        student.where(F.col("created_at") >= instant(month_window_start(as_of)))
        .groupBy(month_text("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("registrations"))
        .agg(F.sort_array(F.collect_list(F.struct("month", "registrations"))).alias("monthly"))
    )
    return summary.select("*", monthly.scalar().alias("monthly"))


def bookings_report(booking: DataFrame, equipment: DataFrame, date_from: dt.date, date_to: dt.date,
                    top_k: int = 10) -> DataFrame:
    """Counts by status over an inclusive booking-date range and the top equipment names by bookings."""
    in_range = booking.where(F.col("booking_date").between(F.lit(date_from), F.lit(date_to)))
    summary = in_range.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        *[_count_when(F.col("booking_status") == s).alias(s) for s in ("confirmed", "cancelled", "completed")],
    )
    per_name = (
        in_range.select("equipment_id", "booking_status")
        .join(equipment.select("equipment_id", "equipment_name"), "equipment_id")
        .groupBy("equipment_name")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.count_if(F.col("booking_status") == "cancelled").alias("cancellations"),
        )
    )
    top = (
        per_name.orderBy(F.desc("total_bookings"), F.asc("equipment_name"))
        .limit(top_k)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(
                    (-F.col("total_bookings")).alias("k"), F.col("equipment_name").alias("n"),
                    F.struct("equipment_name", "total_bookings", "cancellations").alias("v"),
                ))
            ).alias("ranked")
        )
        .select(F.transform("ranked", lambda x: x["v"]).alias("top_equipment"))
    )
    return summary.select("*", top.scalar().alias("top_equipment"))


def _payments_in_range(payment: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    start = dt.datetime.combine(date_from, dt.time(0, 0, 0))
    end = dt.datetime.combine(date_to, dt.time(23, 59, 59))
    return payment.where(F.col("payment_date").between(instant(start), instant(end)))


def payments_report(payment: DataFrame, as_of: dt.datetime, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Counts and paid revenue over a payment-date range, and paid revenue per month since 11 months back."""
    summary = _payments_in_range(payment, date_from, date_to).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _money_when(is_paid("payment_status")).alias("total_revenue"),
        F.count_if(is_paid("payment_status")).alias("successful"),
        *[F.count_if(F.col("payment_status") == s).alias(s) for s in ("failed", "pending", "refunded")],
    )
    monthly = (
        payment.where(F.col("payment_date") >= instant(month_window_start(as_of)))
        .groupBy(month_text("payment_date").alias("month"))
        .agg(
            F.coalesce(_money_when(is_paid("payment_status")), F.lit(0).cast(SUM_MONEY)).alias("revenue"),
            F.count_if(is_paid("payment_status")).alias("successful_payments"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("month", "revenue", "successful_payments"))).alias("monthly"))
    )
    return summary.select("*", monthly.scalar().alias("monthly"))


def financial_summary_report(payment: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All-time paid revenue, counts by state, refunds apart, and paid revenue per recent month."""
    summary = payment.agg(
        _money_when(is_paid("payment_status")).alias("total_revenue"),
        F.count_if(is_paid("payment_status")).alias("paid_members"),
        F.count_if(F.col("payment_status") == "pending").alias("pending_payments"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_payments"),
        F.coalesce(_money_when(F.col("payment_status") == "refunded"), F.lit(0).cast(SUM_MONEY)).alias("total_refunded"),
    )
    monthly = (
        payment.where(F.col("payment_date") >= instant(month_window_start(as_of)))
        .groupBy(month_text("payment_date").alias("month"))
        .agg(F.coalesce(_money_when(is_paid("payment_status")), F.lit(0).cast(SUM_MONEY)).alias("revenue"))
        .agg(F.sort_array(F.collect_list(F.struct("month", "revenue"))).alias("monthly"))
    )
    return summary.select("*", monthly.scalar().alias("monthly"))


def audit_report(notification: DataFrame, student: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    """One page of notifications by id descending, with recipient names and the table's row count."""
    if page < 1 or not 1 <= limit <= 100:
        raise ValueError("page must be >= 1 and limit within 1..100")
    rows = (
        notification.select("notification_id", "student_id", "notification_type", "recipient_email",
                            "delivery_status", "send_date")
        .orderBy(F.desc("notification_id"))
        .offset((page - 1) * limit)
        .limit(limit)
    )
    names = student.select("student_id", "first_name", "last_name")
    total = notification.agg(F.count(F.lit(1)).alias("total")).scalar()
    return (
        rows.join(names, "student_id", "left")
        .withColumn("total", total)
        .select(
            "notification_id", "student_id", "notification_type", "recipient_email", "delivery_status",
            ts_text("send_date").alias("send_date"), "first_name", "last_name", "total",
            F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages"),
        )
        .orderBy(F.desc("notification_id"))
    )


def expiring_memberships_report(membership: DataFrame, student: DataFrame, as_of: dt.datetime,
                                days: int = 60) -> DataFrame:
    """Active memberships whose end-date midnight lies in [as_of, as_of + days], soonest first.

    The instant window is turned into a date range first (a date's midnight is
    at or after ``as_of`` exactly when the date is on or after the first
    midnight not before ``as_of``), so the predicate reaches the Parquet scan.
    """
    if not 1 <= days <= 365:
        raise ValueError("days must be within 1..365")
    first = as_of.date() if as_of.time() == dt.time(0) else as_of.date() + dt.timedelta(days=1)
    last = (as_of + dt.timedelta(days=days)).date()
    ending = membership.where(
        (F.col("status") == "active") & F.col("end_date").between(F.lit(first), F.lit(last))
    ).select("student_id", "membership_number", "status", "end_date")
    seconds_left = F.unix_seconds(midnight("end_date")) - F.unix_seconds(instant(as_of))
    return (
        ending.join(student.select("student_id", "first_name", "last_name", "email"), "student_id")
        .select(
            "student_id", "first_name", "last_name", "email", "membership_number", "status",
            date_text("end_date").alias("end_date"),
            F.floor(seconds_left / F.lit(86400)).cast("int").alias("days_until_expiry"),
            F.col("end_date").alias("__end"),
        )
        .orderBy("__end", "membership_number")
        .drop("__end")
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what each
# report returns at the scheduled parameters; tests compare the DataFrame jobs with it.
MEMBERSHIP_REPORT_SQL = """
WITH monthly AS (
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS registrations
  FROM student WHERE created_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00' GROUP BY 1)
SELECT count(*) AS total_students,
       sum(CASE WHEN account_status = 'active' THEN 1 ELSE 0 END) AS active,
       sum(CASE WHEN account_status = 'blocked' THEN 1 ELSE 0 END) AS blocked,
       sum(CASE WHEN account_status = 'pending' THEN 1 ELSE 0 END) AS pending,
       sum(CASE WHEN account_status = 'verified' THEN 1 ELSE 0 END) AS verified,
       (SELECT list({'month': month, 'registrations': registrations} ORDER BY month) FROM monthly) AS monthly
FROM student
"""

BOOKINGS_REPORT_SQL = """
WITH r AS (SELECT * FROM booking WHERE booking_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
top AS (
  SELECT e.equipment_name, count(*) AS total_bookings,
         count(*) FILTER (WHERE r.booking_status = 'cancelled') AS cancellations
  FROM r JOIN equipment e ON e.equipment_id = r.equipment_id
  GROUP BY e.equipment_name ORDER BY total_bookings DESC, equipment_name ASC LIMIT 10)
SELECT count(*) AS total_bookings,
       sum(CASE WHEN booking_status = 'confirmed' THEN 1 ELSE 0 END) AS confirmed,
       sum(CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END) AS cancelled,
       sum(CASE WHEN booking_status = 'completed' THEN 1 ELSE 0 END) AS completed,
       (SELECT list({'equipment_name': equipment_name, 'total_bookings': total_bookings,
                     'cancellations': cancellations} ORDER BY total_bookings DESC, equipment_name) FROM top)
         AS top_equipment
FROM r
"""

PAYMENTS_REPORT_SQL = """
WITH r AS (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
                                                      AND TIMESTAMPTZ '2025-12-31 23:59:59+00'),
monthly AS (
  SELECT strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CAST(sum(CASE WHEN payment_status IN ('success', 'successful') THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS revenue,
         count(*) FILTER (WHERE payment_status IN ('success', 'successful')) AS successful_payments
  FROM payment WHERE payment_date >= TIMESTAMPTZ '2025-05-01 00:00:00+00' GROUP BY 1)
SELECT count(*) AS total_transactions,
       CAST(sum(CASE WHEN payment_status IN ('success', 'successful') THEN amount ELSE 0 END) AS DECIMAL(20,2))
         AS total_revenue,
       count(*) FILTER (WHERE payment_status IN ('success', 'successful')) AS successful,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       count(*) FILTER (WHERE payment_status = 'pending') AS pending,
       count(*) FILTER (WHERE payment_status = 'refunded') AS refunded,
       (SELECT list({'month': month, 'revenue': revenue, 'successful_payments': successful_payments}
                    ORDER BY month) FROM monthly) AS monthly
FROM r
"""

FINANCIAL_SUMMARY_REPORT_SQL = """
WITH monthly AS (
  SELECT strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CAST(sum(CASE WHEN payment_status IN ('success', 'successful') THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS revenue
  FROM payment WHERE payment_date >= TIMESTAMPTZ '2025-05-01 00:00:00+00' GROUP BY 1)
SELECT CAST(sum(CASE WHEN payment_status IN ('success', 'successful') THEN amount ELSE 0 END) AS DECIMAL(20,2))
         AS total_revenue,
       count(*) FILTER (WHERE payment_status IN ('success', 'successful')) AS paid_members,
       count(*) FILTER (WHERE payment_status = 'pending') AS pending_payments,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'refunded'), 0) AS DECIMAL(20,2)) AS total_refunded,
       (SELECT list({'month': month, 'revenue': revenue} ORDER BY month) FROM monthly) AS monthly
FROM payment
"""

AUDIT_REPORT_SQL = """
SELECT n.notification_id, n.student_id, n.notification_type, n.recipient_email, n.delivery_status,
       strftime(n.send_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS send_date, s.first_name, s.last_name,
       (SELECT count(*) FROM notification) AS total,
       CAST(ceil((SELECT count(*) FROM notification) / 50.0) AS BIGINT) AS pages
FROM (SELECT * FROM notification ORDER BY notification_id DESC LIMIT 50 OFFSET 50) n
LEFT JOIN student s ON s.student_id = n.student_id
ORDER BY n.notification_id DESC
"""

EXPIRING_MEMBERSHIPS_REPORT_SQL = """
SELECT s.student_id, s.first_name, s.last_name, s.email, m.membership_number, m.status,
       strftime(m.end_date, '%Y-%m-%d') AS end_date,
       CAST(floor(epoch(CAST(m.end_date AS TIMESTAMP) - TIMESTAMP '2026-04-14 12:00:00') / 86400) AS INTEGER)
         AS days_until_expiry
FROM membership m JOIN student s ON s.student_id = m.student_id
WHERE m.status = 'active'
  AND CAST(m.end_date AS TIMESTAMP) BETWEEN TIMESTAMP '2026-04-14 12:00:00' AND TIMESTAMP '2026-06-13 12:00:00'
ORDER BY m.end_date, m.membership_number
"""
