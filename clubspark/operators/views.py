"""Joined, filtered and ranked views of the club tables.

Each view is a declarative DataFrame plan: Catalyst prunes columns and pushes
filters into the scans, and adaptive execution chooses broadcast or
sort-merge joins from the measured sizes.  Positions in a listing come from
``dense_numbers`` (range partitioned) rather than an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubspark.functions.columns import (
    DISPLAY_DATE, blank_to_null, blanks_to_null, date_text, hhmm_minutes, is_paid, month_text, optional_filters,
    ts_text, valid_hhmm,
)
from clubspark.functions.ids import dense_numbers
from clubspark.functions.intervals import overlap_counts
from clubspark.operators.windows import latest_membership


def student_profiles(student: DataFrame) -> DataFrame:
    """Public profile: never the password hash or the birth date."""
    return blanks_to_null(student).select(
        "student_id", "first_name", "last_name", "email", "phone_number", "account_status",
        ts_text("created_at").alias("created_at"),
    )


def list_equipment(equipment: DataFrame, status: str | None = "available") -> DataFrame:
    """Catalogue rows, optionally of one exact availability status, by name then id."""
    eq = optional_filters(blanks_to_null(equipment), {"availability_status": status})
    return eq.select(
        "equipment_id", "equipment_name", "description", "availability_status",
        date_text("created_at").alias("created_at"),
    ).orderBy("equipment_name", "equipment_id")


def payments_by_member(payment: DataFrame) -> DataFrame:
    """Every payment ranked within its student: newest first, undated first, then id descending."""
    w = Window.partitionBy("student_id").orderBy(F.desc_nulls_first("payment_date"), F.desc("payment_id"))
    return blanks_to_null(payment).select(
        "payment_id", "student_id", "amount", ts_text("payment_date").alias("payment_date"), "payment_status",
        "transaction_reference", F.row_number().over(w).alias("member_rank"),
    )


def booking_detail(booking: DataFrame, equipment: DataFrame, student: DataFrame) -> DataFrame:
    """Bookings with their item's name and description and the member's names."""
    b = blanks_to_null(booking)
    return (
        b.join(blanks_to_null(equipment).select("equipment_id", "equipment_name", "description"), "equipment_id")
        .join(blanks_to_null(student).select("student_id", "first_name", "last_name"), "student_id")
        .select(
            "booking_id", "student_id", "equipment_id", date_text("booking_date").alias("booking_date"),
            "start_time", "end_time", "booking_status", ts_text("created_at").alias("created_at"),
            "equipment_name", "description", "first_name", "last_name",
        )
    )


def payment_detail(payment: DataFrame, student: DataFrame) -> DataFrame:
    """Payments of existing students with the member's names and e-mail."""
    return (
        blanks_to_null(payment)
        .join(blanks_to_null(student).select("student_id", "first_name", "last_name", "email"), "student_id")
        .select(
            "payment_id", "student_id", "amount", ts_text("payment_date").alias("payment_date"), "payment_status",
            "transaction_reference", "first_name", "last_name", "email",
        )
    )


def _cards_with_membership(card: DataFrame, membership: DataFrame) -> DataFrame:
    m = blanks_to_null(membership).select(
        "membership_id", "student_id", "membership_number", F.col("status").alias("membership_status"),
        "start_date", "end_date",
    )
    return blanks_to_null(card).join(m, "membership_id")


def card_detail(card: DataFrame, membership: DataFrame, student: DataFrame) -> DataFrame:
    """Cards whose membership and student exist, with validity dates and the holder's contact."""
    return (
        _cards_with_membership(card, membership)
        .join(blanks_to_null(student).select("student_id", "first_name", "last_name", "email"), "student_id")
        .select(
            "card_id", "card_number", ts_text("generated_at").alias("generated_at"), "membership_number",
            "membership_status", date_text("start_date").alias("start_date"), date_text("end_date").alias("end_date"),
            "student_id", "first_name", "last_name", "email",
        )
    )


def cards_by_member(card: DataFrame, membership: DataFrame) -> DataFrame:
    """Per student, their cards newest first (undated first, then id descending).

    The array is the answer itself; it grows with one member's cards only.
    """
    c = _cards_with_membership(card, membership).select(
        "student_id",
        F.struct(
            F.col("generated_at").isNotNull().alias("k1"), (-F.unix_micros("generated_at")).alias("k2"),
            (-F.col("card_id")).alias("k3"),
            F.struct(
                "card_id", "card_number", ts_text("generated_at").alias("generated_at"), "membership_number",
                "membership_status", date_text("start_date").alias("start_date"),
                date_text("end_date").alias("end_date"),
            ).alias("v"),
        ).alias("e"),
    )
    return c.groupBy("student_id").agg(
        F.transform(F.sort_array(F.collect_list("e")), lambda x: x["v"]).alias("cards")
    )


def membership_history(membership: DataFrame, payment: DataFrame) -> DataFrame:
    """Memberships with their payment, ranked per student by start descending then id descending."""
    w = Window.partitionBy("student_id").orderBy(F.desc("start_date"), F.desc("membership_id"))
    p = blanks_to_null(payment).select(
        "payment_id", "amount", "payment_status", "payment_date", "transaction_reference"
    )
    return (
        blanks_to_null(membership)
        .join(p, "payment_id", "left")
        .select(
            "membership_id", "student_id", "membership_number", "status",
            date_text("start_date").alias("start_date"), date_text("end_date").alias("end_date"),
            date_text("renewal_date").alias("renewal_date"), "amount", "payment_status",
            ts_text("payment_date").alias("payment_date"), "transaction_reference",
            F.row_number().over(w).alias("history_rank"),
        )
    )


def notification_detail(notification: DataFrame, student: DataFrame) -> DataFrame:
    """Notifications (with or without a student) with names, e-mail and the first 4,000 characters."""
    s = blanks_to_null(student).select("student_id", "first_name", "last_name", "email")
    return (
        blanks_to_null(notification)
        .join(s, "student_id", "left")
        .select(
            "notification_id", "student_id", "notification_type", "recipient_email", "delivery_status",
            ts_text("send_date").alias("send_date"), "first_name", "last_name", "email",
            F.substring("message", 1, 4000).alias("message"),
        )
    )


def card_print_data(card: DataFrame, membership: DataFrame, student: DataFrame) -> DataFrame:
    """Print feed for cards: holder name, validity as 'dd MMM yyyy', QR text and PDF file name."""
    return (
        _cards_with_membership(card, membership)
        .join(student.select("student_id", "first_name", "last_name"), "student_id")
        .select(
            "card_id", "card_number", "membership_number", "student_id",
            F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
            F.date_format("start_date", DISPLAY_DATE).alias("valid_from"),
            F.date_format("end_date", DISPLAY_DATE).alias("valid_until"),
            F.coalesce(blank_to_null("qr_code_data"), F.col("card_number")).alias("qr_text"),
            F.concat(F.lit("membership-card-"), F.col("card_number"), F.lit(".pdf")).alias("file_name"),
        )
    )


def member_activity_summary(student: DataFrame, membership: DataFrame, payment: DataFrame, booking: DataFrame,
                            card: DataFrame) -> DataFrame:
    """One row per student: latest membership, paid total, payments, live bookings and cards.

    Each fact table is aggregated to one row per student before the joins, so
    every join is one-to-one on student_id.
    """
    latest = latest_membership(membership).select(
        "student_id", F.col("status").alias("latest_membership_status"), F.col("end_date").alias("latest_membership_end")
    )
    pays = payment.groupBy("student_id").agg(
        F.sum(F.when(is_paid("payment_status"), F.col("amount"))).cast("decimal(20,2)").alias("paid_total"),
        F.count(F.lit(1)).alias("payments"),
    )
    books = (
        booking.where(F.col("booking_status").isNull() | (F.col("booking_status") != "cancelled"))
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.max("booking_date").alias("last_booking_date"))
    )
    cards = (
        card.select("membership_id")
        .join(membership.select("membership_id", "student_id"), "membership_id")
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("cards"))
    )
    return (
        student.select("student_id", "account_status")
        .join(latest, "student_id", "left")
        .join(pays, "student_id", "left")
        .join(books, "student_id", "left")
        .join(cards, "student_id", "left")
        .select(
            "student_id", "account_status", "latest_membership_status", "latest_membership_end",
            F.coalesce("paid_total", F.lit(0).cast("decimal(20,2)")).alias("paid_total"),
            F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
            F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
            "last_booking_date",
            F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        )
    )


def equipment_utilisation_monthly(booking: DataFrame) -> DataFrame:
    """Per item and month: bookings, cancellations and minutes booked by well-formed live slots."""
    live = F.col("booking_status").isNull() | (F.col("booking_status") != "cancelled")
    good = valid_hhmm("start_time") & valid_hhmm("end_time") & (F.col("start_time") < F.col("end_time"))
    minutes = F.when(live & good, hhmm_minutes("end_time") - hhmm_minutes("start_time")).otherwise(0)
    return booking.groupBy("equipment_id", month_text("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == "cancelled").alias("cancellations"),
        F.sum(minutes).cast("long").alias("booked_minutes"),
    )


def registration_funnel_monthly(student: DataFrame, payment: DataFrame, membership: DataFrame) -> DataFrame:
    """Per sign-up month: registered, verified (or beyond), paid at least once, holding a membership."""
    paid = payment.where(is_paid("payment_status")).select("student_id").distinct().withColumn("__paid", F.lit(1))
    member = membership.select("student_id").distinct().withColumn("__member", F.lit(1))
    return (
        student.where(F.col("created_at").isNotNull())
        .select("student_id", "account_status", month_text("created_at").alias("month"))
        .join(paid, "student_id", "left")
        .join(member, "student_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("registered"),
            F.count_if(F.col("account_status").isin("verified", "active", "blocked")).alias("verified"),
            F.count("__paid").alias("paid"),
            F.count("__member").alias("members"),
        )
    )


def approx_item_reach_monthly(booking: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per item and month (HyperLogLog++, mergeable partial sketches)."""
    return booking.groupBy("equipment_id", month_text("booking_date").alias("month")).agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("reach")
    )


def booking_conflicts(booking: DataFrame) -> DataFrame:
    """Live bookings that overlap other live bookings of the same item and day, with the count.

    Rows are reduced to distinct slots per item and day, overlaps are
    counted with running sums over each item-day's distinct times
    (``overlap_counts``), and the counts are joined back to the bookings, so
    a hot item-day never turns into all pairs of its bookings.
    """
    live = booking.where(
        (F.col("booking_status").isNull() | (F.col("booking_status") != "cancelled"))
        & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    ).select("booking_id", "equipment_id", "booking_date", "start_time", "end_time")
    key = ["equipment_id", "booking_date"]
    slots = live.groupBy(*key, F.col("start_time").alias("hs"), F.col("end_time").alias("he")).agg(
        F.count(F.lit(1)).alias("n"))
    queries = slots.select(*key, F.col("hs").alias("qs"), F.col("he").alias("qe"))
    per_slot = overlap_counts(queries, slots, key).select(
        *key, F.col("qs").alias("start_time"), F.col("qe").alias("end_time"),
        # a slot overlaps itself exactly when start < end: remove the booking itself
        (F.col("overlapping") - F.when(F.col("qs") < F.col("qe"), 1).otherwise(0)).cast("long").alias("conflicts"),
    ).where(F.col("conflicts") > 0)
    return live.join(per_slot, [*key, "start_time", "end_time"]).select(
        "booking_id", "equipment_id", "booking_date", "conflicts"
    )


def list_with_position(df: DataFrame, order) -> DataFrame:
    """Number the rows 1, 2, 3 ... in ``order``; page p of size n is positions (p-1)n+1 .. pn.

    Numbering leaves the rows sorted, so they come back in that order.
    """
    return dense_numbers(df, order, "position", 0)


def list_members(student: DataFrame, membership: DataFrame, status: str | None = "active") -> DataFrame:
    """Members of one exact account status, newest account first, with their latest membership."""
    s = optional_filters(student, {"account_status": status})
    latest = latest_membership(membership).select(
        "student_id", "membership_number", F.col("status").alias("membership_status"),
        F.col("start_date").alias("ms"), F.col("end_date").alias("me"),
    )
    rows = s.join(latest, "student_id", "left").select(
        "student_id", "first_name", "last_name", "email", "phone_number", "account_status",
        date_text("created_at").alias("joined"), "membership_number", "membership_status",
        date_text("ms").alias("membership_start"), date_text("me").alias("membership_end"),
        F.col("created_at").alias("__created"),
    )
    return list_with_position(rows, [F.desc_nulls_first("__created"), F.desc("student_id")]).drop("__created")


def list_bookings(booking: DataFrame, equipment: DataFrame, student: DataFrame) -> DataFrame:
    """Admin booking list with item and member details; latest date and start first."""
    rows = (
        booking.join(equipment.select("equipment_id", "equipment_name"), "equipment_id")
        .join(student.select("student_id", "first_name", "last_name", "email"), "student_id")
        .select(
            "booking_id", "student_id", "equipment_id", date_text("booking_date").alias("booking_date"),
            "start_time", "end_time", "booking_status", ts_text("created_at").alias("created_at"),
            "equipment_name", "first_name", "last_name", "email", F.col("booking_date").alias("__d"),
        )
    )
    order = [F.desc_nulls_first("__d"), F.desc_nulls_first("start_time"), F.desc("booking_id")]
    return list_with_position(rows, order).drop("__d")


def list_payments(payment: DataFrame, student: DataFrame, status: str | None = "success") -> DataFrame:
    """Admin payment list of one status ('success' also matching 'successful'), newest first."""
    p = payment
    if status:
        p = p.where(is_paid("payment_status") if status in ("success", "successful")
                    else F.col("payment_status") == status)
    rows = p.join(student.select("student_id", "first_name", "last_name", "email"), "student_id").select(
        "payment_id", "student_id", "amount", ts_text("payment_date").alias("payment_date"), "payment_status",
        "transaction_reference", "first_name", "last_name", "email", F.col("payment_date").alias("__d"),
    )
    return list_with_position(rows, [F.desc_nulls_first("__d"), F.desc("payment_id")]).drop("__d")


def list_notifications(notification: DataFrame, student: DataFrame, delivery_status: str | None = "sent") -> DataFrame:
    """Admin notification list of one delivery status, latest send date first (undated last)."""
    n = optional_filters(notification, {"delivery_status": delivery_status})
    rows = n.join(student.select("student_id", "first_name", "last_name"), "student_id", "left").select(
        "notification_id", "student_id", "notification_type", "recipient_email", "delivery_status",
        ts_text("send_date").alias("send_date"), "first_name", "last_name", F.col("send_date").alias("__d"),
    )
    return list_with_position(rows, [F.desc_nulls_last("__d"), F.desc("notification_id")]).drop("__d")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what each view
# returns; tests compare the DataFrame jobs with it.
_TS = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')"

STUDENT_PROFILES_SQL = f"""
SELECT student_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, nullif(phone_number, '') AS phone_number,
       nullif(account_status, '') AS account_status, {_TS.format(c='created_at')} AS created_at
FROM student
"""

LIST_EQUIPMENT_SQL = """
SELECT equipment_id, nullif(equipment_name, '') AS equipment_name, nullif(description, '') AS description,
       availability_status, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS created_at
FROM equipment WHERE availability_status = 'available'
ORDER BY equipment_name, equipment_id
"""

PAYMENTS_BY_MEMBER_SQL = f"""
SELECT payment_id, student_id, amount, {_TS.format(c='payment_date')} AS payment_date,
       nullif(payment_status, '') AS payment_status, nullif(transaction_reference, '') AS transaction_reference,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY payment_date DESC NULLS FIRST, payment_id DESC)
            AS INTEGER) AS member_rank
FROM payment
"""

BOOKING_DETAIL_SQL = f"""
SELECT b.booking_id, b.student_id, b.equipment_id, strftime(b.booking_date, '%Y-%m-%d') AS booking_date,
       b.start_time, b.end_time, nullif(b.booking_status, '') AS booking_status,
       {_TS.format(c='b.created_at')} AS created_at, nullif(e.equipment_name, '') AS equipment_name,
       nullif(e.description, '') AS description, nullif(s.first_name, '') AS first_name,
       nullif(s.last_name, '') AS last_name
FROM booking b JOIN equipment e ON e.equipment_id = b.equipment_id JOIN student s ON s.student_id = b.student_id
"""

PAYMENT_DETAIL_SQL = f"""
SELECT p.payment_id, p.student_id, p.amount, {_TS.format(c='p.payment_date')} AS payment_date,
       nullif(p.payment_status, '') AS payment_status, nullif(p.transaction_reference, '') AS transaction_reference,
       nullif(s.first_name, '') AS first_name, nullif(s.last_name, '') AS last_name, nullif(s.email, '') AS email
FROM payment p JOIN student s ON s.student_id = p.student_id
"""

CARD_DETAIL_SQL = f"""
SELECT c.card_id, c.card_number, {_TS.format(c='c.generated_at')} AS generated_at, m.membership_number,
       nullif(m.status, '') AS membership_status, strftime(m.start_date, '%Y-%m-%d') AS start_date,
       strftime(m.end_date, '%Y-%m-%d') AS end_date, m.student_id, nullif(s.first_name, '') AS first_name,
       nullif(s.last_name, '') AS last_name, nullif(s.email, '') AS email
FROM membership_card c JOIN membership m ON m.membership_id = c.membership_id
JOIN student s ON s.student_id = m.student_id
"""

MEMBERSHIP_HISTORY_SQL = f"""
SELECT m.membership_id, m.student_id, m.membership_number, nullif(m.status, '') AS status,
       strftime(m.start_date, '%Y-%m-%d') AS start_date, strftime(m.end_date, '%Y-%m-%d') AS end_date,
       strftime(m.renewal_date, '%Y-%m-%d') AS renewal_date, p.amount, nullif(p.payment_status, '') AS payment_status,
       {_TS.format(c='p.payment_date')} AS payment_date, nullif(p.transaction_reference, '') AS transaction_reference,
       CAST(row_number() OVER (PARTITION BY m.student_id ORDER BY m.start_date DESC, m.membership_id DESC) AS INTEGER)
         AS history_rank
FROM membership m LEFT JOIN payment p ON p.payment_id = m.payment_id
"""

NOTIFICATION_DETAIL_SQL = f"""
SELECT n.notification_id, nullif(n.student_id, '') AS student_id, n.notification_type,
       nullif(n.recipient_email, '') AS recipient_email, nullif(n.delivery_status, '') AS delivery_status,
       {_TS.format(c='n.send_date')} AS send_date, nullif(s.first_name, '') AS first_name,
       nullif(s.last_name, '') AS last_name, nullif(s.email, '') AS email,
       nullif(substring(n.message, 1, 4000), '') AS message
FROM notification n LEFT JOIN student s ON s.student_id = n.student_id
"""

CARD_PRINT_DATA_SQL = """
SELECT c.card_id, c.card_number, m.membership_number, m.student_id, s.first_name || ' ' || s.last_name AS full_name,
       strftime(m.start_date, '%d %b %Y') AS valid_from, strftime(m.end_date, '%d %b %Y') AS valid_until,
       coalesce(nullif(c.qr_code_data, ''), c.card_number) AS qr_text,
       'membership-card-' || c.card_number || '.pdf' AS file_name
FROM membership_card c JOIN membership m ON m.membership_id = c.membership_id
JOIN student s ON s.student_id = m.student_id
"""

LATEST_MEMBERSHIP_SQL = """
SELECT student_id, membership_id, membership_number, status, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC, membership_id DESC) AS rn
  FROM membership) WHERE rn = 1
"""

CURRENT_MEMBERSHIP_SQL = """
SELECT student_id, membership_id, membership_number, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY end_date DESC, membership_id DESC) AS rn
  FROM membership WHERE status = 'active') WHERE rn = 1
"""

RECENT_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT * FROM verification_token WHERE token_type = 'email_verification' AND created_at IS NOT NULL)
SELECT a.token_id, a.student_id, count(*) AS recent_count, count(*) >= 3 AS throttled
FROM t a JOIN t b ON a.student_id = b.student_id
 AND b.created_at > a.created_at - INTERVAL 1 HOUR AND b.created_at <= a.created_at
GROUP BY a.token_id, a.student_id
"""

MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH latest AS (
  SELECT student_id, status, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC, membership_id DESC) AS rn
    FROM membership) WHERE rn = 1)
SELECT s.student_id, s.account_status, l.status AS latest_membership_status, l.end_date AS latest_membership_end,
  CAST(coalesce((SELECT sum(amount) FROM payment p WHERE p.student_id = s.student_id
                  AND p.payment_status IN ('success', 'successful')), 0) AS DECIMAL(20,2)) AS paid_total,
  (SELECT count(*) FROM payment p WHERE p.student_id = s.student_id) AS payments,
  (SELECT count(*) FROM booking b WHERE b.student_id = s.student_id
     AND (b.booking_status IS NULL OR b.booking_status <> 'cancelled')) AS bookings,
  (SELECT max(booking_date) FROM booking b WHERE b.student_id = s.student_id
     AND (b.booking_status IS NULL OR b.booking_status <> 'cancelled')) AS last_booking_date,
  (SELECT count(*) FROM membership_card c JOIN membership m ON m.membership_id = c.membership_id
     WHERE m.student_id = s.student_id) AS cards
FROM student s LEFT JOIN latest l ON l.student_id = s.student_id
"""

EQUIPMENT_UTILISATION_MONTHLY_SQL = """
SELECT equipment_id, strftime(booking_date, '%Y-%m') AS month, count(*) AS bookings,
  count(*) FILTER (WHERE booking_status = 'cancelled') AS cancellations,
  CAST(coalesce(sum(CASE WHEN (booking_status IS NULL OR booking_status <> 'cancelled')
        AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
        AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND start_time < end_time
      THEN (CAST(substr(end_time, 1, 2) AS INT) * 60 + CAST(substr(end_time, 4, 2) AS INT))
         - (CAST(substr(start_time, 1, 2) AS INT) * 60 + CAST(substr(start_time, 4, 2) AS INT)) ELSE 0 END), 0)
    AS BIGINT) AS booked_minutes
FROM booking GROUP BY 1, 2
"""

REGISTRATION_FUNNEL_MONTHLY_SQL = """
SELECT strftime(s.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS registered,
  count(*) FILTER (WHERE s.account_status IN ('verified', 'active', 'blocked')) AS verified,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM payment p WHERE p.student_id = s.student_id
                                 AND p.payment_status IN ('success', 'successful'))) AS paid,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM membership m WHERE m.student_id = s.student_id)) AS members
FROM student s WHERE s.created_at IS NOT NULL GROUP BY 1
"""

BOOKING_CONFLICTS_SQL = """
WITH live AS (SELECT * FROM booking WHERE (booking_status IS NULL OR booking_status <> 'cancelled')
              AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT a.booking_id, a.equipment_id, a.booking_date, count(*) AS conflicts
FROM live a JOIN live b ON a.equipment_id = b.equipment_id AND a.booking_date = b.booking_date
 AND a.booking_id <> b.booking_id AND a.start_time < b.end_time AND a.end_time > b.start_time
GROUP BY 1, 2, 3
"""

LIST_MEMBERS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC, membership_id DESC)
                 AS rn FROM membership) WHERE rn = 1)
SELECT s.student_id, s.first_name, s.last_name, s.email, s.phone_number, s.account_status,
       strftime(s.created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS joined, l.membership_number,
       l.status AS membership_status, strftime(l.start_date, '%Y-%m-%d') AS membership_start,
       strftime(l.end_date, '%Y-%m-%d') AS membership_end,
       row_number() OVER (ORDER BY s.created_at DESC NULLS FIRST, s.student_id DESC) AS position
FROM student s LEFT JOIN latest l ON l.student_id = s.student_id
WHERE s.account_status = 'active'
ORDER BY position
"""

LIST_BOOKINGS_SQL = f"""
SELECT b.booking_id, b.student_id, b.equipment_id, strftime(b.booking_date, '%Y-%m-%d') AS booking_date,
       b.start_time, b.end_time, b.booking_status, {_TS.format(c='b.created_at')} AS created_at, e.equipment_name,
       s.first_name, s.last_name, s.email,
       row_number() OVER (ORDER BY b.booking_date DESC, b.start_time DESC, b.booking_id DESC) AS position
FROM booking b JOIN equipment e ON e.equipment_id = b.equipment_id JOIN student s ON s.student_id = b.student_id
ORDER BY position
"""

LIST_PAYMENTS_SQL = f"""
SELECT p.payment_id, p.student_id, p.amount, {_TS.format(c='p.payment_date')} AS payment_date, p.payment_status,
       p.transaction_reference, s.first_name, s.last_name, s.email,
       row_number() OVER (ORDER BY p.payment_date DESC NULLS FIRST, p.payment_id DESC) AS position
FROM payment p JOIN student s ON s.student_id = p.student_id
WHERE p.payment_status IN ('success', 'successful')
ORDER BY position
"""

LIST_NOTIFICATIONS_SQL = f"""
SELECT n.notification_id, n.student_id, n.notification_type, n.recipient_email, n.delivery_status,
       {_TS.format(c='n.send_date')} AS send_date, s.first_name, s.last_name,
       row_number() OVER (ORDER BY n.send_date DESC NULLS LAST, n.notification_id DESC) AS position
FROM notification n LEFT JOIN student s ON s.student_id = n.student_id
WHERE n.delivery_status = 'sent'
ORDER BY position
"""

CARDS_BY_MEMBER_SQL = f"""
SELECT m.student_id,
       list({{'card_id': c.card_id, 'card_number': nullif(c.card_number, ''),
              'generated_at': {_TS.format(c='c.generated_at')}, 'membership_number': nullif(m.membership_number, ''),
              'membership_status': nullif(m.status, ''), 'start_date': strftime(m.start_date, '%Y-%m-%d'),
              'end_date': strftime(m.end_date, '%Y-%m-%d')}}
            ORDER BY c.generated_at DESC NULLS FIRST, c.card_id DESC) AS cards
FROM membership_card c JOIN membership m ON m.membership_id = c.membership_id
GROUP BY m.student_id
"""


DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 20, 100


def page(listing: DataFrame, page_no: int = 1, limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows of one page of a numbered listing (``position`` from the list functions); pages count from 1."""
    if page_no < 1 or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError("page must be >= 1 and limit within 1..100")
    first = (page_no - 1) * limit + 1
    return listing.where(F.col("position").between(first, first + limit - 1)).orderBy("position")


def page_meta(listing: DataFrame, page_no: int = 1, limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One row: total, page, limit and pages = ceil(total / limit) of a listing."""
    return listing.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.lit(page_no).alias("page"), F.lit(limit).alias("limit"),
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages"))
