"""The pages of rows that logged list requests get.

All lists are sorted once, with one range partitioning.  The sorted rows are cut into
blocks, and counting the rows of each block under each filter that was asked for
gives an index of places: it tells which blocks hold a page.  Only those are numbered,
so no request sorts or scans a list of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubspark.functions.columns import blank_to_null, date_text, is_admin, valid_iso_date
from clubspark.functions.ids import dense_numbers
from clubspark.operators.lookups import bad_paging, list_requests
from clubspark.sources.requests import query_param

#: Sorted rows in one block of the index.
BLOCK_ROWS = 10_000
_FILTERS = ["status", "student", "kind", "day"]
#: What identifies a filtered list: its route, which filters are set (one bit each), and their values.
_LIST = ["route", "filters", *_FILTERS]


def listed_rows(student: DataFrame, payment: DataFrame, notification: DataFrame, booking: DataFrame,
                equipment: DataFrame) -> DataFrame:
    """The rows of the four lists in list order: route, row_key, place and the values that filters compare.

    `place` counts over all lists.  A payment is found under both spellings of "paid" when it has the longer one.
    """

    def rows(table, route, key, at, statuses, undated=1, **more):
        columns = {"student": F.lit(None), "kind": F.lit(None), "day": F.lit(None), "start": F.lit(None), "number": F.lit(None)}
        columns |= {"text": F.lit(None)} | more
        return table.select(
            F.lit(route).alias("route"), F.col(key).cast("string").alias("row_key"), F.col(at).cast("timestamp").alias("at"),
            F.when(F.col(at).isNull(), undated).otherwise(0).alias("undated"), statuses.alias("statuses"),
            *(c.cast("bigint" if name == "number" else "string").alias(name) for name, c in columns.items()),
        )

    members = student.select("student_id")
    paid = F.when(F.col("payment_status") == "successful", F.array(F.lit("success"), "payment_status"))
    lists = [
        rows(student, "/members", "student_id", "created_at", F.array("account_status"), text=F.col("student_id")),
        rows(payment.join(members, "student_id", "left_semi"), "/payments", "payment_id", "payment_date",
             paid.otherwise(F.array("payment_status")), student=F.col("student_id"), number=F.col("payment_id")),
        rows(notification, "/notifications", "notification_id", "send_date", F.array("delivery_status"), undated=-1,
             student=F.col("student_id"), kind=F.col("notification_type"), number=F.col("notification_id")),
        rows(booking.join(members, "student_id", "left_semi").join(equipment.select("equipment_id"), "equipment_id", "left_semi"),
             "/bookings", "booking_id", "booking_date", F.array("booking_status"), student=F.col("student_id"),
             day=date_text("booking_date"), start=F.col("start_time"), number=F.col("booking_id")),
    ]
    order = ["route", F.desc("undated"), F.desc("at"), F.desc_nulls_first("start"), F.desc("number"), F.desc("text")]
    return dense_numbers(reduce(DataFrame.unionByName, lists), order, "place").select(
        "route", "row_key", "place", "statuses", "student", "kind", "day"
    )


def _filtered(reqs: DataFrame) -> DataFrame:
    """The valid requests whose caller may see rows: seq, page, limit_used and the list they ask for."""
    admin, on = F.coalesce(is_admin("actor_id"), F.lit(False)), lambda *routes: F.col("route").isin(*routes)
    given = lambda name: blank_to_null(query_param("path", name))
    values: dict[str, Column] = {
        "status": F.when(on("/notifications"), given("deliveryStatus")).otherwise(F.col("status")),
        "student": F.when(on("/payments", "/notifications"), given("studentId")).when(on("/bookings") & ~admin, F.col("actor_id")),
        "kind": F.when(on("/notifications"), given("type")),
        "day": F.when(on("/bookings"), given("date")),
    }
    seen = reqs.where(~bad_paging() & (admin | (on("/bookings") & F.col("actor_id").isNotNull())))
    filters = sum((F.when(F.col(name).isNotNull(), 1 << bit).otherwise(0) for bit, name in enumerate(_FILTERS)), F.lit(0))
    return (
        seen.select("seq", "route", "page", "limit_used", *(c.alias(name) for name, c in values.items()))
        .where(F.col("day").isNull() | valid_iso_date("day"))
        .withColumn("filters", filters)
        .fillna("", _FILTERS)
    )


def _under_filters(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of each wanted list: its columns, row_key, place and block."""
    kinds = wanted.select("route", "filters").distinct()  # at most 16 for each route
    value = lambda bit, c: F.when(F.col("filters").bitwiseAND(1 << bit) != 0, c)
    several = rows.join(F.broadcast(kinds), "route").select(
        "route", "filters", "row_key", "place", F.floor(F.col("place") / BLOCK_ROWS).alias("block"),
        F.explode(value(0, F.col("statuses")).otherwise(F.array(F.lit("")))).alias("status"),
        *(value(bit, F.col(name)).otherwise("").alias(name) for bit, name in enumerate(_FILTERS) if bit),
    )
    return several.join(wanted, _LIST, "left_semi")


def answer_list_requests(api: DataFrame, student: DataFrame, payment: DataFrame, notification: DataFrame,
                         booking: DataFrame, equipment: DataFrame) -> DataFrame:
    """seq, position and row_key of every row that a logged list request gets.

    Admins see every list, others only their own bookings.  Filters that are missing or
    empty admit every row; a date that does not exist, a refused page or one past the
    end gives no rows.
    """
    reqs = _filtered(list_requests(api))
    pages = reqs.select(*_LIST, "limit_used", "page").distinct()
    rows = _under_filters(listed_rows(student, payment, notification, booking, equipment), reqs.select(*_LIST).distinct())

    upto = Window.partitionBy(*_LIST).orderBy("block")
    blocks = rows.groupBy(*_LIST, "block").agg(F.count("*").alias("n")).withColumn("end", F.sum("n").over(upto))
    # A block is needed when a page that starts before its end reaches past its start.
    low = (F.col("page").cast("bigint") - 1) * F.col("limit_used")
    marks = blocks.select(*_LIST, "block", F.col("end").alias("at"), (F.col("end") - F.col("n")).alias("before")).unionByName(
        pages.select(*_LIST, low.alias("at"), (low + F.col("limit_used")).alias("reach")), allowMissingColumns=True
    )
    earlier = Window.partitionBy(*_LIST).orderBy("at", F.asc_nulls_last("block")).rowsBetween(Window.unboundedPreceding, 0)
    needed = (
        marks.withColumn("reach", F.max("reach").over(earlier))
        .where(F.col("block").isNotNull() & (F.col("reach") > F.col("before")))
        .select(*_LIST, "block", "before")
    )
    inside = Window.partitionBy(*_LIST, "block").orderBy("place")
    numbered = rows.join(needed, [*_LIST, "block"]).withColumn("position", F.col("before") + F.row_number().over(inside))
    return (
        numbered.join(pages.select(*_LIST, "limit_used").distinct(), _LIST)
        .withColumn("page", F.ceil(F.col("position") / F.col("limit_used")))
        .join(reqs, [*_LIST, "limit_used", "page"])
        .select("seq", "position", "row_key")
    )


def _given(name: str) -> str:
    return f"nullif(regexp_extract(q, '(^|&){name}=([^&]*)', 2), '')"


#: What `answer_list_requests` returns (DuckDB dialect), sorting the whole list for every request.
ANSWER_LIST_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, split_part(path, '?', 1) AS route, split_part(path, '?', 2) AS q, actor_id,
                  coalesce(actor_id IN ('STAFF001', 'STAFF002', 'STAFF003'), false) AS admin
           FROM api_request WHERE method = 'GET' AND split_part(path, '?', 1) IN ('/members', '/payments', '/notifications', '/bookings')),
n AS (SELECT *, {_given('page')} AS p, {_given('limit')} AS l, {_given('status')} AS status, {_given('deliveryStatus')} AS delivery,
             {_given('studentId')} AS student, {_given('type')} AS kind, {_given('date')} AS day FROM r),
a AS (SELECT * REPLACE (CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN CAST(p AS DOUBLE) ELSE 1 END AS p,
                        CASE WHEN regexp_full_match(l, '[+-]?[0-9]+') THEN CAST(l AS DOUBLE) ELSE 20 END AS l) FROM n),
listed AS (
  SELECT '/members' AS route, student_id AS row_key, account_status AS status, NULL AS student, NULL AS kind, NULL AS day,
         created_at AS moment, created_at IS NULL AS undated, '' AS start, 0 AS number FROM student
  UNION ALL SELECT '/payments', CAST(payment_id AS VARCHAR), payment_status, student_id, NULL, NULL, payment_date,
         payment_date IS NULL, '', payment_id FROM payment WHERE student_id IN (SELECT student_id FROM student)
  UNION ALL SELECT '/notifications', CAST(notification_id AS VARCHAR), delivery_status, student_id, notification_type, NULL,
         send_date, false, '', notification_id FROM notification
  UNION ALL SELECT '/bookings', CAST(booking_id AS VARCHAR), booking_status, student_id, NULL, strftime(booking_date, '%Y-%m-%d'),
         CAST(booking_date AS TIMESTAMP) AT TIME ZONE 'UTC', false, start_time, booking_id FROM booking
  WHERE student_id IN (SELECT student_id FROM student) AND equipment_id IN (SELECT equipment_id FROM equipment)),
m AS (
  SELECT a.seq, a.p, a.l, listed.row_key, row_number() OVER (
           PARTITION BY a.seq ORDER BY undated DESC, moment DESC NULLS LAST, start DESC, number DESC, row_key DESC) AS position
  FROM a JOIN listed ON listed.route = a.route
  WHERE a.l BETWEEN 1 AND 100 AND a.p >= 1
    AND (a.admin OR (a.route = '/bookings' AND listed.student = a.actor_id))
    AND CASE WHEN a.route = '/notifications' THEN a.delivery IS NULL OR listed.status = a.delivery
             ELSE a.status IS NULL OR listed.status = a.status
                  OR (a.route = '/payments' AND a.status = 'success' AND listed.status = 'successful') END
    AND (a.route NOT IN ('/payments', '/notifications') OR a.student IS NULL OR listed.student = a.student)
    AND (a.route <> '/notifications' OR a.kind IS NULL OR listed.kind = a.kind)
    AND (a.route <> '/bookings' OR a.day IS NULL OR listed.day = a.day))
SELECT seq, position, row_key FROM m WHERE position > (p - 1) * l AND position <= p * l
"""
