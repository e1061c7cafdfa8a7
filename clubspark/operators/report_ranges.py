"""Answers to logged report requests, each for the dates or days that it asks for.

No request scans the tables.  Counters are summed per day once and accumulated, so a
range is the difference of two running sums.  Ranked lists cannot be subtracted; they
are added up from counts over blocks of 1, 2, 4, ... days, of which a range needs at
most two of each length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubspark.functions.columns import blank_to_null, is_paid, iso_date, midnight, utc_date, valid_iso_date
from clubspark.operators.reports import SUM_MONEY
from clubspark.plans.params import EXPIRY_DAYS
from clubspark.sources.requests import distinct_seq, query_param

REPORTS = ["bookings", "payments", "expiring-memberships"]
TOP_EQUIPMENT = 10
_COUNTERS = ["total", "confirmed", "cancelled", "completed", "successful", "failed", "pending", "refunded", "revenue"]
#: Days are numbered from long before the year 1 up to the last number, which stands for "no date".
_LEVELS, _FIRST_DAY = 22, 800_000
_NO_DATE = (1 << _LEVELS) - 1


def _day(date: Column) -> Column:
    return F.coalesce(F.unix_date(date) + _FIRST_DAY, F.lit(_NO_DATE))


def report_requests(api: DataFrame) -> DataFrame:
    """seq, report, error_code, and the numbers of the first and last day asked for.

    Without a bound a range reaches to the last day, and without any bound also to
    the rows that have no date.
    """
    path = F.split_part(F.col("path"), F.lit("?"), F.lit(1))
    reqs = api.where((F.col("method") == "GET") & path.isin(*(f"/reports/{r}" for r in REPORTS)))
    given = {name: blank_to_null(query_param("path", name)) for name in ("from", "to", "days")}
    asked = distinct_seq(reqs).select("seq", "ts", F.substring_index(path, "/", -1).alias("report"), *(c.alias(n) for n, c in given.items()))
    days = F.when(F.col("days").isNull(), EXPIRY_DAYS).when(F.col("days").rlike(r"^[+-]?[0-9]+\z"), F.col("days").try_cast("int"))
    expiring = F.col("report") == "expiring-memberships"
    wrong_date = lambda name: F.col(name).isNotNull() & ~valid_iso_date(name)
    wrong = F.when(expiring, ~F.coalesce(days.between(1, 365), F.lit(False))).otherwise(wrong_date("from") | wrong_date("to"))
    # The first midnight that is not before the request.
    first = F.date_add(utc_date("ts"), F.when(midnight(utc_date("ts")) == F.col("ts"), 0).otherwise(1))
    last = utc_date(F.col("ts") + F.make_dt_interval(days))
    low = F.when(expiring, _day(first)).when(F.col("from").isNull(), 0).otherwise(_day(iso_date("from")))
    high = F.when(expiring, _day(last)).when(F.col("to").isNotNull(), _day(iso_date("to")))
    high = high.otherwise(F.when(F.col("from").isNull(), _NO_DATE).otherwise(_NO_DATE - 1))
    return asked.select(
        "seq", "report", F.when(wrong, "VALIDATION_ERROR").alias("error_code"),
        F.when(~wrong, low).alias("low"), F.when(~wrong, high).alias("high"),
    )


def _daily_counters(booking: DataFrame, payment: DataFrame, membership: DataFrame, student: DataFrame) -> DataFrame:
    """The counters of each report per half-day: `half` is twice the day's number.

    Payments in the last fraction of a day's last second come half a day later, since a
    range that ends on that day leaves them out.
    """
    late = (F.hour("payment_date") == 23) & (F.minute("payment_date") == 59) & (F.second("payment_date") == 59) & (
        F.date_trunc("second", "payment_date") < F.col("payment_date"))
    status = lambda column, *names: {name: F.count_if(F.col(column) == name) for name in names}

    def daily(rows: DataFrame, report: str, half: Column, counters: dict[str, Column]) -> DataFrame:
        found = {"total": F.count("*")} | counters
        return rows.groupBy(half.alias("half")).agg(
            *(found.get(name, F.lit(0)).cast(SUM_MONEY if name == "revenue" else "bigint").alias(name) for name in _COUNTERS)
        ).withColumn("report", F.lit(report))

    paid = {"successful": F.count_if(is_paid("payment_status")), "revenue": F.sum(F.when(is_paid("payment_status"), F.col("amount")).otherwise(0))}
    ending = membership.where("status = 'active'").join(student.select("student_id"), "student_id", "left_semi")
    return reduce(DataFrame.unionByName, [
        daily(booking, "bookings", 2 * _day(F.col("booking_date")), status("booking_status", "confirmed", "cancelled", "completed")),
        daily(payment, "payments", 2 * _day(utc_date("payment_date")) + F.when(late, 1).otherwise(0),
              paid | status("payment_status", "failed", "pending", "refunded")),
        daily(ending, "expiring-memberships", 2 * _day(F.col("end_date")), {}),
    ])


def _range_counters(ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """`ranges` (report, low, high) with each counter summed over the range; 0 in an empty one."""
    ends = ranges.select("*", (2 * F.col("low") - 1).alias("before"), F.greatest(2 * F.col("high"), 2 * F.col("low") - 1).alias("upto"))
    asked = ends.select("report", F.explode(F.array("before", "upto")).alias("half")).distinct()
    # One row per half-day or asked day of a report: the calendar bounds them.
    running = Window.partitionBy("report").orderBy("half")
    sums = (
        daily.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .select("report", "half", "asked", F.struct(*(F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in _COUNTERS)).alias("sums"))
        .where("asked").drop("asked")
    )
    low, high = (sums.select("report", F.col("half").alias(end), F.col("sums").alias(name)) for end, name in (("before", "a"), ("upto", "b")))
    return ends.join(low, ["report", "before"]).join(high, ["report", "upto"]).select(
        "report", "low", "high", *((F.col(f"b.{c}") - F.col(f"a.{c}")).alias(c) for c in _COUNTERS)
    )


def _top_equipment(ranges: DataFrame, booking: DataFrame, equipment: DataFrame) -> DataFrame:
    """low, high and top_equipment: the names with most bookings of each range of days."""
    size = F.expr("shiftleft(1, level)")
    first, end = F.ceil(F.col("low") / size), F.floor((F.col("high") + 1) / size)
    blocks = (
        ranges.select("low", "high", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level"))
        .where(first < end)
        .select("low", "high", "level", F.explode(F.array_compact(F.array(
            F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1)))).alias("block"))
    )
    booked = (
        booking.join(equipment.select("equipment_id", "equipment_name"), "equipment_id")
        .groupBy("equipment_name", _day(F.col("booking_date")).alias("day"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("booking_status") == "cancelled").alias("c"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level"))
        .withColumn("block", F.floor(F.col("day") / size))
        .join(blocks.select("level", "block").distinct(), ["level", "block"], "left_semi")
        .groupBy("level", "block", "equipment_name").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    )
    ranked = Window.partitionBy("low", "high").orderBy(F.desc("total_bookings"), "equipment_name")
    return (
        blocks.join(booked, ["level", "block"])
        .groupBy("low", "high", "equipment_name").agg(F.sum("n").alias("total_bookings"), F.sum("c").alias("cancellations"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_EQUIPMENT)
        .groupBy("low", "high")
        .agg(F.sort_array(F.collect_list(F.struct("rank", F.struct("equipment_name", "total_bookings", "cancellations").alias("v")))).alias("top"))
        .select("low", "high", F.transform("top", lambda x: x["v"]).alias("top_equipment"))
    )


def answer_report_requests(api: DataFrame, booking: DataFrame, equipment: DataFrame, payment: DataFrame,
                           membership: DataFrame, student: DataFrame) -> DataFrame:
    """One row per logged booking, payment or expiry report request, with the figures of its own range.

    Requests with a date that does not exist, or days outside 1 to 365, get VALIDATION_ERROR and no
    figures.  Equal ranges are worked out once.
    """
    reqs = report_requests(api)
    ranges = reqs.where(F.col("error_code").isNull()).select("report", "low", "high").distinct()
    counted = _range_counters(ranges, _daily_counters(booking, payment, membership, student))
    top = _top_equipment(ranges.where("report = 'bookings'").drop("report"), booking, equipment).withColumn("report", F.lit("bookings"))
    known = lambda report: (F.col("report") == report) & F.col("total").isNotNull()
    figure = lambda name, report, least=0: F.when(known(report) & (F.col("total") >= least), F.col(name))
    none = F.array().cast("array<struct<equipment_name:string,total_bookings:bigint,cancellations:bigint>>")
    return (
        reqs.join(counted, ["report", "low", "high"], "left").join(top, ["report", "low", "high"], "left")
        .select(
            "seq", "report", "error_code", figure("total", "bookings").alias("total_bookings"),
            *(figure(c, "bookings", 1).alias(c) for c in ("confirmed", "cancelled", "completed")),
            F.when(known("bookings"), F.coalesce("top_equipment", none)).alias("top_equipment"),
            figure("total", "payments").alias("total_transactions"),
            figure("revenue", "payments", 1).cast(SUM_MONEY).alias("total_revenue"),
            *(figure(c, "payments").alias(c) for c in ("successful", "failed", "pending", "refunded")),
            figure("total", "expiring-memberships").alias("expiring"),
        )
    )


def _given(name: str) -> str:
    return f"nullif(regexp_extract(q, '(^|&){name}=([^&]*)', 2), '')"


def _wrong(name: str) -> str:
    return f"({name} IS NOT NULL AND (NOT regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST({name} AS DATE) IS NULL))"


#: What `answer_report_requests` returns (DuckDB dialect), scanning the tables for every request.
ANSWER_REPORT_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts AT TIME ZONE 'UTC' AS ts, split_part(path, '/', 3) AS tail, split_part(path, '?', 2) AS q FROM api_request
           WHERE method = 'GET' AND split_part(path, '?', 1) IN ('/reports/bookings', '/reports/payments', '/reports/expiring-memberships')),
p AS (SELECT seq, ts, split_part(tail, '?', 1) AS report, {_given('from')} AS f, {_given('to')} AS t, coalesce({_given('days')}, '60') AS d FROM r),
v AS (SELECT *, CASE WHEN report = 'expiring-memberships' THEN NOT regexp_full_match(d, '[+-]?[0-9]+') OR TRY_CAST(d AS INT) IS NULL
                          OR TRY_CAST(d AS INT) NOT BETWEEN 1 AND 365 ELSE {_wrong('f')} OR {_wrong('t')} END AS wrong FROM p),
k AS (SELECT seq, ts, report, TRY_CAST(d AS INT) AS d, TRY_CAST(f AS DATE) AS f, TRY_CAST(t AS DATE) AS t FROM v WHERE NOT wrong),
b AS (SELECT k.seq, x.booking_status AS s, e.equipment_name AS name FROM k JOIN booking x
        ON (f IS NULL OR x.booking_date >= f) AND (t IS NULL OR x.booking_date <= t)
      LEFT JOIN equipment e ON e.equipment_id = x.equipment_id WHERE k.report = 'bookings'),
bs AS (SELECT seq, count(*) AS n, count(*) FILTER (s = 'confirmed') AS confirmed, count(*) FILTER (s = 'cancelled') AS cancelled,
              count(*) FILTER (s = 'completed') AS completed FROM b GROUP BY seq),
names AS (SELECT seq, name, count(*) AS n, count(*) FILTER (s = 'cancelled') AS c FROM b WHERE name IS NOT NULL GROUP BY seq, name
          QUALIFY row_number() OVER (PARTITION BY seq ORDER BY count(*) DESC, name) <= 10),
top AS (SELECT seq, list({{'equipment_name': name, 'total_bookings': n, 'cancellations': c}} ORDER BY n DESC, name) AS top FROM names GROUP BY seq),
y AS (SELECT k.seq, x.payment_status AS s, x.amount FROM k JOIN payment x
        ON (f IS NULL OR x.payment_date AT TIME ZONE 'UTC' >= f) AND (t IS NULL OR x.payment_date AT TIME ZONE 'UTC' <= t + INTERVAL 86399 SECOND)
      WHERE k.report = 'payments'),
ys AS (SELECT seq, count(*) AS n, CAST(sum(CASE WHEN s IN ('success', 'successful') THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS revenue,
              count(*) FILTER (s IN ('success', 'successful')) AS successful, count(*) FILTER (s = 'failed') AS failed,
              count(*) FILTER (s = 'pending') AS pending, count(*) FILTER (s = 'refunded') AS refunded FROM y GROUP BY seq),
ms AS (SELECT k.seq, count(*) AS n FROM k JOIN membership m ON CAST(m.end_date AS TIMESTAMP) BETWEEN k.ts AND k.ts + to_days(k.d)
       WHERE k.report = 'expiring-memberships' AND m.status = 'active' AND m.student_id IN (SELECT student_id FROM student) GROUP BY k.seq)
SELECT v.seq, v.report, CASE WHEN wrong THEN 'VALIDATION_ERROR' END AS error_code,
       CASE WHEN report = 'bookings' AND NOT wrong THEN coalesce(bs.n, 0) END AS total_bookings, confirmed, cancelled, completed,
       CASE WHEN report = 'bookings' AND NOT wrong THEN coalesce(top, []) END AS top_equipment,
       CASE WHEN report = 'payments' AND NOT wrong THEN coalesce(ys.n, 0) END AS total_transactions, revenue AS total_revenue,
       CASE WHEN report = 'payments' AND NOT wrong THEN coalesce(successful, 0) END AS successful,
       CASE WHEN report = 'payments' AND NOT wrong THEN coalesce(failed, 0) END AS failed,
       CASE WHEN report = 'payments' AND NOT wrong THEN coalesce(pending, 0) END AS pending,
       CASE WHEN report = 'payments' AND NOT wrong THEN coalesce(refunded, 0) END AS refunded,
       CASE WHEN report = 'expiring-memberships' AND NOT wrong THEN coalesce(ms.n, 0) END AS expiring
FROM v LEFT JOIN bs USING (seq) LEFT JOIN top USING (seq) LEFT JOIN ys USING (seq) LEFT JOIN ms USING (seq)
"""
