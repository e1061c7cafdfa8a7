"""Visits of signed-in users in the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubspark.sources.requests import distinct_seq

#: The life of a sign-in: a longer pause ends a visit.
PAUSE_US = 10 * 60 * 1_000_000


def member_visits(api: DataFrame) -> DataFrame:
    """Per visit of a user: its time, its requests, and how many looked for a free slot or asked for a booking.

    Requests in the same ten minutes of the clock always share a visit.  They are
    summed first, so a user brings at most six rows an hour to the pauses, however busy.
    """
    path = F.split_part("path", F.lit("?"), F.lit(1))
    lookup = (F.col("method") == "GET") & path.rlike(r"^/equipment/[^/]+/availability\z")
    booking = (F.col("method") == "POST") & (F.col("path") == "/bookings")
    requests = distinct_seq(api.where("actor_id IS NOT NULL").select("seq", "ts", "actor_id", "method", "path"))
    part = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(PAUSE_US))
    parts = requests.groupBy("actor_id", part.alias("part")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("requests"),
        F.count_if(lookup).alias("lookups"), F.count_if(booking).alias("booking_requests"))
    user = Window.partitionBy("actor_id").orderBy("part")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(user))
    visits = parts.withColumn("opens", (F.coalesce(pause, F.lit(PAUSE_US + 1)) > PAUSE_US).cast("int")).withColumn(
        "visit", F.sum("opens").over(user))
    return visits.groupBy("actor_id", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("requests", "lookups", "booking_requests")]).drop("visit")


# Reference SQL (DuckDB dialect): the pause before every single request.
MEMBER_VISITS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, actor_id, method, path FROM api_request WHERE actor_id IS NOT NULL),
p AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 10 MINUTES, true) AS opens FROM r WINDOW w AS (PARTITION BY actor_id ORDER BY ts, seq)),
v AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY ts, seq) AS visit FROM p)
SELECT actor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (method = 'GET' AND regexp_full_match(split_part(path, '?', 1), '/equipment/[^/]+/availability')) AS lookups,
       count(*) FILTER (method = 'POST' AND path = '/bookings') AS booking_requests
FROM v GROUP BY actor_id, visit
"""
