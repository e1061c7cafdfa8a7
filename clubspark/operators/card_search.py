"""Card scans that match part of a card's QR text.

Comparing every scan with every card would be a nested loop.  Instead the QR
texts are indexed by their runs of `GRAM` characters.  The index keeps two numbers
per run: how many cards hold it, and the first of them.  A card that contains a
payload holds all of its runs, so it cannot come before the latest of their first
cards; nearly always that card is the answer.  Where it is not, the cards that hold
the payload's rarest run are compared one by one.

A text has some hundred runs, which the planner's size estimates leave out, and every
side of these joins grows with the log or the cards.  So they are merge joins: a side
taken for a small one would be broadcast through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubspark.operators.lookups import card_scans, scan_answers
from clubspark.session import checkpoint_dir

#: Characters of an indexed run.  A shorter payload is a run of its own.
GRAM = 8


def _runs(text: Column, size: Column) -> Column:
    """The different runs of `size` characters in a text."""
    places = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.array_distinct(F.transform(places, lambda at: F.substring(text, at, size)))


def first_containing(payloads: DataFrame, texts: DataFrame) -> DataFrame:
    """payload and card_id: the smallest card_id whose text contains the payload, if there is one.

    `payloads` has distinct payloads; empty ones match nothing.  `texts` has card_id
    and text; null texts contain nothing.  Case, white space and wildcards are literal.
    """
    checkpoint_dir(payloads.sparkSession)
    payloads = payloads.where("payload <> ''").withColumn("size", F.least(F.length("payload"), F.lit(GRAM)))
    wanted = payloads.select("payload", F.explode(_runs(F.col("payload"), F.col("size"))).alias("run"))
    sizes = payloads.agg(F.collect_set("size")).scalar()  # at most GRAM numbers
    index = (
        texts.select("card_id", "text", F.explode(sizes).alias("size"))
        .select("card_id", F.explode(_runs(F.col("text"), F.col("size"))).alias("run"))
        .groupBy("run").agg(F.count("*").alias("cards"), F.min("card_id").alias("first"))
    )
    bounds = (
        wanted.join(index.hint("merge"), "run", "left").groupBy("payload")
        .agg(
            F.max("first").alias("card_id"), F.min_by("run", "cards").alias("rarest"),
            F.bool_or(F.col("first").isNull()).alias("missing"),
        )
        .where("NOT missing")
        .join(texts.hint("merge"), "card_id")
        .select("payload", "card_id", "rarest", F.contains("text", "payload").alias("found"))
        .checkpoint()
    )
    rest = bounds.where("NOT found").select("payload", "rarest", F.col("card_id").alias("bound"))
    later = (
        texts.select("card_id", F.explode(_runs(F.col("text"), F.lit(GRAM))).alias("rarest"))
        .join(rest.hint("merge"), "rarest")
        .where(F.col("card_id") > F.col("bound"))
        .join(texts.hint("merge"), "card_id")
        .where(F.contains("text", "payload"))
        .groupBy("payload").agg(F.min("card_id").alias("card_id"))
    )
    return bounds.where("found").select("payload", "card_id").union(later)


def verify_cards_by_substring(api: DataFrame, card: DataFrame, membership: DataFrame, student: DataFrame) -> DataFrame:
    """Check every logged card scan: exact card number, or QR text that contains the payload; lowest card id wins.

    Equal payloads are looked up once.  A card counts only with its membership and student.
    """
    scans = card_scans(api)
    payloads = scans.select("payload").distinct()
    held = membership.join(student.select("student_id").hint("merge"), "student_id", "left_semi").select("membership_id")
    cards = card.join(held.hint("merge"), "membership_id", "left_semi")
    texts = cards.where(F.col("qr_code_data").isNotNull()).select("card_id", F.col("qr_code_data").alias("text"))
    numbers = cards.where("card_number <> ''").select(F.col("card_number").alias("payload"), "card_id")
    by_number = numbers.join(payloads.hint("merge"), "payload")
    found = by_number.unionByName(first_containing(payloads, texts)).groupBy("payload").agg(F.min("card_id").alias("card_id"))
    matched = (
        scans.join(found.hint("merge"), "payload").select("seq", "card_id")
        .join(card.select("card_id", "membership_id", "card_number").hint("merge"), "card_id")
        .join(
            membership.select("membership_id", "student_id", "membership_number", "status", "start_date", "end_date")
            .hint("merge"),
            "membership_id",
        )
        .join(student.select("student_id", "first_name", "last_name").hint("merge"), "student_id")
    )
    return scan_answers(scans, matched.hint("merge"))


#: What `verify_cards_by_substring` returns (DuckDB dialect), comparing every scan with every card.
VERIFY_CARDS_BY_SUBSTRING_SQL = """
WITH s AS (SELECT DISTINCT seq, ts, substr(path, 15) AS payload FROM api_request
           WHERE method = 'GET' AND starts_with(path, '/cards/verify/')),
h AS (SELECT c.card_id, c.card_number, c.qr_code_data, m.status, m.start_date, m.end_date, m.membership_number,
             m.student_id, st.first_name, st.last_name
      FROM membership_card c JOIN membership m ON m.membership_id = c.membership_id
      JOIN student st ON st.student_id = m.student_id),
best AS (SELECT p.payload, min(h.card_id) AS card_id FROM (SELECT DISTINCT payload FROM s WHERE payload <> '') p
         JOIN h ON h.card_number = p.payload OR contains(h.qr_code_data, p.payload) GROUP BY p.payload),
j AS (SELECT s.seq, s.ts, h.*, h.status = 'active' AND CAST(h.end_date AS TIMESTAMP) AT TIME ZONE 'UTC' >= s.ts AS ok
      FROM s LEFT JOIN best ON best.payload = s.payload LEFT JOIN h ON h.card_id = best.card_id)
SELECT seq, coalesce(ok, false) AS valid,
       CASE WHEN card_id IS NULL THEN 'Card not found or QR code is invalid.'
            WHEN ok THEN 'Valid membership card.' ELSE 'Membership is not active or has expired.' END AS message,
       card_number, CASE WHEN card_id IS NOT NULL THEN first_name || ' ' || last_name END AS member_name, student_id,
       membership_number, status AS membership_status, strftime(start_date, '%Y-%m-%d') AS valid_from,
       strftime(end_date, '%Y-%m-%d') AS valid_until
FROM j
"""
