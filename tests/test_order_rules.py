"""Rules that depend on the order of commands, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from clubspark.functions.claims import settle_claims
from clubspark.operators.quality import load_if_absent
from clubspark.operators.upkeep import render_token_emails
from clubspark.sources.schemas import CLUB_TABLES, SCHEMAS

NOON = dt.datetime(2025, 3, 1, 12)
BIG = 2**53


def table(spark, name: str, *rows: dict):
    """Rows with the named columns set and the others NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def request(seq: int, path: str, body: dict, actor: str | None = None, ts: dt.datetime = NOON) -> dict:
    return {"seq": seq, "ts": ts, "ingested_at": ts, "client": "c", "method": "POST", "path": path, "actor_id": actor,
            "body": json.dumps(body)}


def one_by_one(rows: list[tuple]) -> dict:
    """Takes the rows in order; NULL keys never clash."""
    held, won = set(), {}
    for line, *keys in sorted(rows):
        own = {(k, v) for k, v in enumerate(keys) if v is not None}
        won[line] = not own & held
        held |= own if won[line] else set()
    return won


def test_claims_of_a_long_chain(spark):
    """120 applicants who each share a number with one neighbour and an address with the other."""
    rows = [(k, f"n{k // 2}", f"m{(k + 1) // 2}") for k in range(120)]
    got = {r[0]: r[1] for r in settle_claims(spark.createDataFrame(rows, "line long, a string, b string"), "line", ["a", "b"]).collect()}
    assert got == one_by_one(rows)


def test_claims_at_random(spark):
    rng = random.Random(1)
    pick = lambda: rng.choice([None, *range(40)])
    rows = [(k, pick(), pick(), pick()) for k in range(150)]
    df = spark.createDataFrame(rows, "line long, a int, b int, c int")
    assert {r[0]: r[1] for r in settle_claims(df, "line", ["a", "b", "c"]).collect()} == one_by_one(rows)


def test_rejected_row_claims_no_key(spark):
    """The first of two students with one address lacks a name, so the second is loaded."""
    student = {"table_name": "student", "date_of_birth": dt.date(2000, 1, 1), "email": "a@b.org", "password_hash": "h", "last_name": "L",
               "account_status": "pending", "created_at": NOON}
    rows = [student | {"line": 1, "student_id": "S1"}, student | {"line": 2, "student_id": "S2", "first_name": "F"},
            student | {"line": 3, "student_id": "S3", "first_name": "F"},
            {"line": 4, "table_name": "payment", "payment_id": 1, "student_id": "S2", "amount": 100, "payment_status": "success"},
            {"line": 5, "table_name": "payment", "payment_id": 2, "student_id": "S1", "amount": 100, "payment_status": "success"}]
    rows = [r | {"amount": Decimal(r["amount"])} if "amount" in r else r for r in rows]
    tables, report = load_if_absent({n: table(spark, n) for n in CLUB_TABLES}, table(spark, "seed_row", *rows))
    assert {r["line"]: r["outcome"] for r in report.collect()} == {
        1: "rejected", 2: "inserted", 3: "skipped", 4: "inserted", 5: "rejected"}
    assert [r["student_id"] for r in tables["student"].collect()] == ["S2"]


def test_token_emails(spark):
    """Names and tokens are made up and hold markup that must be escaped."""
    kinds = ["email_verification", "password_reset", "membership_renewal", "2fa_otp", "other"]
    tokens = table(spark, "verification_token", *(
        {"token_id": k, "student_id": "S&1", "token_value": f"t<{k}", "token_type": kind} for k, kind in enumerate(kinds)))
    student = table(spark, "student", {"student_id": "S&1", "email": "a@b.org", "first_name": " <Ana> "})
    got = {r["token_id"]: r for r in render_token_emails(tokens, student, "http://club").collect()}
    assert [got[k]["link"] for k in range(4)] == [
        "http://club/registrations/S&1/confirm-email?token=t<0", "http://club/reset-password?token=t<1", "http://club/renew?token=t<2", None]
    assert set(got) == {0, 1, 2, 3} and all("Hello &lt;Ana&gt;," in r["html"] and "t<" not in r["html"] for r in got.values())
    assert '<a href="http://club/registrations/S&amp;1/confirm-email?token=t&lt;0">' in got[0]["html"] and "t&lt;3" in got[3]["html"]
