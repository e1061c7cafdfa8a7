"""Answers to unusual logged requests against reference SQL.  The requests are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pyarrow.parquet as pq
import pytest

from clubspark.operators import card_search, list_pages, report_ranges
from clubspark.plans import lookups
from tests.helpers import diff, duck_rows, same_rows, spark_rows

UTC = dt.timezone.utc


def _paths(tables_dir: str, rng: random.Random) -> list[tuple[str, str | None]]:
    con = duckdb.connect()
    column = lambda table, name: [r[0] for r in con.execute(f"SELECT {name} FROM '{tables_dir}/{table}.parquet'").fetchall()]
    owners, days = column("booking", "student_id"), column("booking", "strftime(booking_date, '%Y-%m-%d')")
    day = lambda: rng.choice([*days[:200], "2023-01-01", "2030-12-31", "0001-01-01", "9999-12-31", "2025-02-30", "2025-1-1", ""])
    actor = lambda: rng.choice(["STAFF001", "STAFF001", "STAFF003", None, "", rng.choice(owners)])
    number = lambda *more: rng.choice(["", "1", "2", "3", "+2", "7", "20", "100", "-1", "0", "2.5", "99999999999", *more])
    paths: list[tuple[str, str | None]] = []
    for _ in range(150):
        filters = [f"page={number()}", f"limit={number('101')}"]
        filters += [f"status={rng.choice(['success', 'successful', 'confirmed', 'active', 'Active', 'completed', ''])}"] * rng.randint(0, 1)
        filters += [f"studentId={rng.choice([*owners[:20], '%'])}"] * (rng.random() < 0.3) + [f"date={day()}"] * (rng.random() < 0.4)
        filters += [f"deliveryStatus={rng.choice(['sent', 'failed'])}"] * rng.randint(0, 1) + ["type=booking_reminder"] * (rng.random() < 0.2)
        rng.shuffle(filters)
        paths.append((f"/{rng.choice(['members', 'payments', 'notifications', 'bookings'])}?{'&'.join(filters)}", actor()))
    for _ in range(150):
        bounds = [f"from={day()}"] * rng.randint(0, 1) + [f"to={day()}"] * rng.randint(0, 1) + [f"days={number('365', '366')}"] * rng.randint(0, 1)
        paths.append((f"/reports/{rng.choice(['bookings', 'payments', 'expiring-memberships'])}?{'&'.join(bounds)}", None))
    texts = [t for t in column("membership_card", "qr_code_data")[:300] if t]
    for _ in range(100):
        text = rng.choice(texts)
        start = rng.randrange(len(text))
        paths.append((f"/cards/verify/{text[start:start + rng.choice([0, 1, 3, 8, 9, 30, 200])]}", None))
    return paths


@pytest.fixture(scope="module")
def made_up(spark, sf0001, tmp_path_factory):
    """The smallest tables with another request log and some payments at the edges of a day."""
    folder = tmp_path_factory.mktemp("tables")
    rng = random.Random(11)
    for name in os.listdir(sf0001):
        if name not in ("api_request.parquet", "payment.parquet"):
            os.symlink(os.path.join(sf0001, name), folder / name)
    schema = spark.read.parquet(f"{sf0001}/api_request.parquet").schema
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = []
    for seq, (path, actor) in enumerate(_paths(sf0001, rng)):
        ts = start + dt.timedelta(days=seq // 3, hours=rng.choice([0, 0, 13]))
        row = {"seq": seq, "ts": ts, "ingested_at": ts, "client": "c", "method": "GET", "path": path, "actor_id": actor}
        rows += [tuple(row.get(f.name) for f in schema.fields)] * rng.randint(1, 2)
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), folder / "api_request.parquet")
    payment = spark.read.parquet(f"{sf0001}/payment.parquet")
    edges = [dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 6, 5, 23, 59, 59, tzinfo=UTC), dt.datetime(2025, 6, 5, 23, 59, 59, 1, UTC)]
    first = payment.where("payment_status = 'success'").first().asDict()
    more = [tuple({**first, "payment_id": 10**9 + k, "payment_date": at}[c] for c in payment.columns) for k, at in enumerate([*edges, None])]
    pq.write_table(payment.union(spark.createDataFrame(more, payment.schema)).toArrow(), folder / "payment.parquet")
    return str(folder)


@pytest.mark.parametrize("job, sql", [
    (lookups.answer_list_requests, list_pages.ANSWER_LIST_REQUESTS_SQL),
    (lookups.answer_report_requests, report_ranges.ANSWER_REPORT_REQUESTS_SQL),
    (lookups.verify_cards_by_substring, card_search.VERIFY_CARDS_BY_SUBSTRING_SQL),
], ids=["lists", "reports", "cards"])
def test_unusual_requests(spark, made_up, monkeypatch, job, sql):
    monkeypatch.setattr(list_pages, "BLOCK_ROWS", 7)
    got, want = spark_rows(job(spark, made_up)), duck_rows(made_up, sql)
    assert len(want) > 90 and same_rows(got, want), diff(got, want)


def test_large_page_numbers_are_refused_or_past_the_end(spark, made_up):
    from clubspark.operators.lookups import list_requests
    from clubspark.sources.tables import Tables

    rows = {r.path: r for r in list_requests(Tables(spark, made_up).api_request).collect()}
    large = [r for path, r in rows.items() if "limit=99999999999" in path]
    assert large and all(r.limit_used > 100 for r in large)
    answers = {r.seq: r.error_code for r in lookups.page_totals(spark, made_up).collect()}
    assert all(answers[r.seq] == "VALIDATION_ERROR" for r in large)
