"""Parameters and unusual values, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from clubspark.operators.commands.cards import issue_cards
from clubspark.operators.quality import load_if_absent
from clubspark.operators.upkeep import free_slots
from clubspark.plans import quality, reports, upkeep
from clubspark.sources.schemas import CLUB_TABLES
from tests.helpers import same_rows, spark_rows
from tests.test_order_rules import request, table


@pytest.fixture
def new_york(monkeypatch):
    """Another time zone on the machine that starts the jobs."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


JOBS = [
    reports.membership_report, reports.payments_report, reports.financial_summary_report,
    reports.expiring_memberships_report, upkeep.daily_upkeep, quality.apply_defaults,
]


@pytest.fixture(scope="module")
def in_utc(spark, sf001):
    return {job: spark_rows(job(spark, sf001)) for job in JOBS}


@pytest.mark.parametrize("job", JOBS)
def test_instants_do_not_depend_on_the_machine(spark, sf001, in_utc, new_york, job):
    assert same_rows(spark_rows(job(spark, sf001)), in_utc[job])


def test_filled_times_do_not_depend_on_the_machine(spark, new_york):
    from clubspark.operators.quality import apply_defaults

    tables = {name: table(spark, name, {}) if name == "student" else table(spark, name) for name in CLUB_TABLES}
    filled, _ = apply_defaults(tables, dt.datetime(2026, 6, 30, 23, 59, 59))
    assert filled["student"].selectExpr("unix_seconds(created_at)").first()[0] == 1782863999


def test_a_time_with_a_line_end_blocks_no_slot(spark):
    day = {"equipment_id": 1, "booking_date": dt.date(2025, 1, 1), "booking_status": "confirmed"}
    bookings = table(spark, "booking", day | {"start_time": "10:00\n", "end_time": "11:00"}, day | {"start_time": "12:00", "end_time": "13:00"})
    items = table(spark, "equipment", {"equipment_id": 1, "availability_status": "available"})
    assert sorted((r[2], r[3]) for r in free_slots(items, bookings).collect()) == [("00:00", "12:00"), ("13:00", "23:59")]


def test_rows_for_unknown_tables_are_reported(spark):
    names = ["notification", "Student", None, "equipment"]
    rows = [{"line": k, "table_name": name, "equipment_id": 7, "equipment_name": "Net"} for k, name in enumerate(names)]
    _, report = load_if_absent({n: table(spark, n) for n in CLUB_TABLES}, table(spark, "seed_row", *rows))
    got = {r["line"]: (r["outcome"], r["rules"]) for r in report.collect()}
    assert got == {k: ("rejected", ["table_name"]) for k in range(3)} | {3: ("inserted", [])}


def test_card_numbers_depend_on_a_secret(spark):
    api = table(spark, "api_request", request(1, "/cards", {"memberId": "S1", "firstName": "A", "lastName": "B", "membershipId": 5}))
    member = table(spark, "membership", {"membership_id": 5, "student_id": "S1", "status": "active"})
    issue = lambda secret=None: issue_cards(api, member, table(spark, "membership_card"), secret)
    numbers = [issue(s).outcomes.first()["card_number"] for s in ("a", "a", "b", None, None)]
    assert numbers[0] == numbers[1] and len(set(numbers)) == 4
    result = issue()
    assert result.outcomes.first()["card_number"] == result.tables["membership_card"].first()["card_number"]
