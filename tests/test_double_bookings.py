"""Double bookings against a model that takes one booking at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clubspark.operators.demand import rebook_double_bookings
from clubspark.plans import commands
from clubspark.sources.writers import read_written
from tests import models


def overlap(a: dict, b: dict) -> bool:
    return a["booking_date"] == b["booking_date"] and a["start_time"] < b["end_time"] and b["start_time"] < a["end_time"]


def one_at_a_time(equipment: list[dict], bookings: list[dict]) -> set[tuple]:
    live = [b for b in bookings if b["booking_status"] != "cancelled" and models.HHMM.fullmatch(b["start_time"])
            and models.HHMM.fullmatch(b["end_time"]) and b["start_time"] < b["end_time"]]
    live.sort(key=lambda b: (b["created_at"] is None, b["created_at"] or dt.datetime.min, b["booking_id"]))
    placed, losing, out = {}, [], set()
    for b in live:
        there = placed.setdefault(b["equipment_id"], [])
        (losing if any(overlap(b, other) for other in there) else there).append(b)
    kind = {e["equipment_id"]: e["equipment_name"].strip().lower() for e in equipment}
    usable = sorted(e["equipment_id"] for e in equipment if e["availability_status"] == "available")
    for b in losing:
        new = next((i for i in usable if kind[i] == kind.get(b["equipment_id"])
                    and not any(overlap(b, other) for other in placed.get(i, []))), None)
        if new is not None:
            placed.setdefault(new, []).append(b)
        out.add((b["booking_id"], b["booking_date"], b["equipment_id"], new))
    return out


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_rebooking(spark, request, tmp_path, scale):
    tables_dir = request.getfixturevalue(scale)
    want = one_at_a_time(models.load(tables_dir, "equipment"), models.load(tables_dir, "booking"))
    got = commands.rebook_double_bookings(spark, tables_dir, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == want
    new = {booking_id: item for booking_id, _, _, item in want}
    written = {r["booking_id"]: r["equipment_id"] for r in read_written(spark, f"{tmp_path}/tables/booking").collect()}
    assert written == {b["booking_id"]: new.get(b["booking_id"], b["equipment_id"]) for b in models.load(tables_dir, "booking")}


def test_crowded_days(spark):
    """Made-up bookings: many for equal and overlapping times, on few items of two kinds and an unknown one."""
    draw = random.Random(5)
    names = {1: " Ball", 2: "ball", 3: "BALL ", 4: "net", 5: "net"}
    equipment = [{"equipment_id": i, "equipment_name": n, "availability_status": "retired" if i == 2 else "available"} for i, n in names.items()]
    bookings = []
    for i in range(400):
        start = draw.randrange(8, 20)
        bookings.append({
            "booking_id": i, "equipment_id": draw.choice([1, 1, 1, 2, 4, 9]), "booking_date": dt.date(2025, 1, draw.randrange(1, 5)),
            "start_time": f"{start:02d}:00", "end_time": f"{start + draw.randrange(0, 3):02d}:{draw.choice(['00', '30'])}",
            "booking_status": draw.choice(["confirmed", None, "cancelled"]),
            "created_at": draw.choice([None, dt.datetime(2024, 12, draw.randrange(1, 9))])})
    booking = spark.createDataFrame(bookings, "booking_id long, equipment_id long, booking_date date, start_time string, "
                                              "end_time string, booking_status string, created_at timestamp")
    items = spark.createDataFrame(equipment, "equipment_id long, equipment_name string, availability_status string")
    result = rebook_double_bookings(items, booking)
    want = one_at_a_time(equipment, bookings)
    assert {tuple(r) for r in result.outcomes.collect()} == want and any(new for *_, new in want)
    none = rebook_double_bookings(items, booking.where(F.lit(False)))
    assert none.outcomes.isEmpty() and none.tables["booking"].isEmpty()
