"""overlap_counts against pair-wise counting on made-up slots, including badly ordered and touching ones."""

from __future__ import annotations

import random

from clubspark.functions.intervals import overlap_counts


def test_overlap_counts_brute_force(spark):
    rng = random.Random(7)
    times = ["06:00", "07:30", "08:00", "09:15", "10:00", "24:00", "9:00", "12:00"]
    slots = [(rng.randint(1, 3), rng.choice(times), rng.choice(times), rng.randint(1, 4)) for _ in range(120)]
    queries = [(rng.randint(1, 3), rng.choice(times), rng.choice(times)) for _ in range(60)] + [(1, None, "07:30")]
    sdf = spark.createDataFrame(slots, "g long, hs string, he string, n long")
    qdf = spark.createDataFrame(queries, "g long, qs string, qe string")
    got = {(r.g, r.qs, r.qe): r.overlapping for r in overlap_counts(qdf, sdf, ["g"]).collect() if r.overlapping}
    want = {}
    for g, qs, qe in queries:
        if qs is None or qe is None:
            continue
        want[(g, qs, qe)] = sum(n for sg, hs, he, n in slots if sg == g and hs < qe and he > qs)
    assert got == {k: v for k, v in want.items() if v}
