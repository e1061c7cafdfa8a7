"""Sharding by sampled ranges: the laws it must keep, on rows made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from clubspark.llm import shards

ROWS = "doc_id bigint, text string, size bigint, shard string, part int"


def dealt(spark, rows: list[tuple], count: int) -> dict[int, list]:
    found = defaultdict(list)
    for r in shards.shard_rows(spark.createDataFrame(rows, ROWS), "size", ["text", "doc_id"], count).collect():
        found[r.shard].append(r)
    for own in found.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert sorted((r.doc_id, r.text, r.size, r.part) for own in found.values() for r in own) == sorted(
        (doc, text, size, part) for doc, text, size, _, part in rows
    )
    return found


@pytest.mark.parametrize("hot", [0.0, 0.35, 1.0])
def test_sizes_are_near_equal(spark, monkeypatch, hot):
    monkeypatch.setattr(shards, "SAMPLES_PER_RANGE", 10)
    rng = random.Random(3)
    rows = [
        (k, "hot" if rng.random() < hot else f"t{rng.randrange(900)}", rng.choice([1, 5, 40, 300]), "clash", k)
        for k in range(3000)
    ]
    sizes = {s: sum(r.size for r in own) for s, own in dealt(spark, rows, 7).items()}
    share = sum(r[2] for r in rows) / 7
    assert len(sizes) == 7 and max(abs(s - share) for s in sizes.values()) <= 300 + 2 * share / shards.GROUP_PART


def test_small_groups_stay_together(spark):
    rows = [(k, f"t{k % 1500}", 10, "clash", 0) for k in range(4500)]
    places = defaultdict(set)
    for shard, own in dealt(spark, rows, 4).items():
        for r in own:
            places[r.text].add(shard)
    assert sum(len(p) > 1 for p in places.values()) <= 1


def test_odd_rows(spark):
    assert dealt(spark, [], 4) == {}
    assert len(dealt(spark, [(1, "a", 0, "clash", 0)], 4)) == 1
    repeated = [(1, "a", 7, "clash", 0)] * 500
    assert sum(map(len, dealt(spark, repeated, 4).values())) == 500
    odd = spark.createDataFrame([(None, None, None, "x", 1), (None, None, None, "x", 2), (2, "", 3, "x", 3)], ROWS)
    assert sorted(r.part for r in shards.shard_rows(odd, "size", ["text", "doc_id"], 2).collect()) == [1, 2, 3]


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.createDataFrame([(k, None if k == 5 else f"text {k}" * (k % 7)) for k in range(200)], "doc_id bigint, text string")
    shards.write_shards(docs, str(tmp_path / "out"), 3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {r["shard"] for r in back.select("shard").distinct().collect()} == {0, 1, 2}
    assert sorted(map(repr, back.select("doc_id", "text").collect())) == sorted(map(repr, docs.collect()))
