"""Hard negatives against a comparison of all rows, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from clubspark.llm import hard_negatives as mining

ROWS = "id bigint, label int, vector array<float>, rank string"


def expected(rows: list[tuple], is_anchor) -> list[tuple]:
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector, _ in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in (r for r in usable if is_anchor(r[0])):
        others = sorted((-score(vector, v), i, own == label) for i, own, v in usable if i != anchor)
        for positive, pid, _ in [o for o in others if o[2]][:5]:
            fits = [o for o in others if not o[2] and 80 * -positive <= 100 * -o[0] <= 100 * -positive]
            out += [(anchor, pid, rank, nid, -positive, -s) for rank, (s, nid, _) in enumerate(fits[:5], 1)]
    return sorted(out)


def clustered(n: int, size: int, seed: int) -> list[tuple]:
    """Vectors around a few centres with many ties, a frequent vector, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    rows = []
    for k in range(n):
        kind = rng.random()
        vector = [round(c + rng.gauss(0, 0.05), 1) for c in rng.choice(centres)] if kind > 0.3 else centres[0]
        rows.append((k - 30, rng.randrange(3), vector, "clash"))
    rows += [rows[5], rows[5], (None, 1, centres[1], "x"), (9001, None, centres[1], "x"), (9002, 1, None, "x")]
    rows += [(9010, 1, [None] * size, "x"), (9020, 1, [math.nan] * size, "x"), (9030, 1, [math.inf] * size, "x")]
    return rows + [(9040, 1, [], "x"), (9050, 2, centres[2][:1], "x"), (9060, 0, [50.0] * (size + 2), "x")]


@pytest.mark.parametrize("leaf, block", [(4, 60), (1000, 2_000_000)])
def test_equals_comparing_all_rows(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(mining, "LEAF_ROWS", leaf)
    monkeypatch.setattr(mining, "BLOCK_VALUES", block)
    rows = clustered(400, 5, leaf)
    df = spark.createDataFrame(rows, ROWS).repartition(3)
    got = mining.hard_negatives(df, df.where("id % 10 = 0"))
    want = expected(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_trees_skip_what_cannot_match():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    centres *= 5000 / np.linalg.norm(centres, axis=1, keepdims=True)
    matrix = np.floor(centres.repeat(100, axis=0) + rng.normal(size=(4000, 8)) * 20)
    vectors = mining.Vectors(np.arange(4000), np.arange(4000) % 2, matrix)
    anchors = vectors.take(slice(0, None, 400))
    n = len(anchors.ids)
    search = mining.Search(anchors, np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), True, 5)
    search.visit(mining.SplitTree(vectors))
    assert search.compared < n * 4000 / 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], ROWS)
    assert mining.hard_negatives(none, none).count() == 0
    one = spark.createDataFrame([(0, 1, [1.0], "x")], ROWS)
    assert mining.hard_negatives(one, one).count() == 0
