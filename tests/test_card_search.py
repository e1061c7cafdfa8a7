"""Cards found by part of their text, against comparing every pair; texts and payloads are made up for the test."""

from __future__ import annotations

import random

from clubspark.operators.card_search import first_containing


def test_first_containing(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("ab%_\\é") for _ in range(rng.randint(1, 6)))
    texts = [(k, f"CARD-{word()}-common part-{word()}") for k in range(60)] + [(60, None), (61, ""), (62, "ab")]
    whole = [t for _, t in texts if t]
    payloads = {"", "%", "CARD-", "card-", "common part", "ommon part-a", "no such text at all", "ab", "\\"}
    for _ in range(300):
        text = rng.choice(whole)
        start = rng.randrange(len(text))
        payloads |= {text[start:rng.randint(start, len(text))], text[:9] + rng.choice(whole)[5:16], text}
    # Every run of this payload is in some text, but no text holds all of them in this order.
    payloads.add("common part-common part")
    got = first_containing(
        spark.createDataFrame([(p,) for p in sorted(payloads)], "payload string"),
        spark.createDataFrame(texts, "card_id bigint, text string"),
    )
    want = {p: min(k for k, t in texts if t and p in t) for p in payloads if p and any(t and p in t for _, t in texts)}
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


def test_no_payloads_and_no_cards(spark):
    none = spark.createDataFrame([], "payload string")
    texts = spark.createDataFrame([(1, "x")], "card_id bigint, text string")
    assert first_containing(none, texts).count() == 0
    assert first_containing(spark.createDataFrame([("x",)], "payload string"), texts.limit(0)).count() == 0


def test_no_side_is_broadcast(spark):
    payloads = spark.createDataFrame([("common part-b",)], "payload string")
    texts = spark.createDataFrame([(k, f"common part-{c}") for k, c in enumerate("ab")], "card_id bigint, text string")
    found = first_containing(payloads, texts)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("common part-b", 1)]
