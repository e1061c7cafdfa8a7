"""The text operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clubspark.llm import decontaminate, packing, quality_rules, similarity_join, substring_dedup
from clubspark.llm.text import placed_word_hashes, plain_words, window_hashes, word_hashes, word_places

DOCS = "doc_id bigint, text string, n_words string, overlap int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n: int, seed: int, vocabulary: int = 60) -> list[str]:
    """Random prose with passages that several texts share, and near copies."""
    rng = random.Random(seed)
    words = [f"wört{k}" if k % 9 == 0 else f"w{k}" for k in range(vocabulary)]
    passages = [[rng.choice(words) for _ in range(rng.randint(10, 40))] for _ in range(6)]
    texts: list[list[str]] = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.25:
            text = list(rng.choice(texts))
            for _ in range(rng.randint(0, 2)):
                if text:
                    text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = [rng.choice(words) for _ in range(rng.randint(1, 90))]
            if kind < 0.6:
                at = rng.randint(0, len(text))
                text[at:at] = rng.choice(passages)
        texts.append(text)
    return [rng.choice([" ", "\n", "\t "]).join(t) for t in texts]


def odd_rows(texts: list[str]) -> list[tuple]:
    """Adds null, empty and blank texts, one very long text, an exact copy and text in capitals."""
    extra = [None, "", " \n\t ", texts[0], texts[1].upper(), "again and " * 5000, "one"]
    return [(7 * k, t, "clash", 1) for k, t in enumerate([*texts, *extra])]


def by_id(df, *columns) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_window_hashes_depend_on_each_word():
    words = [b"a", b"b", b"c", b"d", b"e", b"f"] * 4
    for size in range(1, 14):
        hashes = window_hashes(word_hashes(words), size).tolist()
        runs = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
        assert len(hashes) == len(runs) and len(set(zip(hashes, runs))) == len(set(runs)) == len(set(hashes))


def contaminated(rows: list[tuple], items: list[tuple]) -> dict:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for doc, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for item, other in items:
            theirs = split(other)
            size = min(13, len(theirs))
            grams = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if theirs else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in grams:
                    hit |= set(range(k, k + size))
                    found |= {str(item)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_contamination(spark, monkeypatch, block_bytes):
    texts = made_up_texts(60, 1)
    rows = odd_rows(texts)
    items = [(k, texts[k][:150]) for k in range(0, 60, 7)] + [(900, "w1 w2"), (901, None), (902, ""), (None, texts[3]), (0, "w5, W6!")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr(decontaminate.find_overlaps, "__defaults__", (13, block_bytes))
    got = by_id(decontaminate.contamination_report(spark.createDataFrame(rows, DOCS), benchmark),
                "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    want = contaminated(rows, items)
    assert got == want
    kept = decontaminate.remove_contaminated(spark.createDataFrame(rows, DOCS), benchmark)
    assert kept.columns == ["doc_id", "text", "n_words", "overlap"]
    assert {r["doc_id"] for r in kept.collect()} == {k for k, v in want.items() if not v[4]}


def without_repeats(rows: list[tuple], size: int = 13) -> dict:
    split = {doc: SPACED.findall(text or "") for doc, text, *_ in rows}
    first: dict[tuple, int] = {}
    for doc in sorted(split):
        for k in range(len(split[doc]) - size + 1):
            first.setdefault(tuple(split[doc][k:k + size]), doc)
    out = {}
    for doc, words in split.items():
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < doc for j in range(size)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        out[doc] = (len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("hot,segments", [(300, 20_000), (3, 5)])
def test_substring_dedup(spark, monkeypatch, hot, segments):
    rows = odd_rows(made_up_texts(80, 2)) + [(5000, "again and " * 40, "clash", 1)]
    monkeypatch.setattr(substring_dedup, "HOT_DOCUMENTS", hot)
    monkeypatch.setattr(substring_dedup, "SENT_PHRASES", 10 * hot)
    monkeypatch.setattr(substring_dedup._shards, "__defaults__", (segments,))
    docs = spark.createDataFrame(rows, DOCS)
    got = by_id(substring_dedup.dedup_report(docs), "n_words", "n_removed", "kept_sha256")
    want = without_repeats(rows)
    assert got == want
    left = by_id(substring_dedup.remove_repeats(docs), "text", "n_words")
    for doc, text, *_ in rows:
        n_words, n_removed, digest = want[doc]
        assert (doc in left) == (not n_words or n_removed < n_words)
        if doc in left:
            assert hashlib.sha256(" ".join(SPACED.findall(left[doc][0] or "")).encode()).hexdigest() == digest
            assert left[doc] == (text, "clash") or n_removed


def test_whole_copies_make_no_anchor_recur(spark, monkeypatch):
    """Only passages that different texts share are searched for; how many documents make one frequent follows the corpus."""
    prose = [" ".join(f"{name}{k}" for k in range(40)) for name in "abc"]
    rows = [(k, prose[k % 2], "", 1) for k in range(20)]
    assert substring_dedup.recurring_anchors(spark.createDataFrame(rows, DOCS)).count() == 0
    monkeypatch.setattr(substring_dedup, "HOT_DOCUMENTS", 2)
    for share, is_hot in ((1000, True), (2, False)):
        monkeypatch.setattr(substring_dedup, "HOT_SHARE", share)
        mixed = spark.createDataFrame([*rows, *((20 + k, f"{prose[2]} {k}", "", 1) for k in range(5))], DOCS)
        found = substring_dedup.recurring_anchors(mixed).collect()
        assert found and {r["is_hot"] for r in found} == {is_hot}


def test_equal_words_around_different_anchors_are_no_repeat():
    around = b"a b c \0\0 d e f g"
    segments = [(anchor, doc, 0, words) for anchor in (5, 6) for doc, words in ((anchor, around), (anchor + 10, around + b" h"))]
    assert substring_dedup.locate_repeats(segments, 13) == [(15, 0, 13), (16, 0, 13)]


def test_placed_words_are_those_of_split():
    text = b" \t".join([b"a", b"a\0", b"a\0\0", b"\0", b"12345678", b"123456789", b"x" * 32, b"x" * 33, "wört".encode(), b"y" * 500]) * 2
    starts, ends = word_places(text)
    words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    assert words == text.split()
    assert len(set(zip(placed_word_hashes(text, starts, ends).tolist(), words))) == len(set(words)) == len(set(placed_word_hashes(text, starts, ends).tolist()))
    assert all(len(x) == 0 for x in word_places(b""))


def test_substring_dedup_without_rows(spark):
    assert substring_dedup.dedup_report(spark.createDataFrame([], DOCS)).count() == 0


def grams_of(text: str | None) -> frozenset:
    words = plain_words((text or "").encode())
    size = min(5, len(words))
    return frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1)) if words else frozenset()


def similar_groups(rows: list[tuple]) -> tuple[dict, dict]:
    """Class of each document, and links between different texts."""
    grams = {doc: grams_of(text) for doc, text, *_ in rows}
    parent = {doc: doc for doc in grams}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    texts: dict[frozenset, set] = {}
    for a in grams:
        for b in grams:
            if a < b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                texts.setdefault(grams[a], set()).add(grams[b])
                texts.setdefault(grams[b], set()).add(grams[a])
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {a: root(a) for a in grams}, {a: len(texts.get(grams[a], set()) - {grams[a]}) for a in grams}


def test_near_duplicates(spark):
    rows = odd_rows(made_up_texts(120, 3, 400))
    got = by_id(similarity_join.similar_documents(spark.createDataFrame(rows, DOCS)), "class_id", "n_links")
    classes, links = similar_groups(rows)
    assert got == {k: (classes[k], links[k]) for k in classes}
    kept = similarity_join.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"] for r in kept.collect()} == set(classes.values())


@pytest.mark.parametrize("block", [2000, 40])
def test_large_group_of_near_copies_is_one_class(spark, monkeypatch, block):
    """Copies with a few changed words each: many pairs are under the threshold, chains connect them."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for doc in range(150):
        text = list(base)
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((doc, " ".join(text), "clash", 1))
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    got = by_id(similarity_join.similar_documents(spark.createDataFrame(rows, DOCS)), "class_id", "n_links")
    classes, links = similar_groups(rows)
    assert got == {k: (classes[k], links[k]) for k in classes}
    assert max(links.values()) > 50


def test_near_duplicates_without_rows(spark):
    assert similarity_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_posterior_bound_keeps_similar_pairs():
    """Of pairs at the threshold, next to none fall under any of the bounds."""
    rng = np.random.default_rng(0)
    agree = rng.random((20_000, 96)) < 0.8
    lost = np.zeros(len(agree), bool)
    for n, least in similarity_join.least_matches().items():
        lost |= agree[:, :n].sum(axis=1) < least
    assert lost.mean() < 1e-3 and similarity_join.least_matches()[96] > 40


def test_quality_counts(spark):
    rows = odd_rows(made_up_texts(80, 4))
    rows += [(9000, "a b c\n\na b c\n x#$ | <y>\na b c", "clash", 1)]
    got = by_id(quality_rules.quality_report(spark.createDataFrame(rows, DOCS)),
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for doc, text, *_ in rows:
        text = text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = {w: windows.count(w) if len(words) < 1000 else 2 for w in set(windows)}
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert got[doc] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        )


def test_quality_verdicts_agree_with_labels(spark, sf001):
    """Labels are not used to fit the rules, so all of them are held out."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality_rules.quality_report(docs).where("NOT base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    good, bad = ([r["kept"] for r in found if r["quality"] == q] for q in (1, 0))
    assert len(good) > 100 and sum(good) >= 0.98 * len(good)
    assert not bad or sum(bad) <= 0.1 * len(bad)


def test_quality_without_rows(spark):
    assert quality_rules.quality_report(spark.createDataFrame([], DOCS)).count() == 0


def test_packing(spark):
    texts = made_up_texts(300, 6) + ["<|endoftext|> Ünïcode\u00a0space 12345 don't e\u0301", "long words here " * 9000]
    # Control tokens count only in lower case; in capitals they are plain text.
    texts += ["x<|ENDOFTEXT|> é <|endoftext|>", "<|StartOfText|>", "<|startoftext|>x"]
    rows = odd_rows(texts)
    file = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(file)
    placed = packing.pack_documents(spark.createDataFrame(rows, DOCS)).collect()
    spans: dict[int, list] = {}
    for r in placed:
        spans.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for own in spans.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= 4096 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in placed if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for at in range(0, len(ids), 4096)
        ]
    total = sum(r["length"] for r in placed)
    assert len(spans) <= -(-total // 4096) + 2


def test_packed_sequences_hold_the_tokens(spark):
    rows = odd_rows(made_up_texts(30, 7))
    docs = spark.createDataFrame(rows, DOCS)
    whole = packing.packed_sequences(docs, packing.tokenizer_path(), 256).collect()
    pieces = packing.token_pieces(docs, packing.tokenizer_path(), 256, with_ids=True).collect()
    assert sum(len(r["ids"]) for r in whole) == sum(4 * r["length"] for r in pieces)
    assert all(any(bytes(p["ids"]) in bytes(r["ids"]) for r in whole) for p in pieces)


def test_best_fit_fills_the_tightest_space_and_closes_the_fullest():
    fit = packing.BestFit(10, most_open=2)
    assert [fit.place(n) for n in (6, 7, 3, 4, 9)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]
    assert fit.place(8) == (3, 0)
    assert fit.place(5) == (4, 0)  # sequence 2 has 1 free token, 3 has 2: the fuller one is closed
    assert fit.place(1) == (3, 8)
