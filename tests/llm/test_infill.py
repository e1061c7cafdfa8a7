"""Fill-in-the-middle examples against a version that cuts plain strings, on rows made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from clubspark.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{'' if doc is None else doc}")
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text), text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), sha(out), sha(text), out


TEXTS = [
    None, "", " \n", "one", " lead and trail \t", "a<P", "<S", "has <M> inside", "split < S> mark",
    "naïve café x   漢字 🙂 end", "nul \x00 byte \x1c kept", "word " * 30_000, "x" * 70_000 + " tail  ",
]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [t for t in TEXTS for _ in range(12)]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, "no id at all", "clash"), (3, "same id", "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, frames string")


def test_report_equals_cutting_strings(docs):
    got = sorted((tuple(r) for r in infill.infill_report(docs).collect()), key=repr)
    want = sorted(((r.doc_id, *expected(r.doc_id, r.text)[:6]) for r in docs.collect()), key=repr)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("frame_bytes", [1, 7, 32_768])
def test_examples_do_not_depend_on_the_frames(docs, frame_bytes):
    short = docs.where("text IS NULL OR length(text) < 1000")
    framed = infill.frame_texts(short, "packed", frame_bytes)
    got = sorted(((r.doc_id, r.text) for r in infill.infill_texts(framed, "packed").collect()), key=repr)
    assert got == sorted(((r.doc_id, expected(r.doc_id, r.text)[6]) for r in short.collect()), key=repr)


def test_frames_hold_whole_units():
    text = (" ab\t\tcd é" * 900 + " \n").encode()
    frames = infill.compress_frames(text, 100)
    whole = infill.FramedText(frames)
    assert len(frames) > 50 and b"".join(map(whole.part, range(len(frames)))) == text
    assert whole.n_units == len(UNIT.findall(text.decode()))
    for units in (0, 1, 333, whole.n_units):
        cut = whole.cut(units)
        assert b"".join(whole.between(infill.Cut(0, 0, 0), cut)).decode() == "".join(UNIT.findall(text.decode())[:units])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert infill.infill_report(none).count() == 0
