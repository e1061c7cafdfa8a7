"""Removal of passages that an earlier document already holds.

A passage is any run of `window` words.  Sending every window of the corpus
through a shuffle would cost many times the corpus itself, so documents are cut
into segments around anchors: the smallest hash among the short n-grams of a
window.  Equal windows have equal anchors, wherever they stand, so

1. anchors found in one text only, however often it was copied, are dropped, with
   most of the text;
2. the segments around the other anchors are dealt to shards by anchor;
3. each shard confirms which windows recur, compiles an Aho-Corasick automaton
   of them and streams its segments through it to locate every occurrence;
4. the located word ranges go back to their documents.

An anchor shared by very many documents is not sent to one shard.  Its recurring
windows are confirmed by aggregation, compiled into automata of bounded size and
sent to the documents instead.  A copy of a whole text is known by its digest and
needs no search.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.llm.decontaminate import merge_spans
from clubspark.llm.storage import stored
from clubspark.llm.text import add_column, byte_texts, free_name, placed_word_hashes, window_hashes, word_hashes, word_places
from clubspark.session import python_workers_can_import

WINDOW = 13
#: Words of an anchor n-gram, fewer than a window has.  Longer ones recur less by chance, shorter ones give longer runs.
ANCHOR_WORDS = 6
#: The windows of anchors in more documents than this are sent to the documents, and so few are that frequent:
#: in a large corpus the limit is one document in `HOT_SHARE`, so that what is sent does not grow with the corpus.
HOT_DOCUMENTS = 300
HOT_SHARE = 2000
#: Bytes of text whose words are hashed at once.
JOINED_BYTES = 256_000
#: Different segments that a task holds before it sends them on.
MERGED_SEGMENTS = 200_000
#: Windows in one automaton that is sent; the documents are streamed once for each.
SENT_PHRASES = 100_000
#: Segments that one automaton is compiled for, at least; a shard uses one automaton after another.
AUTOMATON_SEGMENTS = 20_000
#: Size (a power of two) of the bit filter that spares most anchors of one document a second shuffle.
FILTER_BITS = 28
#: Size of the filter for frequent anchors, of which there are far fewer.
FREQUENT_BITS = 24
#: End of a range that reaches to the end of the text.
WHOLE = 2**31 - 1
#: Segments in one Arrow batch, about.
SEGMENT_ROWS = 20_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MARK = b"\0\0"
_SEGMENT = "anchor bigint, doc_id bigint, start int, words binary"


def window_anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window: the smallest hash of its n-grams."""
    reach, low = window - ANCHOR_WORDS + 1, grams
    if len(grams) < reach:
        return np.empty(0, np.int64)
    done = 1
    while done < reach:
        step = min(done, reach - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


class Passages:
    """The words of some texts, and their windows in runs that share an anchor.

    `row` has the text of each word, `anchors` the anchor of each window; a run
    is a range of windows from `begins` up to `ends`, all within one text.
    """

    def __init__(self, texts: list[bytes], window: int):
        self.window, self.text = window, b"\n".join(texts)
        self.word_starts, self.word_ends = word_places(self.text)
        self.row = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.word_starts, side="right")
        self.grams = window_hashes(placed_word_hashes(self.text, self.word_starts, self.word_ends), ANCHOR_WORDS).view(np.int64)
        self.anchors = window_anchors(self.grams, window)
        whole = self.row[:len(self.anchors)] == self.row[window - 1:]
        changes = np.flatnonzero((self.anchors[1:] != self.anchors[:-1]) | (whole[1:] != whole[:-1])) + 1
        edges = np.concatenate([[0], changes, [len(whole)]]) if len(whole) else np.zeros(1, np.int64)
        kept = whole[edges[:-1]]
        self.begins, self.ends = edges[:-1][kept], edges[1:][kept]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's different anchors: the text's row and the anchor."""
        rows, anchors = self.row[self.begins], self.anchors[self.begins]
        order = np.lexsort((anchors, rows))
        rows, anchors = rows[order], anchors[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
        return rows[new], anchors[new]

    def segments(self, chosen: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """The segments around the anchors that `chosen` marks: anchor, row, start and words.

        The hash stands for the anchor's own words; a mark takes their place.
        """
        text, starts, ends = self.text, np.append(self.word_starts, len(self.text)), self.word_ends
        own = chosen(self.anchors[self.begins])
        begin, end = self.begins[own], self.ends[own]
        near = np.arange(self.window - ANCHOR_WORDS + 1)
        while len(begin):
            anchor, row = self.anchors[begin], self.row[begin]
            place = begin + (self.grams[begin[:, None] + near] == anchor[:, None]).argmax(axis=1)
            last = np.minimum(end, place + 1)
            cuts = (starts[begin], starts[place], starts[place + ANCHOR_WORDS], ends[last + self.window - 2])
            words = [b" ".join((text[a:b] + _MARK + b" " + text[c:d]).split()) for a, b, c, d in zip(*(x.tolist() for x in cuts))]
            yield anchor, row, begin - np.searchsorted(self.row, row), words
            begin, end = last[last < end], end[last < end]


def _passages(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, list[bytes], Passages]]:
    """The documents of a batch, some at a time: their ids, texts and passages."""
    ids, texts, size = [], [], 0
    for doc, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text"))):
        ids.append(doc)
        texts.append(text or b"")
        size += len(texts[-1])
        if size >= JOINED_BYTES:
            yield np.array(ids, np.int64), texts, Passages(texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts, Passages(texts, window)


def _anchors(window: int):
    """The distinct anchors of each document, with a hash of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for _, texts, passages in _passages(batch, window):
                rows, anchors = passages.distinct()
                found.append(anchors)
                owners.append(word_hashes(texts).view(np.int64)[rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))], names=["anchor", "content"]
            )

    return run


def _slots(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The low bits; an anchor is the least of several hashes, so its high bits are uneven."""
    return anchors & ((1 << bits) - 1)


def anchor_filter(shared: DataFrame, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each slot that holds one of the anchors.

    Its size is fixed: with many more anchors than bits it lets everything pass,
    which costs a larger shuffle but loses nothing.  Each task makes one part.
    """
    part_bits = filter_bits - 6

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = _slots(batch.column("anchor").to_numpy(), filter_bits)
            for part in np.unique(slots >> part_bits).tolist():
                own = slots[slots >> part_bits == part] & ((1 << part_bits) - 1)
                parts.setdefault(part, np.zeros(1 << part_bits, bool))[own] = True
        bits = [np.packbits(p, bitorder="little").tobytes() for p in parts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(bits, pa.binary())], names=["part", "bits"])

    dealt = shared.select("anchor").repartition(F.shiftright("anchor", part_bits).bitwiseAND(63))
    whole = np.zeros(1 << (filter_bits - 3), np.uint8)
    for part, bits in dealt.mapInArrow(build, "part int, bits binary").collect():
        size = len(bits)
        whole[part * size:(part + 1) * size] = np.frombuffer(bits, np.uint8)
    return whole


def _segments(window: int, wanted: Broadcast, left_out: Broadcast | None = None):
    """The segments around the anchors that pass the first filter and not the second."""

    def chosen(anchors: np.ndarray) -> np.ndarray:
        own = _passing(wanted)(anchors)
        return own if left_out is None else own & ~_passing(left_out)(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for ids, _, passages in _passages(batch, window):
                for anchor, row, start, words in passages.segments(chosen):
                    parts.append((anchor, ids[row], start, words))
                    size += len(words)
                if size >= SEGMENT_ROWS:
                    yield _segment_batch(parts)
                    parts, size = [], 0
            if parts:
                yield _segment_batch(parts)

    return run


def _passing(sent: Broadcast) -> Callable[[np.ndarray], np.ndarray]:
    """Marks the anchors that pass a broadcast bit filter."""

    def chosen(anchors: np.ndarray) -> np.ndarray:
        slots = _slots(anchors, (8 * len(sent.value)).bit_length() - 1)
        return sent.value[slots >> 3] >> (slots & 7) & 1 == 1

    return chosen


def _segment_batch(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]) -> pa.RecordBatch:
    anchors, ids, starts, words = zip(*parts)
    columns = [
        pa.array(np.concatenate(anchors)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(starts), pa.int32()),
        pa.array(chain.from_iterable(words), pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "start", "words"])


def tokens(anchor: int, words: bytes) -> list[bytes | int]:
    """The words of a segment with the anchor in place of the mark, which stands for other words elsewhere."""
    return [anchor if w == _MARK else w for w in words.split(b" ")]


def locate_repeats(segments: list[tuple[int, int, int, bytes]], window: int) -> list[tuple[int, int, int]]:
    """Word ranges (doc_id, start, end) of the windows that also start in a document with a smaller id.

    Segments are (anchor, doc_id, start, words).  Of equal segments, all but those
    of the first document repeat it whole.  Windows found in several different
    segments are confirmed as phrases, compiled into an automaton over word numbers
    and located in the segments' first documents.  A mark stands for the anchor's
    words, so a window is that much shorter here.
    """
    hidden = ANCHOR_WORDS - 1
    size = window - hidden
    first: dict[tuple[int, bytes], int] = {}
    for anchor, doc, _, words in segments:
        key = (anchor, words)
        if doc < first.get(key, doc + 1):
            first[key] = doc
    variants = Counter(anchor for anchor, _ in first)
    numbers: dict[bytes | int, int] = {}
    coded = {
        (anchor, words): tuple(numbers.setdefault(w, len(numbers)) for w in tokens(anchor, words))
        for anchor, words in first if variants[anchor] > 1
    }
    owners: dict[tuple[int, ...], int] = {}
    phrases: set[tuple[int, ...]] = set()
    for key, words in coded.items():
        doc = first[key]
        for at in range(len(words) - size + 1):
            phrase = words[at:at + size]
            owner = owners.setdefault(phrase, doc)
            if owner != doc:
                phrases.add(phrase)
                owners[phrase] = min(owner, doc)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases:
        automaton.add_word(phrase, owners[phrase])
    if phrases:
        automaton.make_automaton()
    spans = []
    for anchor, doc, start, words in segments:
        key = (anchor, words)
        if doc != first[key]:
            spans.append((doc, start, start + words.count(b" ") + 1 + hidden))
        elif phrases and key in coded:
            ends = [start + last + 1 + hidden for last, owner in automaton.iter(coded[key]) if owner < doc]
            spans += [(doc, a, b) for a, b in merge_spans([(end - window, end) for end in ends])]
    return spans


def _shards(window: int, enough: int = AUTOMATON_SEGMENTS):
    """Streams a shard sorted by anchor; the segments of one anchor stay together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            held += rows
            if len(held) >= enough:
                cut = next((k for k in range(len(held) - 1, 0, -1) if held[k - 1][0] != held[k][0]), 0)
                if cut:
                    yield _span_batch(locate_repeats(held[:cut], window))
                    held = held[cut:]
        yield _span_batch(locate_repeats(held, window))

    return run


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*spans) if spans else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "start", "end"]
    )


def whole_copies(texts: DataFrame) -> DataFrame:
    """doc_id of the documents whose whole text also stands in one with a smaller id."""
    digests = stored(texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    is_copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    return digests.join(firsts, "digest", "left").groupBy("doc_id").agg(F.min(is_copy).alias("copy")).where("copy").select("doc_id")


class SentPhrases:
    """An automaton over the windows (anchor, phrase, owner) of frequent anchors."""

    def __init__(self, phrases: list[tuple[int, bytes, int]], window: int):
        self.window, self.numbers = window, {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for anchor, phrase, owner in phrases:
            self.automaton.add_word(tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in tokens(anchor, phrase)), owner)
        if phrases:
            self.automaton.make_automaton()

    def find(self, anchor: int, doc: int, start: int, words: bytes) -> list[tuple[int, int]]:
        """The ranges of a segment's windows that also start in an earlier document."""
        if anchor not in self.numbers:
            return []
        coded = tuple(self.numbers.get(w, 0) for w in tokens(anchor, words))
        ends = [start + last + ANCHOR_WORDS for last, owner in self.automaton.iter(coded) if owner < doc]
        return [(end - self.window, end) for end in ends]


#: The automaton that this Python worker used last, by the id of its block.
_SENT: dict[str, SentPhrases] = {}


def _located(sent: Broadcast, key: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _SENT:
            _SENT.clear()
            _SENT[key] = SentPhrases(sent.value, window)
        find = _SENT[key].find
        for batch in batches:
            ranges: dict[int, list[tuple[int, int]]] = {}
            for anchor, doc, start, words in zip(*(c.to_pylist() for c in batch.columns)):
                if own := find(anchor, doc, start, words):
                    ranges.setdefault(doc, []).extend(own)
            yield _span_batch([(doc, start, end) for doc, own in ranges.items() for start, end in merge_spans(own)])

    return run


def _frequent_repeats(texts: DataFrame, frequent: Broadcast, window: int) -> list[DataFrame]:
    """doc_id, start and end of the repeats around the anchors that pass a filter, which very many documents share.

    Each task merges the equal segments of its documents before they are shuffled, so a
    common passage sends one row from each.  The documents are not shuffled.
    """
    spark, size = texts.sparkSession, window - ANCHOR_WORDS + 1
    around = stored(texts.mapInArrow(_segments(window, frequent), _SEGMENT), "segments")
    words = F.split(F.col("words").cast("string"), " ")
    phrases = stored(
        around.mapInArrow(_merged_segments, "anchor bigint, words binary, first bigint, last bigint")
        .groupBy("anchor", "words").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("tokens", words)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("tokens") - size + 1)))
        .groupBy("anchor", F.array_join(F.slice("tokens", F.col("at"), size), " ").cast("binary").alias("phrase"))
        .agg(F.min("first").alias("owner"), F.max("last").alias("last"))
        .where("owner < last").select("anchor", "phrase", "owner"),
        "phrases",
    )
    blocks = -(-phrases.count() // SENT_PHRASES)
    found = []
    for block in range(blocks):
        rows = phrases.where(F.pmod(F.xxhash64("anchor", "phrase"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast(list(zip(*(c.to_pylist() for c in rows.columns))))
        found.append(around.mapInArrow(_located(sent, uuid4().hex, window), "doc_id bigint, start int, end int"))
    return found


def _merged_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different segments of a task's documents, with the first and the last document that has each."""
    held: dict[tuple[int, bytes], tuple[int, int]] = {}

    def merged() -> pa.RecordBatch:
        columns = zip(*((*key, *docs) for key, docs in held.items())) if held else ([],) * 4
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "words", "first", "last"])

    for batch in batches:
        for anchor, doc, _, words in zip(*(c.to_pylist() for c in batch.columns)):
            first, last = held.get(key := (anchor, words), (doc, doc))
            held[key] = min(first, doc), max(last, doc)
        if len(held) >= MERGED_SEGMENTS:
            yield merged()
            held.clear()
    yield merged()


def recurring_anchors(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """The anchors that different texts share, and whether so many documents do that their windows are sent to them."""
    limit = max(HOT_DOCUMENTS, texts.count() // HOT_SHARE)
    return (
        texts.mapInArrow(_anchors(window), "anchor bigint, content bigint").groupBy("anchor")
        .agg(F.count("*").alias("documents"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low < high").select("anchor", (F.col("documents") > limit).alias("is_hot"))
    )


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and `spans`, the word ranges to remove, for each document that has any.

    Each range is covered by windows that also start in a document with a smaller
    id.  A copy of a whole text has one range without a known end, `WHOLE`, even when
    the text is shorter than a window and so keeps its words.  Documents without an id are neither searched nor removed from; rows that
    share an id are one document to this rule, and none of them repeats another.
    (Their anchors count as recurring; the ids are compared when windows are located.)
    """
    python_workers_can_import(docs.sparkSession)
    send = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    copies = stored(whole_copies(texts), "copies")
    shared = stored(recurring_anchors(texts, window), "anchors")
    frequent = send(anchor_filter(shared.where("is_hot"), FREQUENT_BITS))
    recurring = send(anchor_filter(shared.where("NOT is_hot")))
    located = (
        texts.mapInArrow(_segments(window, recurring, frequent), _SEGMENT)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_shards(window), "doc_id bigint, start int, end int")
    )
    copied = copies.select("doc_id", F.lit(0).alias("start"), F.lit(WHOLE).alias("end"))
    return (
        reduce(DataFrame.union, [located, *_frequent_repeats(texts, frequent, window), copied]).groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _removed(count: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which of `count` words lie in a span; none in a text shorter than a window."""
    edges = np.zeros(count + 1, np.int64)
    if spans and count >= window:
        np.add.at(edges, [min(s["start"], count) for s in spans], 1)
        np.add.at(edges, [min(s["end"], count) for s in spans], -1)
    return np.cumsum(edges)[:count] > 0


def dedup_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those removed as repeats, and the SHA-256 of the kept words."""
    found = repeated_spans(docs, window)
    joined = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(found, "doc_id", "left")

    def digest(batch: pa.RecordBatch) -> list[dict]:
        out = []
        for text, spans in zip(byte_texts(batch.column("text")), batch.column("spans").to_pylist()):
            words = (text or b"").split()
            gone = _removed(len(words), spans, window)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if spans else words
            out.append({
                "n_words": len(words), "n_removed": len(words) - len(kept),
                "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest(),
            })
        return out

    kind = "struct<n_words:bigint,n_removed:bigint,kept_sha256:string>"
    return add_column(joined, "kept", kind, digest).select("doc_id", "kept.*")


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words, each with the white space after it."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept = [text[:starts[0]]]
    kept += [text[starts[k]:starts[k + 1]] for k in np.flatnonzero(~gone).tolist()]
    return b"".join(kept)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut out of `text`, and `n_chars` set to what is left.

    Documents that lose all their words are dropped; all other columns are kept.
    """
    found = repeated_spans(docs, window).withColumnRenamed("doc_id", "span_doc")
    spans, rest = free_name(docs, "spans"), free_name(docs, "rest")
    found = found.withColumnRenamed("spans", spans)
    joined = docs.join(found, docs["doc_id"] == found["span_doc"], "left").drop(found["span_doc"])

    def cut(batch: pa.RecordBatch) -> pa.Array:
        out = []
        for text, own in zip(byte_texts(batch.column("text")), batch.column(spans).to_pylist()):
            gone = _removed(len(text.split()), own, window) if own else np.zeros(0, bool)
            out.append(None if len(gone) and gone.all() else cut_words(text, gone) if own else text)
        return pa.array(out, pa.binary()).cast(pa.string())

    left = add_column(joined, rest, "string", cut).where(F.col(rest).isNotNull() | F.col(spans).isNull())
    changed = {"text": F.col(rest)} | ({"n_chars": F.length(rest).cast("bigint")} if "n_chars" in docs.columns else {})
    return left.select(*(changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns))


def substring_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, over the whole table."""
    return dedup_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
