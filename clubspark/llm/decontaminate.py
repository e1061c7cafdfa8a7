"""Removal of benchmark texts from training documents.

The n-grams of the benchmark items are broadcast as a hash set; every window of
every document is looked up in it, and each hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.llm.text import add_column, byte_texts, free_name, plain_words, window_hashes, word_hashes
from clubspark.session import python_workers_can_import

WINDOW = 13
#: Benchmark text broadcast at once; a larger benchmark is looked up block by block.
BLOCK_BYTES = 32_000_000
_OVERLAP = "struct<n_words:bigint,items:array<string>,spans:array<bigint>>"


class GramIndex:
    """Hash set of the items' windows, with the words behind each hash for verification."""

    FILTER_BITS = 22

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        self.grams: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
        sizes: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            words = plain_words(text)
            if not words:
                continue
            size = min(window, len(words))
            hashes = word_hashes(words)
            self.words.update(zip(words, hashes.tolist()))
            grams = window_hashes(hashes, size)
            sizes.setdefault(size, []).append(grams)
            for at, gram in enumerate(grams.tolist()):
                self.grams.setdefault(gram, {}).setdefault(tuple(words[at:at + size]), set()).add(item)
        self.filters = {}
        for size, grams in sizes.items():
            bits = np.zeros(1 << self.FILTER_BITS, bool)
            bits[self._slot(np.concatenate(grams))] = True
            self.filters[size] = bits

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - self.FILTER_BITS)).astype(np.int64)

    def find(self, words: list[bytes]) -> tuple[set[str | None], list[tuple[int, int]]]:
        """The items whose windows occur among the words, and the word ranges they occupy."""
        items: set[str | None] = set()
        spans: list[tuple[int, int]] = []
        known = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        for size, bits in self.filters.items():
            grams = window_hashes(known, size)
            for at in np.flatnonzero(bits[self._slot(grams)]).tolist():
                owners = self.grams.get(int(grams[at]), {}).get(tuple(words[at:at + size]))
                if owners:
                    items |= owners
                    spans.append((at, at + size))
        return items, spans


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as ordered ranges that neither touch nor overlap."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in lists of bounded size, read from Spark one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.where(F.col("text").isNotNull()).toLocalIterator():
        data = text.encode("utf-8", "surrogatepass")
        if block and size + len(data) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, data))
        size += len(data)
    yield block


#: The index that this Python worker used last, by the id of its block.
_INDEXES: dict[str, GramIndex] = {}


def _index_of(key: str, block: list[tuple[str | None, bytes]], window: int) -> GramIndex:
    if key not in _INDEXES:
        _INDEXES.clear()
        _INDEXES[key] = GramIndex(block, window)
    return _INDEXES[key]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """`docs` with a struct column `name`: n_words, items (ids as text, distinct) and spans.

    `spans` lists start, end, start, end, ... of the word ranges covered by
    benchmark windows.  An item shorter than the window is one window of its own
    length.  Null and empty texts have no words and no hits; items with a null id
    cover words but are not listed; items with the same id count once.
    """
    spark = docs.sparkSession
    python_workers_can_import(spark)
    for number, block in enumerate(_item_blocks(benchmark, block_bytes)):
        sent, key = spark.sparkContext.broadcast(block), uuid4().hex
        before = free_name(docs, f"{name}_before")
        if number:
            docs = docs.withColumnRenamed(name, before)

        def overlaps(batch: pa.RecordBatch, sent=sent, key=key, before=before, number=number) -> list[dict]:
            index = _index_of(key, sent.value, window)
            found = batch.column(before).to_pylist() if number else repeat(None)
            out = []
            for text, old in zip(byte_texts(batch.column("text")), found):
                words = plain_words(text or b"")
                items, spans = index.find(words)
                if old:
                    items |= set(old["items"])
                    spans += list(zip(old["spans"][::2], old["spans"][1::2]))
                out.append({
                    "n_words": len(words), "items": sorted(i for i in items if i is not None),
                    "spans": [edge for span in merge_spans(spans) for edge in span],
                })
            return out

        docs = add_column(docs, name, _OVERLAP, overlaps)
        if number:
            docs = docs.drop(before)
    return docs


def _words_hit(name: str) -> F.Column:
    """Total length of the spans: taking each edge minus the sum so far adds ends and subtracts starts."""
    return F.expr(f"aggregate(`{name}`.spans, 0L, (s, x) -> x - s)")


def is_contaminated(name: str, least_percent: int = 5) -> F.Column:
    """Whether benchmark windows cover at least `least_percent` of the document's words, and at least one."""
    hit = _words_hit(name)
    return (hit > 0) & (100 * hit >= least_percent * F.col(name)["n_words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found and the verdict."""
    found = find_overlaps(docs.select("doc_id", "text"), benchmark, "overlap")
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        _words_hit("overlap").alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        is_contaminated("overlap").alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that `is_contaminated` names; all columns are kept."""
    name = free_name(docs, "overlap")
    return find_overlaps(docs, benchmark, name).where(~is_contaminated(name)).select(*(f"`{c}`" for c in docs.columns))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats the benchmark, over the whole tables."""
    return contamination_report(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
