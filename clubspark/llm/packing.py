"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space best fit: a piece goes to the open sequence that it fills best.
Free space is the key of a bitset, so the best sequence is found with a few bit
operations; when too many sequences are open, the fullest is closed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clubspark.llm.storage import stored
from clubspark.llm.text import byte_texts
from clubspark.session import python_workers_can_import

CAPACITY = 4096
#: The id that ends every document.
END_ID = 1
#: Sequences kept open at once.
OPEN_SEQUENCES = 2048
#: Tokens that one packing task handles.  Each task leaves a few sequences that are not full.
TASK_TOKENS = 200_000_000
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 900_000
_END = END_ID.to_bytes(4, "little")
_LETTERS = bytes(range(97, 123))


class WordTokenizer:
    """Token ids as little-endian 32-bit numbers, encoding each different word once.

    Valid for tokenizers that ignore case, never join characters across white
    space, and never join a letter with a full stop or comma.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        lowered = text.lower()
        if any(c in lowered and lowered.count(c) != text.count(c) for c in self.controls):
            # Lower-casing would turn plain text into a control token.
            ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        words = lowered.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                new = set(words)
            ended = [w for w in new if len(w) > 1 and w[-1] in b".," and w[-2] in _LETTERS]
            new.difference_update(ended)
            new.update({w[:-1] for w in ended}.difference(self.known), {b".", b","}.difference(self.known))
            self._learn(list(new))
            self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: list[bytes]) -> None:
        """Encodes the words as one text; each token belongs to the word in which it starts."""
        texts = [w.decode("utf-8", "replace") for w in new]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        ends = np.cumsum([len(t) + 1 for t in texts])
        edges = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update((w, ids[a:b]) for w, a, b in zip(new, edges, edges[1:]))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 (and ids) of each document's pieces.

    A document is its token ids and END_ID; only one longer than `capacity` is
    cut.  Null texts count as empty.  `ids` holds little-endian 32-bit numbers.
    `tokenizer_file` must exist on every executor.
    """
    python_workers_can_import(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text"))):
                ids = encode(text or b"") + _END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


class BestFit:
    """Places lengths, one after another, into sequences of `capacity`."""

    def __init__(self, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, most_open
        self.spaces = 0  # bit s: a sequence with s free tokens is open
        self.open: dict[int, list[int]] = {}
        self.n_open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it of the next piece."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.made
            self.made += 1
        if space > length:
            self.open.setdefault(space - length, []).append(sequence)
            self.spaces |= 1 << (space - length)
            self.n_open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        own = self.open[space]
        sequence = own.pop()
        self.n_open -= 1
        if not own:
            self.spaces &= ~(1 << space)
        return sequence


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with sequence_id and offset: no sequence is longer than `capacity`, none has gaps.

    Reads `pieces` twice, so they should be stored.
    Pieces (columns doc_id, piece, length) are dealt to tasks and ordered by a hash
    of the document id, so a task that is run again places them as before.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(total / TASK_TOKENS))
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")) if tasks > 1 else pieces.coalesce(1)
    order = dealt.sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "length", "ids_crc32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, fit = TaskContext.get().partitionId() << 40, BestFit(capacity)
        for batch in batches:
            placed = [fit.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return order.mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """sequence_id, doc_ids and ids: the token ids of every packed sequence, ready for training."""
    placed = pack(stored(token_pieces(docs, tokenizer_file, capacity, with_ids=True), "pieces"), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.expr("aggregate(parts.ids, CAST('' AS BINARY), (a, b) -> concat(a, b))").alias("ids"),
    )


def tokenizer_path() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame) -> DataFrame:
    """The placement of every document's pieces, tokenised once."""
    return pack(stored(token_pieces(docs, tokenizer_path()), "pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
