"""Scores documents by how well each word is predicted from the words on both sides.

The masked pseudo-likelihood of a document is the sum of log P(word | its
neighbours).  A word's probability is that of its frequency class, which a small
network predicts from the window around it, times its share of the class.  Word
counts cover the whole corpus; the network is trained by every task on all
positions of its documents, and the tasks' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.llm.text import byte_texts, plain_words, word_hashes
from clubspark.session import python_workers_can_import

#: Words are hashed to this many numbers; their counts are collected, so the number is fixed.
WORD_NUMBERS = 1 << 16
#: Inputs of the network: the most frequent numbers have their own, the others share the second half.
INPUTS = 4096
CLASSES, HIDDEN = 64, 16
OFFSETS = (-2, -1, 1, 2)
BATCH, RATE = 512, 0.05
_SLICES = 16

Network = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """For each word number its network input, its class and the log of its share of the class."""

    inputs: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray
    class_log: np.ndarray


def word_numbers(text: bytes | None) -> np.ndarray:
    return (word_hashes(plain_words(text or b"")) >> np.uint64(48)).astype(np.int64)


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Classes of about equal weight, in order of frequency; each number counts once more than it was seen."""
    counts = counts.astype(float) + 1
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int64)
    before = np.cumsum(counts[order]) - counts[order]
    classes[order] = np.minimum(CLASSES - 1, before * CLASSES / counts.sum()).astype(np.int64)
    weight = np.bincount(classes, counts, CLASSES)
    inputs = INPUTS // 2 + np.arange(len(counts)) % (INPUTS // 2)
    inputs[order[:INPUTS // 2 - 1]] = np.arange(1, INPUTS // 2)  # 0 stands for places outside the text
    return Vocabulary(inputs, classes, np.log(counts / weight[classes]), np.log((weight + 1) / (weight + 1).sum()))


def new_network(words: Vocabulary) -> Network:
    """Predicts the classes' frequencies until it is trained."""
    rng = np.random.default_rng(3)
    return {
        "sides": rng.normal(0, 0.1, (len(OFFSETS) * INPUTS, HIDDEN)).astype(np.float32),
        "out": np.zeros((HIDDEN, CLASSES), np.float32),
        "bias": words.class_log.astype(np.float32),
    }


def windows(numbers: np.ndarray, words: Vocabulary, at: np.ndarray) -> np.ndarray:
    """Rows of the `sides` table for the neighbours of each position."""
    reach = max(OFFSETS)
    around = np.pad(words.inputs[numbers], reach)
    return np.stack([around[at + reach + o] + k * INPUTS for k, o in enumerate(OFFSETS)], axis=1)


def predict(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values, and the log-probability of each class."""
    hidden = np.tanh(sum(net["sides"][rows[:, k]] for k in range(rows.shape[1])))
    odds = hidden @ net["out"] + net["bias"]
    odds -= odds.max(axis=1, keepdims=True)
    return hidden, odds - np.log(np.exp(odds).sum(axis=1, keepdims=True))


def learn(net: Network, squares: Network, rows: np.ndarray, classes: np.ndarray) -> None:
    """One step of adaptive gradient descent on a batch."""
    hidden, logs = predict(net, rows)
    error = np.exp(logs)
    error[np.arange(len(rows)), classes] -= 1
    back = (error @ net["out"].T) * (1 - hidden**2)
    order = np.argsort(rows.ravel(), kind="stable")
    touched, starts = np.unique(rows.ravel()[order], return_index=True)
    sides = np.add.reduceat(back[order // rows.shape[1]], starts, axis=0)
    for name, found, own in (("out", hidden.T @ error, ...), ("bias", error.sum(axis=0), ...), ("sides", sides, touched)):
        squares[name][own] += found**2
        net[name][own] -= RATE * found / np.sqrt(squares[name][own] + 1e-6)


def score(net: Network, words: Vocabulary, numbers: np.ndarray) -> float:
    """Summed log-probability of every word given its neighbours."""
    total = 0.0
    for at in range(0, len(numbers), 8192):
        here = np.arange(at, min(at + 8192, len(numbers)))
        _, logs = predict(net, windows(numbers, words, here))
        own = numbers[here]
        total += float((logs[np.arange(len(here)), words.classes[own]] + words.log_share[own]).sum())
    return total


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(WORD_NUMBERS, np.int64)
    for batch in batches:
        for text in byte_texts(batch.column("text")):
            np.add.at(counts, word_numbers(text), 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["word", "n"])


def fit(docs: DataFrame) -> tuple[Vocabulary, Network]:
    """Word statistics and network weights from all documents."""
    spark = docs.sparkSession
    python_workers_can_import(spark)
    texts = docs.select("text")
    counts = np.zeros(WORD_NUMBERS, np.int64)
    for word, n in texts.mapInArrow(_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    words = vocabulary(counts)
    start = new_network(words)
    sent = spark.sparkContext.broadcast((words, start))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start = sent.value
        net = {k: v.copy() for k, v in start.items()}
        squares = {k: np.full_like(v, 0.1) for k, v in net.items()}
        rows, classes, held, seen = [], [], 0, 0
        for batch in batches:
            for text in byte_texts(batch.column("text")):
                numbers = word_numbers(text)
                around = windows(numbers, words, np.arange(len(numbers)))
                for at in range(0, len(numbers), BATCH):
                    rows.append(around[at:at + BATCH])
                    classes.append(words.classes[numbers[at:at + BATCH]])
                    held += len(rows[-1])
                    if held >= BATCH:
                        learn(net, squares, np.concatenate(rows), np.concatenate(classes))
                        rows, classes, held, seen = [], [], 0, seen + held
        if held:
            learn(net, squares, np.concatenate(rows), np.concatenate(classes))
        flat = np.concatenate([net[k].ravel() for k in sorted(net)])
        parts = [p.astype(np.float16).tobytes() for p in np.array_split(flat, _SLICES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_SLICES), pa.int32()), pa.array([float(seen + held)] * _SLICES), pa.array(parts, pa.binary())],
            names=["slice", "weight", "part"],
        )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for number, weight, part in zip(*(c.to_pylist() for c in batch.columns)):
                own = sums.setdefault(number, [0.0, 0.0])
                own[0] += weight
                own[1] = own[1] + weight * np.frombuffer(part, np.float16).astype(np.float64)
        rows = [(k, w, (total / max(w, 1)).astype(np.float32).tobytes()) for k, (w, total) in sums.items()]
        if rows:
            kinds = (pa.int32(), pa.float64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["slice", "weight", "part"])

    schema = "slice int, weight double, part binary"
    found = texts.mapInArrow(train, schema).repartition("slice").mapInArrow(average, schema).orderBy("slice").collect()
    if not found or not found[0]["weight"]:
        return words, start
    flat, net = np.concatenate([np.frombuffer(r["part"], np.float32) for r in found]), {}
    for name in sorted(start):
        net[name], flat = flat[:start[name].size].reshape(start[name].shape), flat[start[name].size:]
    return words, net


def score_documents(docs: DataFrame, model: tuple[Vocabulary, Network]) -> DataFrame:
    """doc_id, n_words, log_likelihood and its mean over the words (null for a text without words)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, net = sent.value
        for batch in batches:
            numbers = [word_numbers(t) for t in byte_texts(batch.column("text"))]
            scores = [score(net, words, n) for n in numbers]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, numbers), pa.int64()), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "log_likelihood"],
            )

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, log_likelihood double"
    )
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model of the whole table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, fit(docs))
