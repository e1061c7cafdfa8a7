"""Quality filter built from weak rules.

Every rule votes for or against a document or abstains.  The rules' accuracies
are estimated from their agreement over the whole corpus by expectation
maximisation, without labels; a document is kept when its posterior probability
of being good reaches one half.  Only the counts of vote patterns leave the
executors: there are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.llm.text import add_column, byte_texts, free_name, window_hashes, word_hashes
from clubspark.session import python_workers_can_import

SYMBOLS = b"#*$%&|<>"
#: Fewest words of a usable document, and the largest share of its words (percent) in repeated 3-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
_SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 3-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "words of two letters or more without a lower-case letter",
    "n_ends": "words that end a sentence",
    "n_marked": "words with a symbol, or an exclamation mark that follows another",
    "n_distinct": "different words",
}
_LOWER = bytes(range(97, 123))


def signals(text: bytes | None) -> dict[str, int]:
    """The counts that the rules read, over the whole text; null has no words."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = word_hashes(words)
    windows = window_hashes(hashes, 3)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for k in range(3):
            twice[found + k] = True
    joined = b"".join(words)
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    return {
        "n_words": len(words),
        "word_chars": len(joined.decode("utf-8", "replace")),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": int(twice.sum()),
        "n_lines": len(lines),
        "n_capitals": capitals,
        "n_ends": text.count(b". ") + text.count(b".\n") + text.endswith(b"."),
        "n_marked": text.count(b"!!") + sum(text.count(bytes([s, s])) for s in b"#*$%&") + text.count(b" | "),
        "n_distinct": len(set(hashes.tolist())),
    }


def with_signals(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with the struct column `name` of `signals`."""
    python_workers_can_import(docs.sparkSession)
    kind = f"struct<{','.join(f'{k}:bigint' for k in _SIGNALS)}>"
    return add_column(docs, name, kind, lambda batch: [signals(t) for t in byte_texts(batch.column("text"))])


def votes(s: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for a good document, -1 against, 0 to abstain."""

    def rule(value: Column, good: float, bad: float) -> Column:
        """Low values are good."""
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    words = F.greatest(s["n_words"], F.lit(1))
    length = s["word_chars"] / words
    return {
        "symbols": rule(s["n_symbols"] / words, 0.02, 0.2),
        "marks": rule(s["n_marked"] / words, 0.01, 0.15),
        "capitals": rule(s["n_capitals"] / words, 0.05, 0.3),
        "repeated_words": rule(s["n_repeat_words"] / words, 0.1, 0.35),
        "repeated_lines": rule(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)), 0.1, 0.3),
        "sentences": rule(words / F.greatest(s["n_ends"], F.lit(1)), 40, 150),
        "variety": rule(-(s["n_distinct"] / F.sqrt(words)), -4, -2),
        "word_length": F.when(length.between(2.5, 9), 1).when(~length.between(2, 14), -1).otherwise(0),
    }


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log prior odds and each rule's log odds for its votes -1, 0, 1, from the vote patterns' counts.

    Starts from the majority vote.  Smoothing by one vote each way keeps every
    estimate finite, so the order of the classes cannot flip on empty cells.
    """
    good = np.clip(0.5 + patterns.sum(axis=1) / (2 * patterns.shape[1]), 0.02, 0.98)
    for _ in range(rounds):
        weights = np.stack([counts * good, counts * (1 - good)])
        shares = np.stack([weights @ (patterns == v) + 1 for v in (-1, 0, 1)], axis=-1)
        shares /= shares.sum(axis=-1, keepdims=True)
        odds = np.log(shares[0]) - np.log(shares[1])
        prior = float(np.log(weights[0].sum() + 1) - np.log(weights[1].sum() + 1))
        total = prior + np.take_along_axis(odds[None], patterns[:, :, None] + 1, axis=2).sum(axis=(1, 2))
        good = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
    return prior, odds


def judge(docs: DataFrame, name: str, verdict: str) -> DataFrame:
    """`docs` with the signals in `name` and whether to keep the document in `verdict`.

    Documents that fail a base limit (too short, too repetitive) are never kept
    and do not take part in the estimates.
    """
    marked = with_signals(docs, name)
    rules = votes(F.col(name))
    failed = base_failed(F.col(name))
    found = marked.where(~failed).groupBy(*(v.alias(k) for k, v in rules.items())).count().collect()
    if not found:
        return marked.withColumn(verdict, F.lit(False))
    table = np.array([list(r) for r in found], np.int64)
    prior, odds = fit_rules(table[:, :-1], table[:, -1].astype(float))
    total = F.lit(prior)
    for vote, (against, none, favour) in zip(rules.values(), odds.tolist()):
        total += F.when(vote == 1, favour).when(vote == -1, against).otherwise(none)
    return marked.withColumn(verdict, ~failed & (total >= 0))


def base_failed(s: Column) -> Column:
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED * s["n_words"])


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the counts, whether a base limit fails, and whether to keep it."""
    judged = judge(docs.select("doc_id", "text"), "signals", "kept")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *(F.col(f"signals.{c}").alias(c) for c in counts), base_failed(F.col("signals")).alias("base_failed"), "kept"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, with all their columns."""
    name, verdict = free_name(docs, "signals"), free_name(docs, "kept")
    return judge(docs, name, verdict).where(F.col(verdict)).select(*(f"`{c}`" for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
