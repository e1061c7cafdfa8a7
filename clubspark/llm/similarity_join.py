"""Near-duplicate documents: pairs whose word n-gram sets have a Jaccard similarity of 0.8 or more.

Each document gets MinHash values.  Documents that agree on a whole band of them
become candidates; a candidate pair is compared value by value and dropped as
soon as the posterior probability that it reaches the threshold is negligible;
the rest are verified on the full n-gram sets.

A group of many similar documents would give a pair for every two of them.  So
each document is first compared with a few leaders of its bands.  Then only
documents that share a band but no component yet are compared, in blocks inside
the tasks, which return no more links than it takes to connect them.  Once the
classes are known, all texts of a class are compared in the same way to count
each one's links; the tasks return counts and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clubspark.llm.components import components
from clubspark.llm.storage import stored
from clubspark.llm.text import byte_texts, free_name, plain_words, window_hashes, word_hashes
from clubspark.session import python_workers_can_import

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 24 bands of 4 values: a pair at the threshold shares none with probability 3 in a million.
BANDS, BAND_VALUES = 24, 4
#: Values compared before each look at the posterior, and the probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: Documents of a band that all others are compared with first.
LEADERS = 4
#: Documents on each side of a block that is compared at once.
BLOCK = 2000
#: N-grams that are compared at once when links are counted.
COLUMNS = 2048

_SEEDS = np.random.default_rng(20).integers(0, 2**32, (2, BANDS * BAND_VALUES), dtype=np.uint64).astype(np.uint32)
_TIMES, _PLUS = (_SEEDS[0] | np.uint32(1))[:, None], _SEEDS[1][:, None]


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, a text without words none."""
    words = plain_words(text or b"")
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE_WORDS, len(words))))


def minhash(grams: np.ndarray) -> np.ndarray:
    """The smallest value of the n-grams under each hash function."""
    low = np.full(len(_TIMES), 2**32 - 1, np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)[None, :]
    for at in range(0, values.shape[1], 1024):
        mixed = values[:, at:at + 1024] * _TIMES
        mixed += _PLUS
        np.minimum(low, mixed.min(axis=1), out=low)
    return low


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, signatures, bands = [], [], []
        for text in byte_texts(batch.column("text")):
            grams = shingles(text)
            if not len(grams):
                digests.append(None), signatures.append(None), bands.append(None)
                continue
            values = minhash(grams)
            digests.append(xxh3_128_digest(grams.tobytes()))
            signatures.append(values.tobytes())
            mixed = window_hashes(values.astype(np.uint64), BAND_VALUES)[::BAND_VALUES]
            bands.append((mixed * np.uint64(2 * BANDS + 1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "digest", "signature", "bands"],
        )


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the matches a pair needs to stay a candidate.

    With a uniform prior on the similarity, the posterior probability of reaching
    the threshold after m matches in n values is that of at most m successes in
    n + 1 trials at the threshold.
    """
    needed = {}
    for n in range(STEP, BANDS * BAND_VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def _probable(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Places of the rows that stay candidates, with MinHash values compared a few at a time."""
    alive = np.arange(len(right))
    matches = np.zeros(len(right), np.int64)
    for n, least in _LEAST.items():
        own = left[:, n - STEP:n] if len(left) == 1 else left[alive, n - STEP:n]
        matches[alive] += (own == right[alive, n - STEP:n]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            alive = _probable(_values(batch.column("signature_a")), _values(batch.column("signature_b")))
            yield batch.select(["a", "b"]).take(pa.array(alive))


_LEAST = least_matches()


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [shingles(t).tobytes() for t in byte_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(grams, pa.binary())], names=["doc_id", "grams"])


def reaches(common: int | np.ndarray, total: int | np.ndarray) -> bool | np.ndarray:
    """Whether sets with `total` elements together, `common` of them in both, reach the threshold."""
    return common >= THRESHOLD * (total - common) - 1e-9


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("grams_a").to_pylist(), batch.column("grams_b").to_pylist()):
            both = np.frombuffer(a + b, np.uint64)
            keep.append(reaches(len(both) - len(np.unique(both)), len(both)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _attach(pairs: DataFrame, side: str, table: DataFrame, column: str) -> DataFrame:
    return pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)


def _grams_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The n-gram sets of the wanted documents.  Their ids are stored, so that Spark knows the size and sends few ids to the texts."""
    return texts.join(stored(wanted, "wanted"), "doc_id", "left_semi").mapInArrow(_grams, "doc_id bigint, grams binary")


def _verified(pairs: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the threshold."""
    both = _attach(_attach(pairs, "a", signatures, "signature"), "b", signatures, "signature")
    likely = both.mapInArrow(_likely, "a bigint, b bigint").checkpoint()
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    grams = _grams_of(texts, wanted)
    return _attach(_attach(likely, "a", grams, "grams"), "b", grams, "grams").mapInArrow(_similar, "a bigint, b bigint")


def similar_documents(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """doc_id, class_id and, if wanted, n_links for every document.

    Documents joined by a chain of links form a class, named by its smallest
    doc_id.  Documents with equal n-gram sets are one text: the smallest id stands
    for them, and n_links counts the different texts that its text is similar to.
    Texts without words are classes of their own.  Rows without an id are left
    out; rows that share an id share a class.
    """
    spark = docs.sparkSession
    python_workers_can_import(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    features = stored(
        texts.mapInArrow(_features, "doc_id bigint, digest binary, signature binary, bands array<bigint>"), "features"
    )
    firsts = features.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    named = features.select("doc_id", "digest").join(firsts, "digest", "left")

    unique = firsts.select(F.col("text_id").alias("doc_id")).distinct()
    rows = features.select("doc_id", "bands").join(unique, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(shared, "band"), "members")
    orders = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id"))["doc_id"] for k in range(LEADERS)]
    leaders = members.groupBy("band").agg(F.array_distinct(F.array(*orders)).alias("leaders"))

    signatures = features.select("doc_id", "signature").where("signature IS NOT NULL")
    tried = (
        members.join(leaders, "band").select("doc_id", F.explode("leaders").alias("leader")).where("doc_id <> leader")
        .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    )
    links = _verified(tried, signatures, texts).checkpoint()
    links = links.union(_settled(members.where("size > 2"), components(links), signatures, texts)).checkpoint()

    classes = components(links).select(F.col("node").alias("text_id"), "component")
    found = named.join(classes, "text_id", "left").withColumn("class_id", F.coalesce("component", "text_id", "doc_id"))
    if not count_links:
        return found.select("doc_id", "class_id")
    counts = _link_counts(classes.join(firsts, "text_id"), texts)
    return found.join(counts, "digest", "left").select(
        "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )


def _settled(members: DataFrame, placed: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a band but no component yet.

    In each band the largest component is the main one; the band's documents meet
    under its name, so those of many bands with one main component meet once.
    Only pairs with a document from outside the main component are compared.
    """
    own = members.join(placed, members["doc_id"] == placed["node"], "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    main = (
        own.groupBy("band", "component").agg(F.count("*").alias("size"))
        .groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    met = (
        own.join(main, "band").select("main", "doc_id", "component", (F.col("component") != F.col("main")).alias("outside"))
        .distinct().checkpoint()
    )
    blocks = met.groupBy("main").agg(
        F.ceil(F.count("*") / BLOCK).alias("all_blocks"), F.ceil(F.count_if("outside") / BLOCK).alias("outer_blocks")
    )
    placed = met.join(blocks, "main")
    place = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ("main", "outer", "inner", "doc_id", "component", "first")
    outer = placed.where("outside").withColumns({"outer": place("outer_blocks"), "first": F.lit(True)}).withColumn("inner", every("all_blocks"))
    inner = placed.withColumns({"inner": place("all_blocks"), "first": F.lit(False)}).withColumn("outer", every("outer_blocks"))
    grams = _grams_of(texts, met.select("doc_id").distinct()).join(signatures, "doc_id")
    rows = outer.select(*columns).union(inner.select(*columns)).join(grams, "doc_id")
    dealt = rows.repartition("main", "outer", "inner").sortWithinPartitions("main", "outer", "inner")
    return dealt.mapInArrow(_settle, "a bigint, b bigint")


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _blocks(batches, ("main", "outer", "inner")):
        yield _link_batch(connect(rows))


def _blocks(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[list[dict]]:
    """The rows of each key, from rows sorted by it; one block at a time is held."""
    held, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if key != (key := tuple(row[n] for n in names)) and held:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([min(x) for x in links], pa.int64()), pa.array([max(x) for x in links], pa.int64())], names=["a", "b"]
    )


def connect(rows: list[dict]) -> list[tuple[int, int]]:
    """Verified links that connect the components of similar documents, between `first` rows and the others."""
    outer, inner = ([r for r in rows if r["first"] == side] for side in (True, False))
    if not outer or not inner:
        return []
    values = np.stack([np.frombuffer(r["signature"], np.uint32) for r in inner])
    own = np.array([r["component"] for r in inner])
    component = {r["component"]: r["component"] for r in rows}
    links = []
    for row in outer:
        grams = np.frombuffer(row["grams"], np.uint64)
        mine = component[row["component"]]
        others = np.flatnonzero(own != mine)
        for k in others[_probable(np.frombuffer(row["signature"], np.uint32)[None, :], values[others])].tolist():
            if own[k] == mine:
                continue
            both = np.concatenate([grams, np.frombuffer(inner[k]["grams"], np.uint64)])
            if reaches(len(both) - len(np.unique(both)), len(both)):
                links.append((row["doc_id"], inner[k]["doc_id"]))
                joined = own[k]
                own[own == joined] = mine
                component.update((c, mine) for c, now in component.items() if now == joined)
    return links


def _link_counts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """digest and n_links of the texts in `members` (text_id, digest, component).

    A class is cut into blocks, and every two blocks (or one with itself) meet once.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (
        members.join(blocks, "component")
        .withColumns({"block": F.pmod(F.xxhash64("digest"), "blocks"), "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
        .select("text_id", "digest", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    wanted = stored(members.select(F.col("text_id").alias("doc_id")).distinct(), "wanted")
    # Rows that share an id can hold different texts, or one text twice.
    grams = (
        texts.join(wanted, "doc_id", "left_semi").mapInArrow(_named_grams, "text_id bigint, digest binary, grams binary")
        .dropDuplicates(["text_id", "digest"])
    )
    key = ("component", "low", "high")
    dealt = placed.join(grams, ["text_id", "digest"]).select(*key, "block", "digest", "grams").repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(_count, "digest binary, n_links bigint").groupBy("digest").agg(F.sum("n_links").alias("n_links"))


def _named_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _grams(batches):
        digests = [xxh3_128_digest(g) for g in batch.column("grams").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()), batch.column("grams")], names=["text_id", "digest", "grams"]
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _blocks(batches, ("component", "low", "high")):
        left = [r for r in rows if r["block"] == rows[0]["low"]]
        right = [r for r in rows if r["block"] == rows[0]["high"]]
        same = rows[0]["low"] == rows[0]["high"]
        own, others = similar_counts(*([np.frombuffer(r["grams"], np.uint64) for r in side] for side in (left, right)), same)
        found = [(left, own)] if same else [(left, own), (right, others)]
        for side, counts in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["digest"] for r in side], pa.binary()), pa.array(counts, pa.int64())], names=["digest", "n_links"]
            )


def similar_counts(left: list[np.ndarray], right: list[np.ndarray], same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each set, how many of the other side reach the threshold with it; with `same`, both sides are one list."""
    if not left or not right:
        return np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    if same:
        known, seen = np.unique(np.concatenate(left), return_counts=True)
        shared = known[seen > 1]
    else:
        shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = _places(left, shared), _places(right, shared)
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), COLUMNS):
        parts = []
        for side, (columns, rows) in zip((left, right), sides):
            own = slice(*np.searchsorted(columns, (at, at + COLUMNS)))
            parts.append(np.zeros((len(side), min(COLUMNS, len(shared) - at)), np.float32))
            parts[-1][rows[own], columns[own] - at] = 1
        common += parts[0] @ parts[1].T
    similar = reaches(common, np.add.outer([len(g) for g in left], [len(g) for g in right]))
    if same:
        np.fill_diagonal(similar, False)
    return similar.sum(axis=1), similar.sum(axis=0)


def _places(side: list[np.ndarray], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `shared` of the sets' elements, in order, and the sets that hold them."""
    grams, rows = np.concatenate(side), np.repeat(np.arange(len(side)), [len(g) for g in side])
    found = np.isin(grams, shared)
    columns, rows = np.searchsorted(shared, grams[found]), rows[found]
    order = np.argsort(columns, kind="stable")
    return columns[order], rows[order]


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those of a class that have not its smallest id; all columns are kept."""
    extra = free_name(docs, "copy_id")
    copies = similar_documents(docs, count_links=False).where("class_id <> doc_id").select(F.col("doc_id").alias(extra)).distinct()
    return docs.join(copies, docs["doc_id"] == copies[extra], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
