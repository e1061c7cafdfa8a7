"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Each task indexes its vectors in multiway hyperplane trees.  A node deals its
vectors to the nearest of a few split points and stores, for each split point, the
range of its distances to every sibling subtree.  A search asks for a window of
scores, which is an annulus around the anchor; by the triangle inequality a
subtree is skipped when one of its ranges misses the annulus.  Leaves are
compared exactly, so results do not depend on the trees.

Scores are inner products of whole numbers.  One more coordinate gives all vectors
of a tree the same length, which makes the distance to an anchor fall as the score
rises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubspark.llm.storage import stored
from clubspark.session import python_workers_can_import

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Positives of an anchor, and negatives of each of these pairs.
POSITIVES = NEGATIVES = 5
#: A negative has at least this percentage of the positive's score, and no more than all of it.
LEAST_PERCENT = 80
SPLIT_POINTS, LEAF_ROWS, LEVELS = 16, 1000, 6
#: Components in one tree, in one broadcast block of anchors, and scores computed at once.
TREE_VALUES, BLOCK_VALUES, SCORES_AT_ONCE = 4_000_000, 2_000_000, 2_000_000
_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
#: Share of the distances by which rounding could move them.
_SLACK = 1e-6


@dataclass
class Vectors:
    """Rows whose vectors have equal lengths; the components are whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.matrix[rows])


def read_vectors(batch: pa.RecordBatch, scale: int) -> Iterator[Vectors]:
    """The rows (columns id, label, vector) with finite components only, one group for each length."""
    column = batch.column("vector")
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    starts = np.cumsum(sizes) - sizes
    ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows, None] + np.arange(size)]
        good = np.isfinite(matrix).all(axis=1)
        yield Vectors(ids[rows][good], labels[rows][good], matrix[good])


@dataclass
class Node:
    """Split points, their subtrees, and `low[i, j]` to `high[i, j]`: distances from point i to subtree j."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    subtrees: list[Node | np.ndarray]


class SplitTree:
    """The tree over some vectors; a leaf is an array of row numbers, longer than LEAF_ROWS if they are all alike."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        squares = (vectors.matrix**2).sum(axis=1)
        self.square = float(squares.max(initial=0))
        self.lifted = np.column_stack([vectors.matrix, np.sqrt(self.square - squares)])
        self.root = self._grow(np.arange(len(vectors.ids)), LEVELS)

    def _distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.square - self.lifted[rows] @ self.lifted[points].T), 0))

    def _choose(self, rows: np.ndarray) -> np.ndarray:
        """Split points far from each other, out of three times as many candidates."""
        candidates = np.random.default_rng(len(rows)).choice(rows, min(len(rows), 3 * SPLIT_POINTS), replace=False)
        between = self._distances(candidates, candidates)
        chosen, gap = [0], between[0]
        while len(chosen) < SPLIT_POINTS and gap.max() > _SLACK * self.square**0.5:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, between[chosen[-1]])
        return candidates[chosen]

    def _grow(self, rows: np.ndarray, levels: int) -> Node | np.ndarray:
        points = self._choose(rows) if levels and len(rows) > LEAF_ROWS else rows[:1]
        if len(points) < 2:
            return rows
        far = self._distances(rows, points)
        owner = far.argmin(axis=1)
        parts = [np.flatnonzero(owner == k) for k in range(len(points))]
        low = np.array([far[part].min(axis=0) for part in parts]).T
        high = np.array([far[part].max(axis=0) for part in parts]).T
        return Node(points, low, high, [self._grow(rows[part], levels - 1) for part in parts])


class Search:
    """The best rows of each query among all trees visited so far.

    Query k asks for the rows with the label of anchor `of[k]` (or with another label)
    whose score lies between `least[k]` and `most[k]`.  Higher scores come first, then
    smaller ids; an anchor's own id is left out.
    """

    def __init__(self, anchors: Vectors, of: np.ndarray, least: np.ndarray, most: np.ndarray, same_label: bool, count: int):
        self.anchors, self.of, self.most, self.same_label = anchors, of, most, same_label
        self.squares = (anchors.matrix**2).sum(axis=1)[of]
        self.scores = np.repeat(least[:, None].astype(float), count, axis=1)
        self.ids = np.full((len(of), count), np.iinfo(np.int64).max)
        self.compared = 0

    def visit(self, tree: SplitTree) -> None:
        self._enter(tree, tree.root, np.arange(len(self.of)))

    def _scores(self, queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Inner products, computed once for each anchor; where lengths differ, missing components count as 0."""
        width = min(matrix.shape[1], self.anchors.matrix.shape[1])
        own, place = np.unique(self.of[queries], return_inverse=True)
        return (self.anchors.matrix[own, :width] @ matrix[:, :width].T)[place]

    def _radius(self, tree: SplitTree, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[queries] + tree.square - 2 * scores, 0))

    def _reached(self, tree: SplitTree, node: Node, queries: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which subtrees (columns) can hold rows inside each query's annulus."""
        slack = _SLACK * (np.sqrt(self.squares[queries]) + tree.square**0.5)[:, None]
        inner = self._radius(tree, queries, self.most[queries])[:, None]
        outer = self._radius(tree, queries, self.scores[queries, -1])[:, None]
        low, high = np.maximum(far - outer, inner - far) - slack, far + outer + slack
        return np.stack(
            [((node.high[:, k] >= low) & (node.low[:, k] <= high)).all(axis=1) for k in range(len(node.subtrees))], axis=1
        )

    def _enter(self, tree: SplitTree, node: Node | np.ndarray, queries: np.ndarray) -> None:
        step = max(1, SCORES_AT_ONCE // (LEAF_ROWS if isinstance(node, np.ndarray) else SPLIT_POINTS**2))
        for at in range(0, len(queries), step):
            part = queries[at:at + step]
            if isinstance(node, np.ndarray):
                for first in range(0, len(node), LEAF_ROWS):
                    self._compare(tree.vectors.take(node[first:first + LEAF_ROWS]), part)
                continue
            far = self._radius(tree, part[:, None], self._scores(part, tree.vectors.matrix[node.points]))
            home = far.argmin(axis=1)
            # The nearest subtree first: what it holds narrows the annulus for the others.
            for at_home in (True, False):
                reached = self._reached(tree, node, part, far)
                for k, subtree in enumerate(node.subtrees):
                    wanted = part[reached[:, k] & ((home == k) == at_home)]
                    if len(wanted):
                        self._enter(tree, subtree, wanted)

    def _compare(self, rows: Vectors, queries: np.ndarray) -> None:
        self.compared += len(queries) * len(rows.ids)
        scores = self._scores(queries, rows.matrix)
        own = self.of[queries]
        last = self.scores[queries, -1][:, None]
        better = (scores >= last) & (scores <= self.most[queries][:, None])
        q, r = np.nonzero(better)
        keep = (self.anchors.labels[own[q]] == rows.labels[r]) == self.same_label
        keep &= self.anchors.ids[own[q]] != rows.ids[r]
        q, r = q[keep], r[keep]
        if len(q):
            self._add(queries[q], scores[q, r], rows.ids[r])

    def _add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        count = self.ids.shape[1]
        changed = np.unique(queries)
        queries = np.concatenate([queries, np.repeat(changed, count)])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        ids = np.concatenate([ids, self.ids[changed].ravel()])
        order = np.lexsort((ids, -scores, queries))
        firsts = np.searchsorted(queries[order], changed)
        best = order[firsts[:, None] + np.arange(count)]
        self.scores[changed], self.ids[changed] = scores[best], ids[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of every row found."""
        q, place = np.nonzero(self.ids < np.iinfo(np.int64).max)
        return q, self.ids[q, place], np.clip(self.scores[q, place], -2.0**62, 2.0**62).astype(np.int64)


def _best(vectors: DataFrame, sent: Broadcast, same_label: bool, count: int, scale: int) -> DataFrame:
    """query, id, score and rank of the first `count` rows of each query in the broadcast block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*sent.value, same_label, count)
        for batch in batches:
            for group in read_vectors(batch, scale) if batch.num_rows else ():
                step = max(1, TREE_VALUES // max(1, group.matrix.shape[1]))
                for at in range(0, len(group.ids), step):
                    search.visit(SplitTree(group.take(slice(at, at + step))))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in search.found()], names=["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = vectors.mapInArrow(run, "query bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _blocks(anchors: DataFrame, scale: int) -> Iterator[Vectors]:
    """The anchors in blocks of about BLOCK_VALUES components, one after another."""
    values = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    count = values // BLOCK_VALUES + 1
    dealt = stored(anchors.withColumn("block", F.floor(F.rand(0) * count)), "anchors")
    for block in range(count):
        for batch in dealt.where(F.col("block") == block).toArrow().combine_chunks().to_batches():
            yield from read_vectors(batch, scale)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: int = SCALE, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both frames have the columns id, label and vector.  The positives of an anchor are
    the first rows of its label, its negatives the first of other labels whose score
    lies between `least_percent` of the positive's and all of it; ties go to the smaller id.
    A pair without such rows is not returned, so a pair with a negative score has none.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part.  Rows that share an id are never each other's positives or negatives; a
    repeated row can fill several places.  Where vectors differ in length, missing
    components count as 0.  Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    python_workers_can_import(spark)
    vectors, anchors = (
        df.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector").dropna() for df in (vectors, anchors)
    )
    found = []
    for block in _blocks(anchors, scale):
        every = np.arange(len(block.ids))
        sent = spark.sparkContext.broadcast((block, every, np.full(len(every), -np.inf), np.full(len(every), np.inf)))
        positives = _best(vectors, sent, True, POSITIVES, scale).toArrow()
        of, ids, scores = (positives.column(c).to_numpy() for c in ("query", "id", "score"))
        least = np.array([-(-least_percent * s // 100) for s in scores.tolist()], float)
        sent = spark.sparkContext.broadcast((block, of, least, scores.astype(float)))
        # At most POSITIVES rows for each anchor of the block.
        pairs = spark.createDataFrame(pa.table({
            "query": np.arange(len(of)), "anchor_id": block.ids[of], "positive_id": ids, "positive_score": scores,
        }))
        found.append(_best(vectors, sent, False, NEGATIVES, scale).join(F.broadcast(pairs), "query"))
    if not found:
        return spark.createDataFrame([], _RESULT)
    return reduce(DataFrame.union, found).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
