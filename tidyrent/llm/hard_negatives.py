"""Mine hard negatives: vectors of other labels that score nearly as high
against an anchor as vectors of its own label.

Every vector is stored with summaries of its segments: their means and
deviations. A segment's part of an inner product is the product of both means,
give or take the product of both deviations, so a few numbers bound a score.
Segments are halved again and again where the bounds leave a pair in question,
and only pairs that stay in question are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.llm.tables import store
from tidyrent.session import ship_package

POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these hundredths of the positive's score.
LEAST, MOST = 50, 95
# A component x counts as the whole number floor(SCALE * x).
SCALE = 256
# Segments of a vector at each level of bounds.
LEVELS = (1, 4, 16)
# Bytes of anchors that the tasks hold at once; anchors and rows compared at once.
ANCHOR_BYTES, ANCHORS, ROWS = 32 << 20, 512, 4096


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with whole components, all of the length of the
    longest vector; rows without id, label or a finite vector are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    length = usable.agg(F.max(F.size(x))).first()[0] or 0
    padding = F.array_repeat(F.lit(0.0), F.lit(length) - F.size(x))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                         F.concat(whole, padding).alias("vector"))


def summarise(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Each row's segment means, then their deviations, both scaled so that
    their products add up to parts of an inner product."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack([*means, *[p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts]], axis=1) if parts else vectors


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of equal length as rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def with_summaries(scaled: DataFrame) -> DataFrame:
    """Add summaries, those of all levels one after another."""

    @F.arrow_udf("array<double>")
    def summaries(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors)
        found = np.hstack([summarise(rows, n) for n in LEVELS])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return scaled.withColumn("summaries", summaries(F.col("vector")))


class Best:
    """The best vectors met so far for each anchor and each range of scores.

    low, high: the ranges' bounds, a row for each anchor. Better is a higher
    score, and a smaller id among equal scores.
    """

    def __init__(self, anchors: pa.Table, low: np.ndarray, high: np.ndarray, size: int, same: bool):
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors, self.summaries = matrix(anchors.column("vector")), matrix(anchors.column("summaries"))
        self.low, self.high, self.size, self.same = low, high, size, same
        self.found = np.zeros((*low.shape, size), [("score", float), ("id", np.int64)])
        self.found["score"] = -np.inf

    def take(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: np.ndarray) -> None:
        """Compare a block of rows with all anchors."""
        for first in range(0, len(self.ids), ANCHORS):
            at = slice(first, first + ANCHORS)
            # An anchor's lowest score that still matters, and its highest.
            least = np.maximum(self.low[at], self.found["score"][at, :, -1]).min(axis=1)
            most = self.high[at].max(axis=1)
            open_ = (self.labels[at, None] == labels) == self.same
            open_ &= self.ids[at, None] != ids
            column = 0
            for segments in LEVELS:
                n = min(segments, vectors.shape[1])
                means, spreads = slice(column, column + n), slice(column + n, column + 2 * n)
                column += 2 * n
                a, r = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
                middle = self.summaries[at][a, means] @ summaries[r, means].T
                reach = self.summaries[at][a, spreads] @ summaries[r, spreads].T + 1e-3
                open_[np.ix_(a, r)] &= (middle + reach >= least[a, None]) & (middle - reach <= most[a, None])
            a, r = np.nonzero(open_)
            if len(a):
                self._keep(a + first, ids[r], self._scores(at, open_, a, r, vectors))

    def _scores(self, at: slice, open_: np.ndarray, a: np.ndarray, r: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        if len(a) * 20 > open_.size:
            return (self.vectors[at] @ vectors.T)[a, r]
        return np.einsum("ij,ij->i", self.vectors[at][a], vectors[r])

    def _keep(self, a: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for j in range(self.low.shape[1]):
            fits = (scores >= np.maximum(self.low[a, j], self.found["score"][a, j, -1])) & (scores <= self.high[a, j])
            changed = np.unique(a[fits])
            old = self.found[changed, j]
            owner = np.concatenate([np.repeat(changed, self.size), a[fits]])
            score = np.concatenate([old["score"].ravel(), scores[fits]])
            id_ = np.concatenate([old["id"].ravel(), ids[fits]])
            order = np.lexsort((id_, -score, owner))
            starts = np.searchsorted(owner[order], changed)
            best = order[starts[:, None] + np.arange(self.size)]
            self.found["score"][changed, j], self.found["id"][changed, j] = score[best], id_[best]

    def rows(self) -> pa.RecordBatch:
        a, j, k = np.nonzero(np.isfinite(self.found["score"]))
        return pa.record_batch({"anchor_id": self.ids[a], "range": j, "vec_id": self.found["id"][a, j, k],
                                "score": self.found["score"][a, j, k].astype(np.int64)})


def best_matches(index: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, size: int, same: bool) -> DataFrame:
    """(anchor_id, range, vec_id, score, rank): for each anchor and range, the
    `size` best vectors of the same or of other labels. Each task keeps the
    best of its rows, and these are ranked together."""
    shared = index.sparkSession.sparkContext.broadcast((anchors, low, high))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*shared.value, size, same)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                best.take(part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                          matrix(part.column("vector")), matrix(part.column("summaries")))
        yield best.rows()

    found = index.mapInArrow(scan, "anchor_id long, range long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    result = store(ranked, "best-matches")
    shared.unpersist()
    return result


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score
    nearly as high: (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).

    vectors: vec_id, label, embedding (an array of numbers) and any others.
    Positives are the POSITIVES best other vectors of the anchor's label, and
    negatives the NEGATIVES best of other labels with LEAST to MOST hundredths
    of the positive's score; fewer, if there are no more. Ties go to smaller
    ids. Rows without an id or a label, or with a missing or non-finite
    component, take no part. A shorter vector counts as padded with zeros.
    Repeated ids count as separate rows, but never against an anchor of that
    id; of repeated anchors the smallest row is used.

    The result is exact. Anchors are compared with all rows in sets of bounded
    size, so no task and not the driver holds more than ANCHOR_BYTES of them.
    """
    ship_package(vectors.sparkSession)
    index = store(with_summaries(scaled_vectors(vectors)), "vector-summaries")
    row = F.struct("label", "vector", "summaries")
    anchors = index.filter(is_anchor).groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")
    size = anchors.agg(F.sum(8 * (2 + F.size("vector") + F.size("summaries")))).first()[0] or 0
    sets = max(1, ceil(size / ANCHOR_BYTES))
    mined = []
    for i in range(sets):
        some = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == i).sort("vec_id").toArrow()
        mined.append(_mine_set(index, some))
    return reduce(DataFrame.unionByName, mined)


def _mine_set(index: DataFrame, anchors: pa.Table) -> DataFrame:
    n = len(anchors)
    positives = best_matches(index, anchors, np.full((n, 1), -np.inf), np.full((n, 1), np.inf), POSITIVES, True)
    found = positives.select("anchor_id", "rank", "score").toArrow()
    # No score fits the range of a positive that does not exist.
    low, high = np.full((n, POSITIVES), np.inf), np.full((n, POSITIVES), -np.inf)
    a = np.searchsorted(anchors.column("vec_id").to_numpy(), found.column("anchor_id").to_numpy())
    place, score = found.column("rank").to_numpy() - 1, found.column("score").to_numpy()
    low[a, place], high[a, place] = -(-LEAST * score // 100), MOST * score // 100
    negatives = best_matches(index, anchors, low, high, NEGATIVES, False).select(
        "anchor_id", (F.col("range") + 1).alias("place"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    own = positives.select("anchor_id", F.col("rank").cast("long").alias("place"),
                           F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return own.join(negatives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
