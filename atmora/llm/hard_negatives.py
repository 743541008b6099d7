"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Vectors are compared by exact integer inner products, in blocks of rows.  A
block keeps its vectors in buckets of similar length, longest first, with a
sorted list per coordinate.  To reach a given score with an anchor, a vector
must point close enough to it, and so each of its coordinates must lie in a
certain range.  The ranges of the anchor's largest coordinates are cut from the
sorted lists and intersected, and only what is left is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmora.llm.storage import stored

#: Vectors and anchors that meet in one task.
BLOCK_VECTORS, BLOCK_ANCHORS = 50_000, 5_000
#: The longest vectors of a block, scored first, so that a bound is known for the others.
FIRST = 256
#: Lengths in a bucket differ by this factor at most.
SPREAD = 1.1
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Slack of the angles, well above their rounding error.
SLACK = 1e-6


def products(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact whatever their size."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(vector).max(initial=0)) * len(vector)
    if largest < 2**53:
        return (vectors @ vector).astype(np.int64)
    return vectors.astype(np.int64).astype(object) @ vector.astype(np.int64).astype(object)


class Bucket:
    """Vectors of similar length, with their directions sorted by every coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.vectors = rows, vectors[rows]
        self.longest, self.shortest = lengths[rows].max(), lengths[rows].min()
        if self.shortest:
            self.directions = self.vectors / lengths[rows, None]
            self.order = np.argsort(self.directions, axis=0)
            self.sorted = np.take_along_axis(self.directions, self.order, 0)

    def reaching(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray:
        """Places in the bucket of all vectors whose score with the anchor may be ``least`` or more, and of few others."""
        if not self.shortest or not length or least == -np.inf:
            return np.arange(len(self.rows))
        cosine = least / length / (self.longest if least > 0 else self.shortest)
        if cosine > 1 + SLACK:
            return np.zeros(0, np.int64)
        angle = np.arccos(np.clip(cosine, -1, 1)) + SLACK
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - SLACK, np.cos(np.maximum(own - angle, 0)) + SLACK
        ranges = [
            (np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right"), f, a, b) for f, a, b in zip(focus, low, high)
        ]
        first, *others = sorted(ranges, key=lambda r: r[1] - r[0])
        found = self.order[first[0] : first[1], first[2]]
        for *_, f, a, b in others:
            value = self.directions[found, f]
            found = found[(value >= a) & (value <= b)]
        return found


def buckets(vectors: np.ndarray) -> Iterator[Bucket]:
    """All vectors by length, longest first; the first bucket is small."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    falling, start = -lengths[order], 0
    while start < len(order):
        stop = int(np.searchsorted(falling, falling[start] / SPREAD, "right"))
        stop = min(stop, FIRST) if start == 0 else stop
        yield Bucket(order[start:stop], vectors, lengths)
        start = stop


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, the smaller id first among equals."""
    if len(ids) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(vectors: DataFrame, anchors: DataFrame, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """anchor_id, slot, id, score and rank of the best rows for each anchor.

    These are the k best other rows of its label.  With ``percent`` they are the
    k best rows of other labels for each of its ``positives``, a list of scores,
    that have at least and at most so many percent of it; slot is the place in
    that list.
    """
    schema = "anchor_id long, slot int, id long, score long"

    def ranges(row: dict) -> list[tuple[float, float]]:
        if percent is None:
            return [(-np.inf, np.inf)]
        return [(-(-score * percent[0] // 100), score * percent[1] // 100) for score in row["positives"]]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            matrix, asked = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (left, right))
            ids, labels = left.column("id").to_numpy(), left.column("label").to_numpy()
            parts = list(buckets(matrix))
            for vector, row in zip(asked, right.drop(["vector"]).to_pylist()):
                length, within = float(np.sqrt(vector @ vector)), ranges(row)
                best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(within)
                for part in parts:
                    # A range needs more than its k-th row so far has, or its lower end.
                    least = min(max(low, scores[-1]) if len(scores) == k else low for (low, _), (_, scores) in zip(within, best))
                    near = part.reaching(vector, length, least)
                    other = part.rows[near]
                    wanted = (labels[other] == row["label"]) & (ids[other] != row["id"]) if percent is None else labels[other] != row["label"]
                    other, scores = ids[other[wanted]], products(part.vectors[near[wanted]], vector)
                    for i, (low, high) in enumerate(within):
                        inside = (scores >= low) & (scores <= high)
                        best[i] = _best(*(np.concatenate(pair) for pair in zip(best[i], (other[inside], scores[inside]))), k)
                found += [(row["id"], i, *pair) for i, pairs in enumerate(best) for pair in zip(*(x.tolist() for x in pairs))]
        types = [("anchor_id", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]
        return pa.table([pa.array(c, t) for c, (_, t) in zip(zip(*found) if found else [[]] * 4, types)], [n for n, _ in types])

    blocks, groups = vectors.count() // BLOCK_VECTORS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def placed(rows: DataFrame, own: str, own_count: int, copied: str, copies: int) -> DataFrame:
        """Rows in one of the parts of their own kind, copied to all of the other's."""
        part = F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")
        copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        # Fresh columns keep both sides apart, as anchors are vectors themselves.
        return rows.select(*(F.col(c).alias(c) for c in rows.columns), F.size("vector").alias("size"), part.alias(own), copy.alias(copied))

    keys = ["size", "block", "group"]
    left, right = placed(vectors, "block", blocks, "group", groups), placed(anchors, "group", groups, "block", blocks)
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label.  A component x counts as
    floor(scale * x), and a score is the inner product with the anchor.  An
    anchor's positives are its best ``positives`` rows of the same label, its
    own left out.  For each of them come the best ``negatives`` rows of other
    labels whose score is ``least_percent`` to ``most_percent`` of the
    positive's.  Equal scores go to the smaller vec_id first, and fewer rows
    come back where fewer exist; a positive without any gives no row.

    Rows without a vec_id or label, and those with a null vector, a null or a
    non-finite component take no part.  Of rows that share a vec_id the one
    with the least label and vector counts.  Vectors of different lengths are
    not compared.  Other columns are not read.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fine & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = usable.select(F.col("vec_id").alias("id"), is_anchor.alias("asks"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    rows = stored(rows, "whole-vectors")
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    near = stored(_search(rows, anchors, positives), "positives")
    found = F.array_sort(F.collect_list(F.struct("rank", "score")))["score"]
    asked = anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(found.alias("positives")), "id")
    far = _search(rows, asked, negatives, (least_percent, most_percent))
    far = far.select("anchor_id", (F.col("slot") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(far, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
