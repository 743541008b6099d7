"""Packing documents into training sequences by length patterns.

Documents become pieces of at most one sequence's tokens.  Only the histogram
of piece lengths, which has one entry per possible length, reaches the driver.
There, patterns of a few lengths that fill a sequence are enumerated, a
non-negative least-squares fit says how often to repeat each, and what
rounding leaves over is packed best-fit, largest first.  The result is a plan
of rank intervals per length, and each piece finds its place in it by its rank
among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmora.llm.arrow_text import slices
from atmora.llm.storage import stored
from atmora.llm.word_bpe import ENCODED_BYTES

#: A length is ranked in shares of about a part in so many of all pieces, and of this many pieces at least.
RANK_SHARES, LEAST_SHARE = 500, 1000

Group = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, vocabulary: Broadcast, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, then ``end_id``, into pieces of ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit integers).  A null or empty
    text is one piece that holds only ``end_id``.  Other columns of ``docs`` are
    not read; a repeated row gives repeated pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, bounds = vocabulary.value.encode(batch.column("text").to_pylist())
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            counts = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(bounds)[row] - start)
            # Pieces follow each other in ``ids``, so their lengths place them.
            places = pa.py_buffer(4 * np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, places, pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def _patterns(counts: np.ndarray, most: int) -> list[tuple[int, ...]]:
    """Patterns of one to four lengths that occur and fill a sequence, at most ``most`` of them.

    Each length, the most frequent first, is completed by one length, or by a
    frequent length and the rest, halved where no piece has the rest's length.
    """
    capacity = len(counts) - 1
    there = np.flatnonzero(counts)
    frequent = there[np.argsort(-counts[there], kind="stable")]
    found = dict.fromkeys([(capacity,)] if counts[capacity] else [])
    for a in frequent.tolist():
        if a < capacity and counts[capacity - a]:
            found[tuple(sorted((a, capacity - a), reverse=True))] = None
    for rank in range(2 * len(frequent)):
        for i in range(max(0, rank - len(frequent) + 1), min(rank + 1, len(frequent))):
            if len(found) >= most:
                return list(found)
            a, b = int(frequent[i]), int(frequent[rank - i])
            rest = capacity - a - b
            if a < b or rest <= 0:
                continue
            if counts[rest]:
                found[tuple(sorted((a, b, rest), reverse=True))] = None
            elif rest > 1 and counts[rest // 2] and counts[rest - rest // 2]:
                found[tuple(sorted((a, b, rest // 2, rest - rest // 2), reverse=True))] = None
    return list(found)


def _fit(patterns: list[tuple[int, ...]], counts: np.ndarray, rounds: int) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram in least squares, by coordinate descent."""
    columns = [np.unique(p, return_counts=True) for p in patterns]
    norms = [float((times**2).sum()) for _, times in columns]
    repeats = np.zeros(len(patterns))
    left = counts.astype(float)
    for _ in range(rounds):
        for k, (lengths, times) in enumerate(columns):
            new = max(0.0, repeats[k] + float(left[lengths] @ times) / norms[k])
            left[lengths] -= (new - repeats[k]) * times
            repeats[k] = new
    return repeats


def _best_fit(counts: np.ndarray) -> list[Group]:
    """Pack a histogram largest length first, each into the fullest sequence with room; equal sequences move together."""
    capacity = len(counts) - 1
    open_groups: dict[int, list[Group]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        for room in range(length, capacity):
            while n and open_groups[room]:
                lengths, times = open_groups[room].pop()
                fit = room // length
                whole = min(times, n // fit)
                if whole:
                    open_groups[room - fit * length].append(((*lengths, *[length] * fit), whole))
                    n, times = n - whole * fit, times - whole
                if n and times:
                    open_groups[room - n * length].append(((*lengths, *[length] * n), 1))
                    n, times = 0, times - 1
                if times:
                    open_groups[room].append((lengths, times))
            if not n:
                break
        fit = capacity // length
        if n // fit:
            open_groups[capacity - fit * length].append(((length,) * fit, n // fit))
        if n % fit:
            open_groups[capacity - n % fit * length].append(((length,) * (n % fit), 1))
    return [g for groups in open_groups.values() for g in groups]


def plan(counts: np.ndarray, most_patterns: int = 4096, rounds: int = 30) -> list[Group]:
    """Groups (lengths in a sequence, number of such sequences) that hold each length as often as ``counts`` says.

    ``counts[n]`` is the number of pieces of n tokens; the last index is the
    capacity of a sequence.
    """
    left = counts.astype(np.int64).copy()
    patterns = _patterns(left, most_patterns)
    groups = []
    for pattern, repeats in zip(patterns, np.floor(_fit(patterns, left, rounds) + 1e-6).astype(np.int64)):
        lengths, times = np.unique(pattern, return_counts=True)
        if repeats := int(min(repeats, (left[lengths] // times).min())):
            left[lengths] -= repeats * times
            groups.append((pattern, repeats))
    return groups + _best_fit(left)


def _intervals(groups: list[Group]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The plan by piece: sorted first keys (length, rank) of intervals, the first sequence of each, and the offset there."""
    used: dict[int, int] = defaultdict(int)
    sequence, rows = 0, []
    for lengths, times in groups:
        offset = 0
        for length in lengths:
            rows.append((length << 40 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    keys, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return keys, sequences, offsets


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset: as few sequences of ``capacity`` tokens as the plan finds, gapless from 0.

    ``pieces`` has a column length from 1 to ``capacity``; ``keys`` are integer
    columns that identify a piece.  It is read more than once, so it should be
    a stored table.  Rows with equal keys are packed as pieces of their own, in
    the order of the other columns.  No rows give no rows.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    shares = int(counts.max() // max(LEAST_SHARE, counts.sum() // RANK_SHARES)) + 1
    table = spark.sparkContext.broadcast(_intervals(plan(counts)))

    # Ranks within a length: rows are dealt to shares, ranked there, and moved up by the earlier shares' rows.
    share = F.pmod(F.xxhash64(*keys), F.lit(shares)).cast("int")
    dealt = pieces.withColumn("_share", share)
    before = (
        dealt.groupBy("length", "_share")
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_share")) - F.col("_n"))
        .drop("_n")
    )
    order = [*keys, *(c for c in pieces.columns if c not in keys)]
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_share").orderBy(*order)) - 1)
        .join(before, ["length", "_share"])
        .withColumn("_key", F.shiftleft(F.col("length").cast("long"), 40) + F.col("_rank") + F.col("_before"))
        .select(*pieces.columns, "_key")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, sequences, offsets = table.value
        for batch in batches:
            key = batch.column("_key").to_numpy()
            at = np.searchsorted(firsts, key, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(sequences[at] + key - firsts[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: Broadcast, capacity: int = 2048) -> DataFrame:
    """Pack whole documents: doc_id, piece, start, length, ids, sequence_id and offset per piece.

    A sequence is the ids of its pieces (see ``token_pieces``), joined in the
    order of offset.  Places are found without the ids, which are then joined by
    a number that each stored piece has to itself.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = pack(pieces.select("doc_id", "piece", "length", "_row"), ["doc_id", "piece"], capacity)
    return pieces.join(placed.select("_row", "sequence_id", "offset"), "_row").drop("_row")
