"""Nearest neighbours by cosine with cross-polytope hashing.

Each table turns the vectors by a pseudo-rotation of its own, three rounds of
random signs and a fast Hadamard transform, and files a vector under the signed
axis that it is nearest to.  A query looks under its nearest axes in every
table, and the vectors found there are ranked by their exact cosine.  Vectors
that are equal in every component are filed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmora.llm.storage import stored

#: Vectors under one axis that are compared in one task, about.
SHARE = 200_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation of each row, padded with zeros to a power of two."""
    n, size = vectors.shape
    width = 1 << max(0, size - 1).bit_length()
    turned = np.zeros((n, width))
    turned[:, :size] = vectors
    random = np.random.default_rng(table)
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = turned.reshape(n, -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            step *= 2
        turned /= np.sqrt(width)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, n: int) -> np.ndarray:
    """The n signed axes nearest to each row, nearest first; axis i has the number i, its opposite i + width."""
    turned = rotate(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :n]


def _usable(vector: Column) -> Column:
    """Has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    values = batch.column(column)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def best(scores: np.ndarray, found: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``found`` largest scores of each row; of equal ones, those with the smaller column."""
    found = min(found, scores.shape[1])
    least = np.partition(scores, -found, axis=1)[:, -found]
    row, column = np.nonzero(scores >= least[:, None])
    # Only ties at the limit leave a row with more.
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < found], column[place < found]


def _filed(rows: DataFrame, tables: int, probes: int, shares: int, copy: bool) -> DataFrame:
    """Rows (id, size, vector) under their nearest axes in each table; queries are copied to every share of an axis."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in set(batch.column("size").to_pylist()):
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                vectors, ids = _matrix(part, "vector"), part.column("id").to_numpy()
                for table in range(tables):
                    axes = nearest_axes(vectors, table, probes)
                    row = np.repeat(np.arange(len(part)), axes.shape[1])
                    for share in range(shares) if copy else [None]:
                        filed = part.take(pa.array(row))
                        number = ids[row].astype(np.int64) % shares if share is None else np.full(len(row), share)
                        yield pa.RecordBatch.from_arrays(
                            [*filed.columns, pa.array(np.full(len(row), table)), pa.array(axes.ravel()), pa.array(number)],
                            [*filed.schema.names, "table", "axis", "share"],
                        )

    return rows.mapInArrow(run, "id long, size int, vector array<double>, table long, axis long, share long")


def _search(queries: DataFrame, vectors: DataFrame, found: int, tables: int, probes: int, shares: int) -> DataFrame:
    """query_id, id and score of the ``found`` nearest distinct vectors under each axis that a query looks at."""

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = ["query_id", "id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], schema)
        a, b = _matrix(left, "vector"), _matrix(right, "vector")
        b = b / np.linalg.norm(b, axis=1, keepdims=True)
        ids, other = left.column("id").to_numpy(), right.column("id").to_numpy()
        order = np.argsort(other)
        b, other = b[order], other[order]
        out = []
        for start in range(0, len(a), 256):
            part = a[start : start + 256]
            scores = (part / np.linalg.norm(part, axis=1, keepdims=True)) @ b.T
            row, column = best(scores, found)
            out.append((ids[start : start + 256][row], other[column], scores[row, column]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], schema)

    key = ["size", "table", "axis", "share"]
    points = _filed(vectors.select("id", "size", "vector"), tables, 1, shares, copy=False)
    asked = _filed(queries, tables, probes, shares, copy=True)
    pairs = asked.groupBy(*key).cogroup(points.groupBy(*key)).applyInArrow(rank, "query_id long, id long, score double")
    return pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 16, probes: int = 12
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` nearest rows found for each query, its own left out.

    ``vectors`` has vec_id and embedding.  Scores are cosines in double
    precision; equal ones go to the smaller vec_id first.  A query that finds
    fewer than ``k`` rows looks under every axis, so it misses none.  Vectors
    that are null or zero, or hold a null or non-finite component, neither ask
    nor answer, and vectors of different lengths are not compared.  Rows that
    repeat a vec_id count once.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", is_query.alias("asks"), F.col("embedding").cast("array<double>").alias("vector")
    )
    rows = stored(rows.dropDuplicates(["vec_id"]), "vectors")
    # Of equal vectors only the smallest ids can be among the nearest; each share of them is cut before they meet.
    few = F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1000))
    distinct = (
        rows.groupBy("vector", share.alias("share")).agg(few.alias("ids"))
        .groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
        .select(F.col("ids")[0].alias("id"), F.size("vector").alias("size"), "vector", "ids")
    )
    distinct = stored(distinct, "distinct-vectors")
    queries = rows.where("asks").select(F.col("vec_id").alias("id"), F.size("vector").alias("size"), "vector")
    shares = distinct.count() // SHARE + 1

    def top(asked: DataFrame, tables: int, probes: int) -> DataFrame:
        near = _search(asked, distinct, k + 1, tables, probes, shares).join(distinct.select("id", "ids"), "id")
        near = near.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    first = stored(top(queries, tables, probes), "neighbours")
    full = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"), "short-queries")
    return first.join(full.toDF("query_id"), "query_id", "left_semi").union(top(short, 1, 2**31 - 1))
