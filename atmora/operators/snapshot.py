"""Which response counts: the latest one.

A place is often polled several times for the same run date and feed, and a
hot place is polled several times an hour.  Only the latest successful
response of each group counts, as if each poll overwrote the last.

The winner is found with ``max_by`` in a grouped aggregate, not with a window:
Spark folds each group on the map side before the shuffle, so a place that
owns a large share of all responses costs one partial row per map task instead
of one oversized window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.functions.stats import recency_key

DOCUMENT_KEYS = ("run_date", "feed", "city_name")
ROW_KEYS = ("run_date", "city_name")


def successful(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("status_code") == 200)


def latest_documents(fetches: DataFrame, keys: Sequence[str] = DOCUMENT_KEYS) -> DataFrame:
    """The latest status-200 response per group, with the group's response count.

    Latest means greatest ``fetched_at``, then greatest ``fetch_id``.  Failed
    responses never win, so a failed retry leaves the earlier success in place.
    Identical repeated rows count once.  Output: ``keys``, fetch_id,
    location_id, fetched_at, body, fetches.
    """
    keys = list(keys)
    ok = successful(fetches)
    winners = ok.groupBy(*keys).agg(
        F.max_by(
            F.struct("fetch_id", "location_id", "fetched_at", "body"),
            recency_key("fetched_at", "fetch_id"),
        ).alias("w")
    )
    counts = ok.groupBy(*keys).agg(F.count_distinct("fetch_id").alias("fetches"))
    values = [
        F.col(f"w.{c}").cast("timestamp_ntz").alias(c) if c == "fetched_at" else F.col(f"w.{c}").alias(c)
        for c in ("fetch_id", "location_id", "fetched_at", "body")
        if c not in keys
    ]
    return winners.join(counts, keys).select(*keys, *values, "fetches")


def latest_fetch_rows(rows: DataFrame, keys: Sequence[str] = ROW_KEYS) -> DataFrame:
    """Rows of the latest fetch per group, each (fetch, time) once.

    ``rows`` holds flattened forecasts, many rows per fetch.  The winning
    fetch id per group comes from a partially aggregated ``max_by``.  These ids,
    one per group, are broadcast, so that rows of superseded fetches are dropped
    where they are read.  Only the others are shuffled, by ``keys + time`` for the
    de-duplication, which is also the key of the feed join that follows.
    """
    keys = list(keys)
    winners = rows.groupBy(*keys).agg(
        F.max_by("fetch_id", recency_key("fetched_at", "fetch_id")).alias("fetch_id")
    )
    current = rows.join(F.broadcast(winners), [*keys, "fetch_id"], "left_semi")
    return current.dropDuplicates([*keys, "time"])
