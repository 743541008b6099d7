"""Near-duplicate documents by MinHash, sequential Bayesian pruning and exact verification.

Documents are sets of word shingles.  Equal sets are one set.  Sets that agree
in a band of their signatures are candidates; their signatures are compared
batch by batch, and a pair is dropped once the posterior probability that its
similarity reaches the threshold is below the accepted miss probability.  What
is left is confirmed on the full sets.

A crowded bucket is never expanded into pairs.  Rounds compare its members with
one of them, a different one each round, which connects nearly all that belong
together.  Members that are still apart are described by how they differ from a
central one.  They can only be alike if they share some of their rarest
differences, so pairs that do are the candidates that remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmora.llm.arrow_text import slices, text_bytes
from atmora.llm.components import components
from atmora.llm.hashing import SpanHasher, mix
from atmora.llm.storage import frees_tables, stored

#: Signature layout: a candidate pair agrees in all hashes of a band.  Sets of similarity 0.8 share none of 36 bands of 6 in 2 of 100,000 cases, and sets of 0.3 rarely share one.
BANDS, BAND_HASHES = 36, 6
HASHES = BANDS * BAND_HASHES
#: Rounds of comparisons with one member of each bucket.
ROUNDS = 3
#: Members of a bucket that are all compared with each other.
FEW = 16
#: Differences from a hub are grouped in steps of this share of the hub's size.
EXCESS_STEP = 0.02
#: Signature hashes compared at a time.
BATCH = 24

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, np.uint64) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, in order within a text, and where texts start and end."""
    data, bounds = text_bytes(column)
    data = _LOWER[data]
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(~space[:-1] & (np.concatenate([[True], space[:-2]]) | first[:-1])[: len(data)])
    ends = np.flatnonzero(~space[:-1] & (space[1:] | first[1:])) + 1
    words = SpanHasher(data).spans(starts, ends)
    at = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(column)), np.diff(at))
    # A text with fewer words than a shingle is one shingle of them all.
    last = np.maximum(at[1:] - size, at[:-1])
    begin = np.arange(len(words)) <= last[row]
    shingles = words.copy()
    for k in range(1, size):
        inside = np.flatnonzero(begin & (np.arange(len(words)) + k < at[1:][row]))
        shingles[inside] = mix(shingles[inside] * np.uint64(2 * k + 1) + words[inside + k])
    shingles, row = shingles[begin], row[begin]
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    shingles, row = shingles[new], row[new]
    return shingles, np.searchsorted(row, np.arange(len(column) + 1))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set (low, high), a key per band and a byte per MinHash value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = _shingles(batch.column("text"), shingle_words)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            signature = np.zeros((len(batch), HASHES), "<u4")
            digests = np.zeros((2, len(batch)), np.uint64)
            if len(full):
                at = bounds[full]
                digests[0, full] = np.add.reduceat(mix(values), at)
                digests[1, full] = np.add.reduceat(mix(values + np.uint64(1)), at)
                for k, multiplier in enumerate(_MULTIPLIERS):
                    hashed = ((values * multiplier) >> np.uint64(32)).astype(np.uint32)
                    signature[full, k] = np.minimum.reduceat(hashed, at)
            low, high = digests.view(np.int64)
            keys = np.zeros((len(batch), BANDS), np.uint64)
            for k in range(BAND_HASHES):
                keys = mix(keys * np.uint64(2 * k + 3) + signature[:, k::BAND_HASHES])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
            packed = pa.Array.from_buffers(pa.binary(HASHES), len(batch), [None, pa.py_buffer(signature.astype(np.uint8))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(low), pa.array(high), bands, packed.cast(pa.binary())],
                ["doc_id", "n_shingles", "low", "high", "bands", "signature"],
            )

    schema = "doc_id long, n_shingles long, low long, high long, bands array<long>, signature binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id and the hashes of a document's distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = _shingles(batch.column("text"), shingle_words)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


@cache
def fewest_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest matching hashes that leave a pair in.

    With a uniform prior, the similarity after m matches in n hashes exceeds t
    with the probability that n + 1 trials of chance t succeed at most m times.
    Comparing a byte of each hash finds a few matches more, never fewer.
    """
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def _plausible(pairs: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Pairs (a, b, left, right signatures) that survive every batch, with their number of matching hashes."""
    least = fewest_matches(threshold, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("left", "right")
            )
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for k, fewest in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= fewest]
            kept = pa.array(alive)
            columns = [batch.column("a").take(kept), batch.column("b").take(kept), pa.array(matches[alive])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "matches"])

    return pairs.mapInArrow(run, "a long, b long, matches long")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    percent = F.lit(round(100 * threshold))
    similar = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def _sharing_differences(members: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of members (id, component, hub, hub_component) in different components that may be alike.

    Sets A and B are alike if they differ in at most r * (|A| + |B|) shingles,
    with r = (1 - t) / (1 + t).  Let A' hold the shingles in which A differs
    from the hub, and its excess be |A'| - r * |A|.  Then A and B are alike if
    A' and B' share at least s = (excess of A + excess of B) / 2.  This is above
    0 unless both are like the hub, which links them.  Differences that only one
    member has can't be shared, so A' and B' are cut down to the others.  With
    those in one order, the first |A'| - s + 1 of A' then meet the first
    |B'| - s + 1 of B'.  Rare ones come first, and excesses are grouped so that
    both sides know s.
    """
    r = (1 - threshold) / (1 + threshold)
    hubs = full.join(members.select("hub").distinct(), F.col("id") == F.col("hub"), "left_semi").toDF("hub", "centre")
    differences = F.array_union(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))
    described = members.join(full, "id").join(hubs, "hub").select(
        "hub", "id", "component", "hub_component", F.size("shingles").alias("size"), F.size("centre").alias("hub_size"), differences.alias("differences")
    )
    described = stored(described.withColumn("excess", F.size("differences") - r * F.col("size")), "differences")
    like_hub = r * F.col("hub_size") + 1e-6
    near = described.where((F.col("excess") <= like_hub) & (F.col("component") != F.col("hub_component"))).select(F.col("id").alias("a"), F.col("hub").alias("b"))

    items = described.select("hub", "id", "component", "size", "hub_size", "excess", F.explode("differences").alias("shingle"))
    rarity = items.groupBy("hub", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = items.join(rarity, ["hub", "shingle"]).groupBy("hub", "id", "component", "size", "hub_size", "excess")
    ordered = stored(ordered.agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("differences")), "ordered-differences")

    # One entry for each group of excesses that an alike set may have; sets like the hub only look for others.
    step = F.greatest(F.lit(1.0), F.col("hub_size") * EXCESS_STEP)
    least = F.col("excess") - 2 * r / threshold * F.col("size") - 1e-6
    least = F.when(F.col("excess") <= like_hub, F.greatest(least, like_hub - 2e-6)).otherwise(least)
    most = F.greatest(least, F.col("excess") + 2 * r * F.col("size") + 1e-6)
    entries = ordered.select("*", step.alias("step"), F.explode(F.sequence(F.floor(least / step), F.floor(most / step))).alias("other"))
    shared = F.greatest(F.ceil((F.col("excess") + F.col("other") * F.col("step")) / 2 - 1e-6), F.lit(1))
    first = F.slice("differences", 1, F.greatest(F.size("differences") - shared + 1, F.lit(0)).cast("int"))
    own = F.floor(F.col("excess") / F.col("step"))
    entries = entries.select("hub", "id", "component", own.alias("own"), "other", F.explode(first["shingle"]).alias("shingle"))
    key = F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other"), "shingle")
    entries = stored(entries.select("id", "component", "own", "other", key.alias("key")), "rare-differences")

    # Members of a key's main component needn't meet each other.
    parts = entries.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    main = parts.agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    entries = entries.join(main.drop("parts"), "key")
    apart = entries.where("component != main").select("key", "own", "other", F.col("id").alias("a"), F.col("component").alias("left"))
    # Each side looks for sets of the other's excess.
    facing = entries.select("key", F.col("other").alias("own"), F.col("own").alias("other"), F.col("id").alias("b"), F.col("component").alias("right"))
    pairs = apart.join(facing, ["key", "own", "other"]).where("left != right").select("a", "b").union(near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _groups(sets: DataFrame, docs: DataFrame, shingle_words: int, threshold: float, miss: float) -> DataFrame:
    """id and component for distinct sets (id, n_shingles, bands, signature) that are linked with another."""

    def alike(a: str, b: str) -> Column:
        """Sets of very different sizes can't be similar."""
        return F.least(a, b) >= (threshold - 1e-9) * F.greatest(a, b)

    keys = sets.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(shared, "bucket"), "buckets")
    wanted = members.select("id").distinct()
    signatures = stored(sets.select("id", "signature").join(wanted, "id", "left_semi"), "signatures")
    full = stored(shingle_sets(docs.join(wanted.toDF("doc_id"), "doc_id", "left_semi"), shingle_words).dropDuplicates(["id"]), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("left"))
        right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("right"))
        near = _plausible(pairs.distinct().join(left, "a").join(right, "b"), threshold, miss)
        return stored(_confirmed(near.select("a", "b"), full, threshold), "near-links")

    few = members.where(F.col("members") <= FEW)
    other = few.select(F.col("id").alias("other"), "bucket", F.col("n_shingles").alias("other_n"))
    pairs = few.join(other, "bucket").where((F.col("id") < F.col("other")) & alike("n_shingles", "other_n"))
    links = linked(pairs.select(F.col("id").alias("a"), F.col("other").alias("b")))

    crowded = members.where(F.col("members") > FEW)
    for turn in range(ROUNDS):
        hubs = crowded.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("turn"), "id", "n_shingles")).alias("hub"))
        pairs = crowded.join(hubs, "bucket").where((F.col("id") != F.col("hub.id")) & alike("n_shingles", "hub.n_shingles"))
        # One hub for each member, the same for most of a group.
        pairs = pairs.groupBy(F.col("id").alias("a")).agg(F.min("hub").alias("hub")).select("a", F.col("hub.id").alias("b"))
        links = links.union(linked(pairs))

    found = components(links)
    # The member that meets the most others is near the middle of its group.
    central = crowded.groupBy("id").agg(F.sum("members").alias("met"))
    known = crowded.select("id", "bucket").join(central, "id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hubs = known.groupBy("bucket").agg(
        F.max(F.struct("met", "id", "component")).alias("hub"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    apart = stored(known.join(hubs.where("least != most").select("bucket", "hub"), "bucket").select("bucket", "id", "component", "hub"), "split-buckets")
    # Buckets of one group overlap.  They take the most central hub that their members know, so that few members have several.
    best = apart.groupBy("id").agg(F.max("hub").alias("hub"))
    hubs = apart.drop("hub").join(best, "id").groupBy("bucket").agg(F.max("hub").alias("hub"))
    apart = apart.drop("hub").join(hubs, "bucket").select("id", "component", F.col("hub.id").alias("hub"), F.col("hub.component").alias("hub_component"))
    apart = stored(apart.distinct(), "members-apart")
    return components(links.union(linked(_sharing_differences(apart, full, threshold))))


@frees_tables
def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """n_shingles, component_id and kept for each document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles, A-Z in lower case, reaches ``threshold``
    (in whole percent).  component_id is the smallest doc_id that links lead to,
    the document's own included, and kept marks the one document per component
    that has it.  A text with fewer words is one shingle; a null text or one
    without words has none and is linked with nothing.  Repeated rows with one
    doc_id get equal results.  Rows without a doc_id are left out, as they can't
    be named in a component.
    """
    docs = docs.where("doc_id is not null")
    drawn = stored(sketches(docs, shingle_words), "sketches")
    set_key = ["n_shingles", "low", "high"]
    # The signature follows from the set, so any copy's will do.
    sets = drawn.where("n_shingles > 0").groupBy(*set_key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    sets = stored(sets, "distinct-sets")
    found = _groups(sets.select("id", "n_shingles", "bands", "signature"), docs, shingle_words, threshold, miss)
    classes = sets.join(found, "id", "left").select(*set_key, F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return drawn.drop("bands", "signature").join(classes, set_key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
