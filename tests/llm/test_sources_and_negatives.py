"""Mixtures, source differences and hard negatives against plain versions; all rows are made up for the tests."""

import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from atmora.llm import divergence, hard_negatives, mixture, queries

# Mixtures ---------------------------------------------------------------------


def test_quotas_stop_at_the_repeats_and_pass_the_excess_on():
    quotas = mixture.shared_quotas({"a": 10, "b": 90, None: 100}, {"a": 3, "b": 1, None: 1}, 3)
    assert quotas == {"a": 30, "b": 85, None: 85}
    assert mixture.shared_quotas({}, {}, 3) == {}
    assert mixture.shared_quotas({"a": 0}, {"a": 1}, 3) == {"a": Fraction(0)}


def _cheapest(patterns, quotas, most):
    """Most words and least cost of repeats over all whole-number flows."""
    ways = []
    for sources, size in patterns:
        amounts = itertools.product(range(most * size + 1), repeat=len(sources))
        ways.append([dict(zip(sources, a)) for a in amounts if sum(a) <= most * size])
    best = None
    for flows in itertools.product(*ways):
        given = Counter()
        for flow in flows:
            given.update(flow)
        if all(given[s] <= q for s, q in quotas.items()):
            cost = sum(sum(max(0, sum(f.values()) - k * size) for k in range(1, most)) for f, (_, size) in zip(flows, patterns))
            best = max(best or (-1, 0), (sum(given.values()), -cost))
    return best


@pytest.mark.parametrize("quotas", [{"a": 4, "b": 3}, {"a": 1, "b": 7}, {"a": 9, "b": 9}, {"a": 0, "b": 2}])
def test_flow_is_the_cheapest_one(quotas):
    patterns = [(["a"], 2), (["a", "b"], 2), (["b"], 1)]
    flows = mixture.route(patterns, quotas, 2)
    for source, quota in quotas.items():
        assert sum(f.get(source, 0) for f in flows) <= quota
    cost = sum(max(0, sum(f.values()) - size) for f, (_, size) in zip(flows, patterns))
    assert (sum(sum(f.values()) for f in flows), -cost) == _cheapest(patterns, quotas, 2)


def test_mix_meets_overlapping_quotas_with_whole_documents(spark):
    rows = [(i, [["a"], ["a", "b"], ["b"], ["c", None]][i % 4], 1 + i % 9) for i in range(4000)]
    rows += [(None, ["a"], 5), (9001, None, 5), (9002, [], 5), (9003, ["a"], None), (9004, ["a"], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size int").withColumn("taken_from", F.lit("kept"))
    quotas = {"a": 3000.4, "b": 12000, None: 14000}
    taken = [(r.sources, r.size, r.taken) for r in mixture.mix(docs, quotas, 3, seed=4).collect()]
    assert len(taken) == len(rows) and all(t % s == 0 and t <= 3 * s if s else t == 0 for _, s, t in taken)
    by_sources = Counter()
    for sources, _, n in taken:
        by_sources[tuple(sources or ())] += n
    assert by_sources[()] == 0
    assert abs(by_sources["a",] + by_sources["a", "b"] + by_sources["b",] - 15000) <= 3
    assert abs(by_sources["c", None] - 14000) <= 1
    again = [(r.sources, r.size, r.taken) for r in mixture.mix(docs.repartition(7), quotas, 3, seed=4).collect()]
    assert sorted(map(str, again)) == sorted(map(str, taken))
    assert mixture.mix(docs.limit(0), quotas).count() == 0


def test_mixed_documents_come_near_their_targets(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source", "text")
    rows = queries.mixed_documents(spark, small).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        by_source[r.source].append(r)
    for group in by_source.values():
        assert sum(r.size for r in group) == group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.05 * group[0].target


# Differences between sources -------------------------------------------------------


def _differences(rows, least, most):
    counts, within, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source, text = (x or "" for x in row)
        groups.add((lang, source))
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(found)
        counts[lang, None].update(found)
        within[lang].update(set(found))
    kept = {lang: [t for t, n in within[lang].items() if n >= least] for lang, _ in groups}
    share = {}
    for lang, source in [*groups, *((lang, None) for lang in kept)]:
        mine = counts[lang, source]
        total = sum(mine[t] for t in kept[lang]) + len(kept[lang])
        share[lang, source] = {t: 1 + 10**9 * (mine[t] + 1) // total for t in kept[lang]}
    out = []
    for lang, source in groups:
        p, q = share[lang, source], share[lang, None]
        others = [(sum((p[t] - o[t]) ** 2 // o[t] for t in p), s) for (x, s), o in share.items() if x == lang and s not in (source, None)]
        terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", others), ("term", terms)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[: most if part == "term" else None]
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_source_differences_equal_a_plain_count(spark):
    words = ["Straße", "ÉTÉ", "été", "a-b", "x1y", "𝔘𝔫", "the", "THE", "of", "and\0then", "_"]
    random = np.random.default_rng(3)
    rows = [(f"l{i % 2}", f"s{i % 5}", " ".join(random.choice(words, 12))) for i in range(60)]
    rows += [(None, None, None), ("l0", None, "the of"), ("l0", "new", ""), ("l3", "alone", "the"), ("l1", "s1", "the " * 5000)]
    docs = spark.createDataFrame(rows + rows[:3], "lang string, source string, text string").withColumn("term", F.lit(1))
    for least, most in ((3, 200), (1, 2)):
        assert sorted(map(tuple, divergence.source_divergence(docs, least, most).collect())) == _differences(rows + rows[:3], least, most)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_source_differences_of_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("lang", "source", "text")
    assert sorted(map(tuple, queries.source_differences(spark, small).collect())) == _differences(docs.collect(), 3, 200)


# Hard negatives ------------------------------------------------------------------


def _negatives(rows, positives=5, negatives=3):
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows if v and label is not None and i is not None and np.isfinite(np.array(v, float)).all()]
    out = []
    for anchor, own, vector in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, vector)), i, label) for i, label, v in rows if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:positives]:
            found = [s for s in scored if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(found, 1)]
    return sorted(out)


def test_hard_negatives_equal_an_exhaustive_search(spark, monkeypatch):
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] * random.uniform(0.2, 3) + random.normal(size=8) * 0.6).tolist(), i % 3) for i in range(900)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(300)]  # many equal vectors, ties everywhere
    rows += [(2000, [0.0] * 8, 1), (2005, [0.0] * 8, 0), (2010, [1.0, 2.0], 0), (2011, [1.0, 2.0], 0), (2012, [1.0, 1.0], 1)]
    rows += [(2015, None, 1), (2020, [1.0] * 8, None), (2025, [float("nan")] * 8, 1), (2030, [None] * 8, 1), (None, [1.0] * 8, 1), (2035, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    expected = _negatives(r for r in rows if r[1] is None or None not in r[1])
    assert len(expected) > 1000
    is_anchor = F.col("vec_id") % 5 == 0
    assert sorted(map(tuple, hard_negatives.hard_negatives(vectors.union(vectors.limit(50)), is_anchor).collect())) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 100)
    assert sorted(map(tuple, hard_negatives.hard_negatives(vectors, is_anchor).collect())) == expected
    assert hard_negatives.hard_negatives(vectors.limit(0), is_anchor).count() == 0


def test_coordinate_ranges_keep_all_that_reach_the_score_and_few_others_in_clustered_vectors():
    random = np.random.default_rng(1)
    vectors = random.normal(size=(100, 16))[np.arange(20_000) % 100] + 0.1 * random.normal(size=(20_000, 16))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    anchor, reached, scored = vectors[0], 0, 0
    length, least = float(np.sqrt(anchor @ anchor)), 0.9 * (anchor @ anchor)
    for part in hard_negatives.buckets(vectors):
        near = part.reaching(anchor, length, least)
        reaching = np.flatnonzero(part.vectors @ anchor >= least)
        assert set(reaching) <= set(near)
        reached, scored = reached + len(reaching), scored + len(near)
    assert 100 < reached <= scored < len(vectors) / 5
