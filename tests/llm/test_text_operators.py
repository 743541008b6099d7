"""Corpus operators against plain versions on small rows; all texts are made up for the tests."""

import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from atmora.llm import licenses, lines, near_duplicates, neighbours, packing, quality, queries, toxicity, warc, word_bpe

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 120)
    rows = [
        (1, long, "en", "a"), (2, long, "en", "a"), (3, long + " tail", "en", "b"), (4, None, None, None), (5, "", "en", "b"),
        (6, "One", "en", "b"), (7, "é" * 60 + "\n" + prose(2, 80), "fr", "a"), (8, "é" * 60, "fr", "a"), (8, "é" * 60, "fr", "a"),
        (9, prose(3, 9000), "de", "c"), (10, " \n\t", None, "c"), (11, "x\nx\ny z", "en", "c"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return word_bpe.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, docs, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    odd = ["Σίγμας it's 12½ <|endoftext|>X", "a\x1cb  漢字" * 200, "ab" * 900]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    coded = word_bpe.decode(word_bpe.encode(rows, vocabulary), vocabulary).collect()
    assert len(coded) == 15
    for r in coded:
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_complete(docs, vocabulary):
    placed = packing.pack_documents(docs, vocabulary, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    by = placed.groupby("sequence_id").length
    assert ((by.cumsum() - placed.length) == placed.offset).all() and by.sum().max() <= 256
    assert by.ngroups <= -(-placed.length.sum() // 256) + 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packed_sequences_hold_every_documents_tokens(docs, vocabulary):
    rows = docs.union(docs.where("doc_id = 9").selectExpr("doc_id", "'another text' text", "lang", "source"))
    placed = packing.pack_documents(rows, vocabulary, capacity=256).orderBy("sequence_id", "offset").collect()
    sequences, found = {}, Counter()
    for r in placed:
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + bytes(r.ids)
    for r in placed:
        found.update((r.doc_id, i) for i in np.frombuffer(sequences[r.sequence_id], "<u4")[r.offset :][: r.length].tolist())
    coded = word_bpe.encode(rows, vocabulary).collect()
    assert found == Counter((r.doc_id, i) for r in coded for i in [*r.token_ids, 0])


def test_counts_of_quality_rules(docs):
    for r in quality.measures(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_site_lines_go_and_whole_copies_stay(spark):
    rows = [(i, f"menu\nown line {i}", "a") for i in range(20)] + [(30 + i, "menu", "a") for i in range(3)] + [(50, None, None), (51, "menu\nx", "b")]
    out = {r.doc_id: r for r in lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[3].text == "own line 3" and out[3].n_dropped == 1
    assert out[30].text == "menu" and out[50].text is None and out[51].text == "menu\nx"


def test_near_copies_on_many_pages_of_a_site_keep_their_text(spark):
    article = "\n".join(prose(100 + i, 12) for i in range(19))
    rows = [(i, f"menu\n{article}\nown line {i}", "a") for i in range(20)] + [(i, f"menu\n{prose(i, 40)}", "a") for i in range(20, 100)]
    rows += [(i, f"{article}\nown line {i}", None) for i in range(100, 120)]
    out = {r.doc_id: r for r in lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(out) == 120
    for i, text, _ in rows:
        assert out[i].text == text.removeprefix("menu\n")


def test_near_duplicates_equal_all_pairs(docs):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    sets = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    root = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    for r in near_duplicates.near_duplicates(docs, shingle_words=2).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "same"), (2, None, "same"), (3, "http://c/", None), (4, "http://d/", "é\r\n\r\nWARC/1.1")], "page_id long, url string, html string")
    back = warc.archive_pages(pages, f"file://{tmp_path}/archive")
    kinds = {r.record_id[-1]: (r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload).decode()) for r in back.collect()}
    assert kinds == {"1": ("revisit", "urn:page:2", None), "2": ("response", None, "same"), "3": ("response", None, ""), "4": ("response", None, "é\r\n\r\nWARC/1.1")}
    assert back.where("record_type = 'revisit'").count() == 1


def test_pages_without_an_id_keep_their_payload(spark, tmp_path):
    rows = [(None, None, "same"), (None, None, "same"), (3, None, "same"), (None, None, "other")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    back = warc.archive_pages(spark.read.parquet(f"{tmp_path}/pages.parquet"), f"file://{tmp_path}/archive").collect()
    assert sorted(bytes(r.payload) for r in back) == [b"other", b"same", b"same", b"same"]
    assert len({r.record_id for r in back}) == 4
    read = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type) for r in read) == [(0, 4, "response"), (0, 4, "response"), (0, 5, "response"), (3, 4, "response")]


def test_archives_grow_by_appending(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    for i in (1, 2):
        back = warc.archive_pages(spark.createDataFrame([(i, None, f"page {i}")], "page_id long, url string, html string"), path)
        assert sorted(bytes(r.payload) for r in back.collect()) == [b"page 1", b"page 2"][:i]
    back.where("record_id = 'urn:page:2'").checkpoint().write.format("warc").mode("overwrite").save(path)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(path).collect()] == [b"page 2"]


def test_neighbours_of_few_vectors_are_complete(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=8).tolist()) for i in range(12)] + [(20, None), (21, [0.0] * 8), (22, [float("nan")] * 8), (23, [None] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=11).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:12]}
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == sorted(range(1, 12), key=lambda i: -unit[0] @ unit[i])


def test_license_notices_need_their_wording():
    assert licenses.match("Released under the MIT License.")[0] == "MIT"
    assert licenses.match("This work is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0-only"
    assert licenses.match("A driving license is needed to rent a car.") is None


def test_best_scores_prefer_the_first_of_equal_ones():
    scores = np.random.default_rng(5).integers(0, 6, (40, 30)).astype(float)
    for found in (1, 6, 50):
        row, column = neighbours.best(scores, found)
        expected = np.argsort(-scores, axis=1, kind="stable")[:, :found]
        assert column.reshape(40, -1).tolist() == expected.tolist()
        assert row.tolist() == np.repeat(np.arange(40), expected.shape[1]).tolist()


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_neighbours_found_by_hashing(spark, request, folder):
    """At least nine in ten of the true neighbours, each with its exact score."""
    rows = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet").select("vec_id", "embedding")
    usable = {i: v for i, v in rows.collect() if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids, vectors = np.array(list(usable)), np.array(list(usable.values()), dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {}
    for at in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[at]
        expected |= {(ids[at], ids[i]): scores[i] for i in np.lexsort((ids, -scores)) if i != at and (scores > scores[i]).sum() <= 5}
    found = neighbours.nearest(rows, F.col("vec_id") % 50 == 0, k=5).collect()
    hits = [r for r in found if (r.query_id, r.vec_id) in expected]
    assert len(hits) >= 0.9 * len(found) and len(found) == 5 * sum(ids % 50 == 0)
    assert all(abs(r.score - expected[r.query_id, r.vec_id]) < 1e-12 for r in hits)


def test_every_usual_license_wording_is_found_in_prose():
    wordings = [*licenses.TEMPLATES, ("MIT", "SPDX-License-Identifier: MIT"), ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later")]
    for name, text in wordings:
        wrapped = text.replace(" ", "\n * ", 3)
        for around in (text, f"{prose(1, 50)} {text} {prose(2, 50)}", f"{prose(3, 200)}\n{wrapped}\n{prose(4, 9)}"):
            assert [n.license for n in licenses.notices(around)] == [name], around


def test_compression_decides_between_license_wordings(monkeypatch):
    # The two-clause conditions are part of the three-clause ones, so both fit word by word.
    conditions = [text for name, text in licenses.TEMPLATES if name == "BSD-3-Clause"][1]
    numbered = conditions.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    assert [n.license for n in licenses.notices(numbered)] == ["BSD-3-Clause"]
    monkeypatch.setattr(licenses, "_size", lambda data: 0)
    assert licenses.notices(numbered) == []


def test_license_notices_in_prose_and_over_several_lines(spark):
    texts = dict(licenses.TEMPLATES)
    wrapped = "/*\n" + "\n".join(f" * {x}" for x in textwrap.wrap(texts["ISC"], 60)) + "\n */"
    inside = f"{prose(1, 40)}. Licensed under the MIT License. {prose(2, 40)}"
    rows = [(1, wrapped), (2, f"{prose(3, 9)}\n{inside}\n{texts['MPL-2.0']}"), (3, f"{prose(4, 40)} licensed under the same license"), (4, None), (5, "")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license, r.differing_words) for r in found) == [(1, 1, "ISC", 0), (2, 1, "MIT", 0), (2, 2, "MPL-2.0", 0)]
    assert {r.notice for r in found if r.license == "MIT"} == {"Licensed under the MIT License."}


def test_toxicity_on_held_out_rows(spark):
    # Insults are part of the made-up texts on purpose.
    rows = [(i, prose(i, 60) + (" you worthless idiot " if i % 3 == 0 else " ") + prose(i + 1000, 20), float(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic double")
    model = toxicity.fit(table, table.where("doc_id < 240"), rounds=5)
    held = toxicity.score(table, model).where("doc_id >= 240").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held]) > 0.95
    assert toxicity.score(table.limit(0), model).count() == 0


def test_large_groups_of_near_copies_with_large_ids(spark, monkeypatch):
    # Copies with one to fifteen changed words: some link only through others, some with none.
    random, base, first = np.random.default_rng(8), prose(1, 120).split(), 2**63 - 1000
    rows = []
    for i in range(300):
        words = list(base)
        for k in random.choice(120, random.integers(1, 16), replace=False):
            words[k] = str(random.choice(["red", "green", "blue", f"own{i}"]))
        rows.append((first + i, " ".join(words)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    assert 10 < len(set(root.values())) < 200
    table = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "ROUNDS", 1)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table, shingle_words=2).collect()} == root


def test_few_members_of_a_crowded_group_are_compared(spark, monkeypatch):
    # Copies with a few changed words each; the most changed ones lie just below the threshold.
    random, base = np.random.default_rng(9), [f"word{k}" for k in range(120)]
    rows = []
    for i in range(800):
        words = list(base)
        for k in random.choice(120, random.choice([2, 9, 10]), replace=False):
            words[k] = f"own{i}"
        rows.append((i, " ".join(words)))
    compared, plausible = [], near_duplicates._plausible

    def counted(pairs, *limits):
        compared.append(pairs.count())
        return plausible(pairs, *limits)

    monkeypatch.setattr(near_duplicates, "_plausible", counted)
    near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert 0 < sum(compared) < 20 * len(rows), compared


def test_members_of_a_crowded_group_share_one_hub(spark, monkeypatch):
    # Overlapping buckets of one group must not describe a member once for each of them.
    random, base = np.random.default_rng(10), [f"word{k}" for k in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        for k in random.choice(120, random.choice([2, 9, 10]), replace=False):
            words[k] = f"own{i}"
        rows.append((i, " ".join(words)))
    described, sharing = [], near_duplicates._sharing_differences

    def counted(members, *rest):
        described.append((members.count(), members.select("id").distinct().count()))
        return sharing(members, *rest)

    monkeypatch.setattr(near_duplicates, "_sharing_differences", counted)
    near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    [(n, members)] = described
    assert 100 < members <= n < 1.1 * members


def test_verdicts_follow_from_counts_and_distances(spark):
    plain = [(i, prose(i, 150), "en") for i in range(30)]
    odd = [(100, "12 34 %% ## " * 60 + prose(3, 60), "en"), (101, "a b c " * 60, "en"), (102, prose(5, 49), "en"), (103, None, "en"), (104, prose(6, 150), None)]
    table = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in quality.assess(table.union(table.where("doc_id = 104"))).collect()}
    assert all(out[i].kept and not out[i].base_failed for i in [*range(30), 104])
    assert [out[i].base_failed for i in (100, 101, 102, 103)] == [True, True, True, True]
    assert out[104].character_distance == out[104].word_distance == 0
    assert quality.assess(table.limit(0)).count() == 0
