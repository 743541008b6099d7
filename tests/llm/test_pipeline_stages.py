"""The stages of the corpus pipeline on made-up documents with nulls, repeats and shared ids."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from atmora.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed: int, n: int) -> str:
    """Made-up sentences over a vocabulary of their own."""
    random = np.random.default_rng(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "ra", "se", "ti", "no", "va"]
    found = ["".join(random.choice(syllables, 3)) for _ in range(n)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(found))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    texts = {
        1: base, 2: base, 3: base + " extra", 4: prose(4, 150), 5: prose(5, 150) + " " + " ".join(base.split()[:40]),
        6: None, 7: "", 2**62 + 5: prose(7, 120), 2**62 + 6: prose(7, 120) + " more",
    }
    rows = [(i, t, "en", "a", len(t or ""), "x") for i, t in texts.items()]
    # Other texts without an id, or with one that two texts share, and a repeated row.
    rows += [(None, prose(20, 90), None, None, None, None), (None, prose(21, 90), "en", "b", 1, None)]
    rows += [(8, prose(22, 90), "en", "b", 1, None), (8, prose(23, 90), "en", "b", 1, None), rows[3]]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def texts(df):
    return sorted((r.text or "") for r in df.collect())


def test_one_document_of_each_group_stays(spark, docs, rows):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [r[1] or "" for r in rows if r[0] not in (2, 3, 2**62 + 6)][:-1]
    assert texts(kept) == sorted(expected)
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_repeated_passages_go_once(spark, docs, rows):
    one_each = docs.where("doc_id is null or doc_id in (1, 4, 5, 8)").dropDuplicates()
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, one_each, "").collect()}
    whole = {(r[0], r[1]) for r in rows if r[0] in (None, 1, 4, 8)}
    assert whole < cut and len(cut) == len(whole) + 1
    (rest,) = cut - whole
    assert rest[0] == 5 and rest[1].strip() == prose(5, 150)
    for r in corpus_pipeline.cut_repeats(spark, one_each, "").collect():
        assert r.n_chars == len(r.text)


def test_quality_and_line_stages_keep_the_columns_and_clean_documents(spark, docs):
    judged = docs.drop("kept")
    good = corpus_pipeline.keep_good(spark, judged, "")
    assert good.columns == judged.columns
    assert texts(good) == [t for t in texts(judged) if t]
    lined = corpus_pipeline.drop_boilerplate(spark, judged, "")
    assert lined.columns == judged.columns and texts(lined) == texts(judged)


def test_all_stages_on_an_empty_and_a_small_table(spark, docs, tmp_path):
    for name, table in (("none", docs.limit(0)), ("some", docs)):
        table.drop("kept").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert packed.where("doc_id is null").count() == 2 and packed.where("doc_id = 8").count() == 2
    assert {r.doc_id for r in packed.collect()} == {None, 1, 4, 5, 8, 2**62 + 5}


def test_no_stage_leaves_a_copy_of_the_texts(spark, tmp_path):
    """What a stage stored on its way would take disk until the last stage ends."""
    rows = [(i, prose(i, 1500), "en", "a", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    scratch = Path(checkpoint_root(spark).removeprefix("file:"))

    def stored_bytes():
        return sum(file.stat().st_size for file in scratch.rglob("*.parquet"))

    for stage in (corpus_pipeline.keep_good, corpus_pipeline.cut_repeats):
        before = stored_bytes()
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{stage.__name__}")
        assert spark.read.parquet(f"{tmp_path}/{stage.__name__}").count() == 30
        assert stored_bytes() - before < sum(len(r[1]) for r in rows) / 10, stage.__name__
