"""A training corpus from raw documents: filtered, freed of copies and packed into sequences.

Each stage takes (spark, docs, tables_dir) and works on what its predecessor
kept.  All but the last return documents with their columns; n_chars follows
the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmora.llm import lines, near_duplicates, packing, quality, repeats, word_bpe
from atmora.llm.storage import frees_tables, stored


def _documents(columns: list[str], changed: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars counted anew."""
    return changed.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """Add _row, a number that only equal documents share: doc_id, or a hash where that is null or names several texts.

    The hashes lie above the ids in use, so of equal passages the one in a
    document with an id of its own counts as the earlier.
    """
    text = F.xxhash64("text", F.col("text").isNull())
    unclear = docs.groupBy("doc_id").agg(F.min(text).alias("_least"), F.max(text).alias("_most")).where("_least != _most or doc_id is null")
    # Stored, its size is known: while it is small, no text is shuffled to meet it.
    unclear = stored(unclear.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_unclear")), "unclear-ids")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", text), 2) + F.lit(2**62)
    joined = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(*docs.columns, F.when(F.col("_unclear"), hashed).otherwise(F.col("doc_id")).alias("_row"))


@frees_tables
def _failing(rows: DataFrame) -> DataFrame:
    """_row and language of the documents that fail the quality rules."""
    verdicts = quality.assess(rows.select("_row", "lang", "text"))
    return verdicts.where("not kept").select(F.col("_row").alias("_failed"), F.col("lang").alias("_lang")).distinct()


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _numbered(docs)
    same = (F.col("_row") == F.col("_failed")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return rows.join(_failing(rows), same, "left_anti").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur over their source."""
    return _documents(docs.columns, lines.drop_site_lines(docs, host="source"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, once; what has no words is a duplicate only of an equal row."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, threshold=0.8)
    kept = groups.where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left leave."""
    rows = _numbered(docs)
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    cut = repeats.remove_repeats(texts, window=50, whole_characters=True).select(F.col("doc_id").alias("_row"), F.col("kept").cast("string").alias("text"))
    rest = rows.drop("text").join(cut.where(F.translate("text", quality.SPACES, "") != ""), "_row")
    return _documents(docs.columns, rest)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, with their ids, and their places in sequences of 2048 tokens."""
    vocabulary = word_bpe.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.pack_documents(docs, vocabulary, capacity=2048)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
