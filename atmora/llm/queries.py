"""The corpus operators over a folder of tables.

Each function takes a SparkSession and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels``, applies one operator to the whole
table and returns a digest of its result per row.  Those that need a
vocabulary read it from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmora.llm import (
    divergence,
    licenses,
    lines,
    mixture,
    near_duplicates,
    neighbours,
    packing,
    quality,
    toxicity,
    warc,
    word_bpe,
)
from atmora.llm.storage import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(spark: SparkSession) -> Broadcast:
    return word_bpe.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, a checksum of their ids and their place in sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary(spark), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the text decoded from them, per document."""
    vocabulary = _vocabulary(spark)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = word_bpe.encode(docs, vocabulary).select("doc_id", "token_ids")
    return word_bpe.decode(coded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        word_bpe.ids_digest("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language's reference and the verdict, per document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge(quality.measured(docs).drop("text")).drop("lang")


def site_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur over its site, and how many lines it had and lost."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return lines.drop_site_lines(docs, host="host")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets are at least 80 % alike, and the one that stays of each."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2, threshold=0.8)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and kind of every page's record, from an archive written for the purpose and read back."""
    read = warc.archive_pages(_table(spark, tables_dir, "pages"), warc.archive_folder(spark), least_revisit_bytes=0)
    return read.select(
        F.when(F.col("record_id").startswith("urn:page:"), F.substring_index("record_id", ":", -1).cast("long")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document, from a model that never sees the labels of a fifth of them (held_out)."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix takes of each document when the sources, in order of their names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = _table(spark, tables_dir, "documents")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    docs = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    # One row per source.
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    quotas = mixture.shared_quotas(sizes, {s: 1 + i % 3 for i, s in enumerate(ordered)}, most_repeats=3)
    mixed = mixture.mix(docs.withColumn("sources", F.array("source")), quotas, most_repeats=3)
    sources = spark.createDataFrame([(s, sizes[s], float(quotas[s])) for s in ordered], "name string, source_size long, target double")
    joined = mixed.join(sources, F.col("source").eqNullSafe(F.col("name")))
    return joined.select("doc_id", "size", "source_size", "target", "taken")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each of them off."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
