"""How the sources of a language differ in the terms they use.

Terms are counted per language and source.  Terms that occur equally often in a
source and in its language weigh the same, so weights are computed once per
such cell of counts: cells are ranked by weight until enough terms are covered,
and only the cells in reach are expanded into terms.  Two sources are compared
in the same way, by how many terms have which pair of counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmora.llm.arrow_text import slices
from atmora.llm.storage import stored

#: A term in UTF-8: letters A to Z and all characters outside ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Counters that a task holds before it passes them on.
HELD = 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, how often it occurs there (n) and in how many documents (documents).

    Tasks add up their own counts, so rows go straight to the shuffle by lang
    and term, which the next grouping by these needs as well.
    """

    def rows(found: dict, documents: dict) -> pa.RecordBatch:
        keys = [(*key, term, n, documents[key][term]) for key, terms in found.items() for term, n in terms.items()]
        lang, source, term, n, within = zip(*keys) if keys else [[]] * 5
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
        names = ["lang", "source", "term", "n", "documents"]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(within, pa.int64())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms = TERM.findall(text.lower())
                found[lang, source].update(terms)
                documents[lang, source].update(set(terms))
            if sum(map(len, found.values())) > HELD:
                yield rows(found, documents)
                found.clear()
                documents.clear()
        yield rows(found, documents)

    counted = docs.mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of its group's occurrences in whole billionths, at least one."""
    scaled = (n + 1).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.when(terms > 0, F.call_function("div", scaled, (total + terms).cast("decimal(19,0)")) + 1)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for all ordered pairs of a language's sources.

    The sum over all terms starts from terms that neither source has.  What a
    term adds to that depends on its counts in one source, or in both.
    """
    left = groups.select("lang", "source", "terms", F.col("none").alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("q0"))
    pairs = left.join(other, "lang").where("source != item")
    p0, q0 = F.col("p0"), F.col("q0")
    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * _distance(p0, q0), F.lit(0)).alias("value"))

    counts = terms.select("lang", F.explode("found").alias("x")).groupBy("lang", "x").agg(F.count("*").alias("n"))
    p, n = F.col("x.p"), F.col("n")
    one = counts.join(other, "lang").where("x.source != item").withColumn("p0", F.col("x.none"))
    there = F.struct(F.col("x.source").alias("source"), "item", (n * (_distance(p, q0) - _distance(p0, q0))).alias("value"))
    back = F.struct(F.col("item").alias("source"), F.col("x.source").alias("item"), (n * (_distance(q0, p) - _distance(q0, p0))).alias("value"))
    one = one.select("lang", F.inline(F.array(there, back)))

    # Terms with the same counts in all sources are compared once.
    alike = terms.where(F.size("found") > 1).groupBy("lang", F.array_sort("found").alias("found")).agg(F.count("*").alias("n"))
    both = alike.select("lang", "n", "found", F.explode("found").alias("x")).select("lang", "n", "x", F.explode("found").alias("y"))
    p, q, p0, q0 = F.col("x.p"), F.col("y.p"), F.col("x.none"), F.col("y.none")
    more = _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)
    both = both.where("x.source != y.source").select("lang", "x.source", F.col("y.source").alias("item"), (F.col("n") * more).alias("value"))
    return base.union(one).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _term_values(terms: DataFrame, most: int) -> DataFrame:
    """lang, source, item and value of the terms that may be among a source's ``most`` highest."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "lang_n"]
    entries = terms.select("lang", "term", "lang_n", "q", F.explode("found").alias("x")).where("x.p > q")
    entries = entries.select("lang", "x.source", "x.n", "lang_n", "term", "x.p", "q")
    cells = entries.groupBy(*cell).agg(F.count("*").alias("size"), _distance(F.first("p"), F.first("q")).alias("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("size").alias("size"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Every value has a term, so no more than ``most`` values are in reach.
    near = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= most)
    before = F.sum("size").over(falling) - F.col("size")
    reached = near.withColumn("before", before).where(F.col("before") < most).groupBy(*group).agg(F.min("value").alias("least"))
    chosen = cells.join(reached, group).where("value >= least").select(*cell, "value")
    return entries.join(chosen, cell).select(*group, F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: where each source departs from the others of its language.

    A language keeps the terms that at least ``least_documents`` of its
    documents have.  Each source, and the language as a whole, gives each of
    them a share p of its occurrences, smoothed by one and in whole
    billionths, and two shares differ by (p - q)² / q, rounded down.

    In part ``pair``, items are the other sources and values the differences
    summed over all terms, or 0 without terms.  In part ``term``, items are the
    ``most_terms`` terms that a source uses most beyond its language's share.
    Ranks start from 1, equal values in order of the items' UTF-8 bytes.

    A null lang, source or text is an empty string, repeated rows are documents
    of their own, and other columns are not read.  A term's row lists the
    sources that have it, so a language's sources should be few enough to
    report all their pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("found")
    )
    kept = stored(kept.where(F.col("documents") >= least_documents).drop("documents"), "kept-terms")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    groups = stored(groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "source-totals")

    by_source = F.map_from_entries(F.collect_list(F.struct("source", F.struct("total", "none"))))
    languages = groups.groupBy("lang").agg(F.first("terms").alias("terms"), F.first("lang_total").alias("lang_total"), by_source.alias("sources"))

    def with_share(x: Column) -> Column:
        source = F.col("sources")[x["source"]]
        share = _share(x["n"], source["total"], F.col("terms"))
        return F.struct(x["source"].alias("source"), x["n"].alias("n"), share.alias("p"), source["none"].alias("none"))

    terms = kept.join(languages, "lang").select(
        "lang", "term", "lang_n", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"), F.transform("found", with_share).alias("found")
    )
    terms = stored(terms, "term-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(terms, groups).withColumn("rank", F.row_number().over(order))
    best = _term_values(terms, most_terms).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(best.withColumn("part", F.lit("term")).select(*columns))
