"""Quality rules for documents, from counts and from how far histograms lie from a language's.

A document's characters fall into classes, its words into common function words
and the rest.  The sums of both histograms over all documents of a language are
that language's reference, and the Jensen-Shannon distance from it (0 to 1)
tells prose from shouting, symbol noise, tables and word lists.  Everything is
a built-in expression over the row, so text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmora.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "with", "as", "was",
    "der", "die", "und", "den", "von", "das", "mit", "nicht", "ein", "zu",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "est",
    "que", "el", "los", "se", "del", "las", "por", "con", "no", "para",
)

#: Character classes, each counted by what is left without it, in this order; the last class is all other characters.
CHARACTER_CLASSES = (r"\p{Lu}+", r"\p{L}+", r"\p{N}+", r"[\x20\x09-\x0D]+", r"[.,;:!?'\"()\-]+")


def words(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _rest(column: str, start: int) -> Column:
    """An array from its ``start``-th item on, counted from 1."""
    return F.slice(column, start, F.size(column))


def measures(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    word_chars counts the characters in words, n_symbols those of ``#*$%&|<>``,
    n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words in three-word windows that occur more than once.
    A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    # Columns that later steps use more than once stay columns: Spark computes each once.
    step = docs.withColumn("_words", words(text)).withColumn("_lines", lines)
    pairs = F.zip_with("_words", _rest("_words", 2), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(F.zip_with(pairs, _rest("_words", 3), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    step = step.withColumn("_windows", windows)
    # Windows that occur again are neighbours in order of their hashes; most texts have none and sort nothing.
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    ranked = F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), F.sort_array(placed))
    step = step.withColumn("_ranked", ranked)
    again = F.flatten(
        F.zip_with(
            "_ranked",
            _rest("_ranked", 2),
            lambda x, y: F.when(x["hash"] == y["hash"], F.array(x["at"], y["at"])).otherwise(F.array().cast("array<int>")),
        )
    )
    covered = F.flatten(F.transform(again, lambda at: F.array(at, at + 1, at + 2)))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_ranked").isNull(), 0).otherwise(F.size(F.array_distinct(covered))),
    }
    return step.select(*docs.columns, *(c.cast("long").alias(n) for n, c in counts.items()))


def histograms(docs: DataFrame) -> DataFrame:
    """Add _characters and _common: how many characters of each class, and how often each common word and any other, a text holds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    left, sizes = text, [F.length(text)]
    for pattern in CHARACTER_CLASSES:
        left = F.regexp_replace(left, pattern, "")
        sizes.append(F.length(left))
    step = docs.withColumn("_sizes", F.array(*sizes)).withColumn("_all", words(F.lower(text)))
    step = step.withColumn("_found", F.filter("_all", lambda w: w.isin(*COMMON_WORDS)))
    sizes = F.col("_sizes")
    characters = [sizes[i] - sizes[i + 1] for i in range(len(CHARACTER_CLASSES))] + [sizes[len(CHARACTER_CLASSES)]]
    common = F.transform(
        F.array(*map(F.lit, COMMON_WORDS)), lambda w: F.size(F.filter("_found", lambda x: x == w))
    )
    return step.select(
        *docs.columns,
        F.array(*characters).cast("array<double>").alias("_characters"),
        F.concat(common, F.array(F.size("_all") - F.size("_found"))).cast("array<double>").alias("_common"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two columns of shares, with binary logarithms: 0 if equal, 1 if nothing is shared."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def measured(docs: DataFrame) -> DataFrame:
    """Add all that a verdict needs of each text: the counts of ``measures`` and the ``histograms``."""
    return histograms(measures(docs))


def language_references(counted: DataFrame) -> DataFrame:
    """Per value of lang, the shares of character classes and of common words over all its documents."""

    def total(name: str, size: int) -> Column:
        return _shares(F.array(*(F.sum(F.col(name)[i]) for i in range(size))))

    return counted.groupBy(F.col("lang").alias("_lang")).agg(
        total("_characters", len(CHARACTER_CLASSES) + 1).alias("_language_characters"),
        total("_common", len(COMMON_WORDS) + 1).alias("_language_common"),
    )


def judge(
    counted: DataFrame,
    least_words: int = 50,
    most_repeated: float = 0.5,
    most_divergence: float = 0.23,
    compared_words: int = 100,
) -> DataFrame:
    """Replace the histograms of ``measured`` documents by base_failed, kept, character_distance and word_distance.

    A document fails the base rules with fewer than ``least_words`` words, or
    with more than ``most_repeated`` of them in repeated windows.  Others are
    kept unless the mean of their two distances from their language's reference
    exceeds ``most_divergence``.  That test waits for ``compared_words`` words:
    the histograms of fewer say little.  A null lang is a language of its own.
    """
    counted = stored(counted, "measured")
    references = stored(language_references(counted), "languages")
    step = counted.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    step = step.withColumn("character_distance", divergence(_shares(F.col("_characters")), F.col("_language_characters")))
    step = step.withColumn("word_distance", divergence(_shares(F.col("_common")), F.col("_language_common")))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    far = (F.col("n_words") >= compared_words) & (
        F.col("character_distance") + F.col("word_distance") > 2 * most_divergence
    )
    columns = [c for c in counted.columns if c not in ("_characters", "_common")]
    return step.select(*columns, failed.alias("base_failed"), (~failed & ~far).alias("kept"), "character_distance", "word_distance")


def assess(docs: DataFrame, **limits: float) -> DataFrame:
    """Add the counts of ``measures`` and the verdict of ``judge``, with its limits, to documents.

    The texts are measured once, and the verdicts follow from what that gave.
    Repeated rows get equal verdicts; other columns stay as they are.  A column
    of an added name is an error.
    """
    return judge(measured(docs), **limits)
