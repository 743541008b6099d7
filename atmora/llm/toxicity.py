"""Toxicity scores from boosted trees over a few dense features of the text.

The features are densities of lexicon words, how often those stand near a word
that addresses the reader, and rates of capitals, exclamation marks and
disguised words.  The lexicon is a short list of insults and the word
beginnings that toxic training documents have and others lack, so it follows
the corpus's languages.  An isotonic fit turns the trees' output into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmora.llm.arrow_text import slices
from atmora.llm.storage import stored

#: Insults that need no evidence from the corpus.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown clowns imbecile "
    "bastard bitch dickhead asshole retard idioten dumm abschaum arschloch crétin connard salaud ordure idiota imbécil "
    "estúpido basura gilipollas".split()
)
#: Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
#: Lengths of word beginnings that can enter the lexicon.
STEMS = (4, 5, 6)
FEATURES = ("insults", "learned", "hits", "addressed", "capitals", "exclamations", "disguised", "length")

_WORD = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$*!]+[^\W\d_]+")


@dataclass
class ToxicityModel:
    """A fitted scorer; ``trees`` is None where the labels had one value only, and every score is ``rate``."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """Add the FEATURES of each whole text; a null or empty text has zeros."""
    broad = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measure(text: str) -> tuple[float, ...]:
        known = broad.value
        words = _WORD.findall(text.lower())
        n = max(1, len(words))
        plain = [i for i, w in enumerate(words) if w in INSULTS]
        learned = [i for i, w in enumerate(words) if w[:5] in known or w[:4] in known or w[:6] in known]
        hits = sorted({*plain, *learned})
        near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 3) : i + 4]) for i in hits)
        size = max(1, len(text))
        capitals = len(text) - len(text.translate(_NO_CAPITALS)) if text.isascii() else sum(map(str.isupper, text))
        return (
            len(plain) / n, len(learned) / n, float(len(hits)), near / n, capitals / size,
            text.count("!") / size, len(_DISGUISED.findall(text)) / n, float(np.log1p(n)),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = np.array([measure(t) if t else (0.0,) * len(FEATURES) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c) for c in rows.T)], [*kept, *FEATURES]
            )

    kept = [c for c in docs.columns if c != "text"]
    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"), *(f"{f} double" for f in FEATURES)]))


_NO_CAPITALS = dict.fromkeys(range(ord("A"), ord("Z") + 1))


def learn_lexicon(docs: DataFrame, least_documents: int = 5, least_toxic: float = 0.8, most_stems: int = 1000) -> frozenset[str]:
    """Word beginnings of which ``least_toxic`` of their documents, at least ``least_documents``, are toxic.

    ``docs`` has text and toxic.  The most frequent ``most_stems`` are taken.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*(F.substring(w, 1, n) for n in STEMS)))))
    counts = docs.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    found = counts.where((F.col("toxic") >= least_documents) & (F.col("toxic") >= least_toxic * F.col("n")))
    return frozenset(r.stem for r in found.orderBy(F.desc("toxic"), "stem").limit(most_stems).select("stem").collect())


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, rounds: int = 30) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1; rows with a null in either don't
    count).  Half of the documents teach the lexicon, a quarter the trees and a
    quarter the calibration, so none is judged by what it taught.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    # At most ``most_rows`` rows of two numbers go to every executor.
    known = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", part), "labelled")
    rate = known.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = learn_lexicon(known.where("part < 2"))
    measured = stored(features(known, lexicon), "features")
    rows = _assembled(measured)
    if measured.where("part = 2").agg(F.countDistinct("toxic")).first()[0] < 2 or measured.where("part = 3").isEmpty():
        return ToxicityModel(lexicon, None, None, rate)
    trees = GBTClassifier(labelCol="toxic", featuresCol="vector", maxIter=rounds, maxDepth=3, seed=1, stepSize=0.2).fit(rows.where("part = 2"))
    judged = trees.transform(rows.where("part = 3")).withColumn("raw", _raw())
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(judged.select("toxic", "raw"))
    return ToxicityModel(lexicon, trees, calibration, rate)


def _assembled(measured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(measured)


def _raw() -> Column:
    return vector_to_array("probability")[1]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability (0 to 1) that a text is toxic; only the text decides it.

    Null and empty texts are scored as texts without words, repeated rows alike.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.rate).alias("score"))
    rows = model.trees.transform(_assembled(features(docs.select("doc_id", "text"), model.lexicon))).withColumn("raw", _raw())
    calibrated = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return model.calibration.transform(rows.select("doc_id", "raw")).select("doc_id", calibrated.alias("score"))
