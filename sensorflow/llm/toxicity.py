"""Toxicity by gradient-boosted trees over a few dense features of a text.

A lexicon of toxic word stems is learned from labelled documents. Features are
the lexicon's densities, how near its words stand to a second-person word, and
rates of capitals, punctuation and obfuscation. Isotonic regression on rows
the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpointed

#: Lengths in bytes of the stems that may enter the lexicon; a word with as many bytes is its own stem.
STEMS = (4, 5, 6)
#: Second-person words in the languages of the corpus.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "sie", "tu", "te", "toi", "ton", "ta",
                 "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros", "su", "sus")
FEATURES = ("toxic_words", "toxic_share", "toxic_distinct", "near_you", "second_person", "capitals", "punctuation", "obfuscated", "log_words")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def word_stems(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes with A-Z lower-cased, where each word starts, and its first 8 bytes as an integer.

    A word is a run of letters, digits and non-ASCII characters; shorter ones are padded with zeros.
    """
    octets = np.frombuffer((text or "").encode().lower() + b" " * 8, np.uint8)
    inside = (octets >= 128) | ((octets >= 97) & (octets <= 122)) | ((octets >= 48) & (octets <= 57))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    codes, going = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(8):
        at = np.minimum(starts + k, len(octets) - 1)
        going = going & inside[at]
        codes |= np.where(going, octets[at], 0).astype(np.uint64) << np.uint64(56 - 8 * k)
    return octets, starts, codes


def stem(codes: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` bytes of words given as integers."""
    return codes & np.uint64((2**64 - 1) ^ (2 ** (64 - 8 * length) - 1))


def learn_lexicon(labelled: DataFrame, min_contexts: int = 6, min_odds: float = 20.0) -> np.ndarray:
    """Stems that mark toxic documents, from ``labelled`` (``text, toxic``).

    A stem enters if it follows at least ``min_contexts`` different words in toxic
    documents, so that copies of one document count once, and if its share of
    toxic documents exceeds that of clean ones ``min_odds`` times.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: Counter[int] = Counter()
        toxic: dict[int, set[int]] = defaultdict(set)
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                _, _, codes = word_stems(text)
                before = np.concatenate([[0], codes[:-1]]).astype(np.uint64)
                for length in STEMS:
                    stems = stem(codes, length)
                    if label:
                        for s, b in zip(stems.tolist(), before.tolist()):
                            toxic[s].add(b)
                    else:
                        clean.update(set(stems.tolist()))
        rows = [(s, b, 0) for s, found in toxic.items() for b in found]
        for part in (rows, [(s, None, n) for s, n in clean.items()]):
            for k in range(0, len(part), 100_000):
                stems, contexts, n = zip(*part[k : k + 100_000])
                signed = [None if c is None else c - 2**63 for c in contexts]
                yield pa.RecordBatch.from_arrays([pa.array([s - 2**63 for s in stems], pa.int64()), pa.array(signed, pa.int64()), pa.array(n, pa.int64())],
                                                 names=["stem", "context", "clean"])

    totals = labelled.groupBy("toxic").count().collect()
    n = {row["toxic"]: row["count"] for row in totals}
    found = (
        labelled.select("text", "toxic").mapInArrow(counted, "stem long, context long, clean long")
        .groupBy("stem").agg(F.count_distinct("context").alias("contexts"), F.sum("clean").alias("clean"))
        .where((F.col("contexts") >= min_contexts) & (F.col("contexts") * n.get(0, 0) >= min_odds * (F.col("clean") + 0.5) * n.get(1, 0)))
    )
    return np.sort(np.array([r["stem"] + 2**63 for r in found.select("stem").collect()], np.uint64))


def text_features(text: str | None, lexicon: np.ndarray) -> tuple[float, ...]:
    """The ``FEATURES`` of a whole text; all 0 if it has no words."""
    octets, starts, codes = word_stems(text)
    n = len(starts)
    if not n:
        return (0.0,) * len(FEATURES)
    toxic = np.zeros(n, bool)
    if len(lexicon):
        for length in STEMS:
            stems = stem(codes, length)
            toxic |= lexicon[np.minimum(np.searchsorted(lexicon, stems), len(lexicon) - 1)] == stems
    you = np.isin(codes, SECOND_PERSON_CODES)
    hits, yous = np.flatnonzero(toxic), np.flatnonzero(you)
    near = 0.0
    if len(hits) and len(yous):
        at = np.searchsorted(yous, hits)
        near = float((np.minimum(np.abs(yous[np.minimum(at, len(yous) - 1)] - hits), np.abs(yous[np.maximum(at - 1, 0)] - hits)) <= 5).mean())
    raw = np.frombuffer(text.encode(), np.uint8)
    letters = (octets[:-8] >= 97) & (octets[:-8] <= 122)
    marks = (octets[:-8] > 32) & (octets[:-8] < 128) & ~letters & ~((octets[:-8] >= 48) & (octets[:-8] <= 57))
    hidden = ~letters[1:-1] & (octets[1:-9] > 32) & (octets[1:-9] < 128) & letters[:-2] & letters[2:]
    return (float(len(hits)), len(hits) / n, float(len(np.unique(codes[hits]))), near, len(yous) / n,
            float(np.count_nonzero((raw >= 65) & (raw <= 90)) / max(1, np.count_nonzero(letters))), float(marks.mean()), float(hidden.sum() / n), float(np.log1p(n)))


SECOND_PERSON_CODES = np.array([word_stems(w)[2][0] for w in SECOND_PERSON], np.uint64)


def features(text: Column | str, lexicon: np.ndarray) -> Column:
    """The features of a text as a struct column."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t, lexicon) for t in texts], columns=list(FEATURES))

    return measure(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 12_000) -> ToxicityModel:
    """Learn from the rows of ``docs`` (``doc_id, text``) that ``labels`` marks as toxic (1) or not (0).

    About ``documents`` of them are used, chosen by a hash of the doc_id, which bounds
    the cost of training at any size of the corpus. A fifth of them only calibrates.
    With labels of one kind only, every text gets the rate of toxic ones as its score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    n = known.count()
    draw = F.expr("pmod(xxhash64(doc_id), 1000000)")
    chosen = known.where(draw < int(min(1.0, documents / max(n, 1)) * 1_000_000)).dropDuplicates(["doc_id"])
    sample = checkpointed(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                          .withColumn("calibrates", F.expr("pmod(xxhash64(doc_id, 1), 5) = 0")))
    rate = sample.agg(F.avg("toxic")).first()[0]
    if rate in (None, 0.0, 1.0):
        return ToxicityModel(np.empty(0, np.uint64), None, None, rate or 0.0)
    lexicon = learn_lexicon(sample.where("not calibrates"))
    measured = checkpointed(
        sample.select("toxic", "calibrates", features("text", lexicon).alias("f"))
        .select(F.col("toxic").cast("double").alias("label"), "calibrates", "f.*").coalesce(4))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured)
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=3).fit(vectors.where("not calibrates"))
    held = trees.transform(vectors.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held) if held.limit(1).count() else None
    return ToxicityModel(lexicon, trees, calibration, rate)


def with_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, a probability) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored as texts without words. ``docs`` may have no
    columns named like the features or the model's outputs.
    """
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(model.base_rate))
    else:
        measured = docs.withColumn("_f", features("text", model.lexicon)).select(*docs.columns, "_f.*")
        scored = model.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured))
        scored = scored.withColumn("raw", vector_to_array("probability")[1]).drop("prediction")
        if model.calibration is None:
            scored = scored.withColumn("score", F.col("raw"))
        else:
            scored = model.calibration.transform(scored).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")))
    return scored.select(*docs.columns, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
