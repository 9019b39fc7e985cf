"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language by rank. A document's
own most frequent n-grams are compared with each profile by the sum of their
out-of-place distances: how far an n-gram's rank in the document lies from its
rank in the profile, or the profile's length if it isn't there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: n-grams have up to three characters, of 21 bits each.
LONGEST = 3
UNDETERMINED = "und"


@dataclass(frozen=True)
class Profiles:
    """Ranked n-grams of each language: all distinct ``grams``, sorted, and their rank by language.

    ``ranks`` has one row per language; n-grams that a profile lacks have its length as rank.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    length: int


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_grams(text: str | None) -> np.ndarray:
    """All n-grams of a text's lower-cased words, as integers; an edge of a word counts as a character."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    points = np.where(_letters()[points], points, 0).astype(np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != 0]
    return np.concatenate([points[points != 0], pairs, triples]) if len(points) > 2 else np.empty(0, np.int64)


def ranked(grams: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams, ties in the order of their characters."""
    grams = np.sort(grams)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(starts, len(grams)))
    if len(counts) > length:  # all that reach the count of the last place compete for it
        starts, counts = (x[counts >= np.partition(counts, -length)[-length]] for x in (starts, counts))
    return grams[starts[np.argsort(-counts, kind="stable")[:length]]]


def learn_profiles(labelled: DataFrame, length: int = 400, docs_per_language: int = 2_000, max_languages: int = 1_000) -> Profiles:
    """Profiles from ``labelled`` (``doc_id, text, lang``), one for each language.

    About ``docs_per_language`` documents of each language are read, chosen by a
    hash of their doc_id; this bounds the cost of learning whatever the size of
    the corpus. Rows without text or language teach nothing. More than
    ``max_languages`` distinct labels are taken for an error.
    """
    counts = labelled.where("lang is not null and text is not null").groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    chosen = F.lit(False)
    for row in counts:
        share = int(min(1.0, docs_per_language / row["count"]) * 1_000_000)
        chosen = chosen | ((F.col("lang") == row["lang"]) & (F.expr("pmod(xxhash64(doc_id), 1000000)") < share))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                texts = batch["text"].filter(pa.array(langs == lang, pa.bool_())).to_pylist()
                grams, n = np.unique(np.concatenate([text_grams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        labelled.where(chosen).where("text is not null").select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < length).toPandas()
    )
    languages = tuple(sorted(set(top["lang"])))
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams)), length, np.int32)
    ranks[[languages.index(x) for x in top["lang"]], np.searchsorted(grams, top["gram"])] = top["rank"]
    return Profiles(languages, grams, ranks, length)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile lies nearest, and 1 less its share of the largest possible distance.

    Equally near languages are taken in alphabetical order. Without letters (or
    without profiles) the answer is ``und`` and 0.
    """
    grams = text_grams(text)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    grams = ranked(grams, profiles.length)
    at = np.searchsorted(profiles.grams, grams)
    at[at == len(profiles.grams)] = 0
    known = profiles.grams[at] == grams
    apart = np.abs(profiles.ranks[:, at[known]] - np.flatnonzero(known))
    apart[profiles.ranks[:, at[known]] == profiles.length] = profiles.length
    distances = apart.sum(axis=1) + profiles.length * np.count_nonzero(~known)
    best = int(np.argmin(distances))
    return profiles.languages[best], float(1 - distances[best] / (profiles.length * len(grams)))


def language(text: Column | str, profiles: Profiles) -> Column:
    """Column ``struct<lang_pred, score>`` of the whole text's language; see ``nearest_language``."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest_language(t, profiles) for t in texts], columns=["lang_pred", "score"])

    return identify(text)


def in_known_language(docs: DataFrame, profiles: Profiles, min_score: float = 0.15) -> DataFrame:
    """``docs`` whose text is in one of the languages learned, with all of their columns.

    Rows whose text is null, has no letters, or is far from every profile go.
    """
    found = language("text", profiles)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
