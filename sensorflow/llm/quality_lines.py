"""Document quality from a labelling of lines as content or boilerplate.

A linear-chain conditional random field scores every line by features of its own
and by the label of the line before. Viterbi decoding finds the best labels of
all lines together, and the share of content characters decides on the document.
The model is trained on documents of known quality and on mixtures of them: good
documents into which a run of lines of a junk one is put. Lines take the label of the
document they come from, and what junk and good documents have in common cancels out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import rolling_hashes

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of the windows whose repetition counts.
WINDOW = 8
FEATURES = ("bias", "one word", "short", "long", "symbols", "many symbols", "bars", "exclamations", "capitals", "digits",
            "repeated words", "mostly repeated", "earlier line", "ends a sentence")


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for content, and log-odds of a change and of the start (content positive)."""

    weights: np.ndarray
    transitions: np.ndarray


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and number of characters of every line that has a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        n = len(line)
        if not words:
            continue
        symbols = sum(map(line.count, SYMBOLS))
        repeated = len(words) - len(set(words))
        rows.append((
            1, len(words) == 1, n < 40, n > 200, 10 * symbols > len(words), 2 * symbols > len(words), "|" in line,
            4 * line.count("!") > len(words), line.isupper(), sum(map(line.count, "0123456789")) * 5 > n,
            3 * repeated > len(words), 3 * repeated > 2 * len(words), line in seen, line.rstrip().endswith((".", "?", "!", "…", "。")),
        ))
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(FEATURES)), np.array(sizes, np.int64)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best labels (1: content) given the content score of each line and ``transitions[from, to]``."""
    (t00, t01), (t10, t11) = transitions.tolist()
    junk, content, back = 0.0, 0.0, []
    for score in scores.tolist():
        to_junk, to_content = content + t10 > junk + t00, content + t11 >= junk + t01
        back.append((to_junk, to_content))
        junk, content = (content + t10 if to_junk else junk + t00), score + (content + t11 if to_content else junk + t01)
    label, labels = content >= junk, []
    for pair in reversed(back):
        labels.append(label)
        label = pair[label]
    return np.array(labels[::-1], bool)


def mixtures(documents: list[tuple[str, int]], longest: int = 8, seed: int = 5) -> list[tuple[str, list[int]]]:
    """Every good document (quality 1) with a run of up to ``longest`` lines of a junk one put in, and the label of each line."""
    draw = np.random.default_rng(seed)
    junk = [[line for line in text.split("\n") if line.split()] for text, quality in documents if quality == 0]
    junk = [lines for lines in junk if lines]
    mixed = []
    for text, quality in documents:
        good = [line for line in text.split("\n") if line.split()]
        if quality == 1 and good and junk:
            other = junk[draw.integers(len(junk))]
            first, at = draw.integers(len(other)), draw.integers(len(good) + 1)
            planted = other[first : first + draw.integers(1, longest + 1)]
            mixed.append(("\n".join(good[:at] + planted + good[at:]), [1] * at + [0] * len(planted) + [1] * (len(good) - at)))
    return mixed


def train_lines(documents: list[tuple[str, int]], lines: int = 40, steps: int = 150) -> LineModel:
    """Fit the field to ``(text, quality)`` pairs and their ``mixtures`` by gradient ascent on the likelihood.

    Documents are cut into runs of ``lines`` lines, which are treated alike side by side.
    """
    if len({quality for text, quality in documents if text.split()}) < 2:
        return LineModel(np.eye(1, len(FEATURES))[0], np.zeros((2, 2)))
    runs, labels = [], []
    for text, known in [*documents, *mixtures(documents)]:
        features, _ = line_features(text)
        marks = known if isinstance(known, list) else [known] * len(features)
        for k in range(0, len(features), lines):
            runs.append(features[k : k + lines])
            labels.append(marks[k : k + lines])
    x, y = np.zeros((len(runs), lines, len(FEATURES))), np.zeros((len(runs), lines))
    for i, (run, marks) in enumerate(zip(runs, labels)):
        x[i, : len(run)], y[i, : len(run)] = run, marks
    there = np.arange(lines) < np.array([len(r) for r in runs])[:, None]
    junk = ((y == 0) & there).any(axis=1)
    balance = np.where(junk, 0.5 / junk.mean(), 0.5 / (1 - junk.mean()))
    weights, transitions = np.zeros(len(FEATURES)), np.zeros((2, 2))
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(transitions)
    total = (balance * there.sum(1)).sum()
    for _ in range(steps):
        scores = np.stack([np.zeros(there.shape), x @ weights], axis=2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for k in range(1, lines):
            now = np.logaddexp(forward[:, k - 1, :1] + transitions[0], forward[:, k - 1, 1:] + transitions[1]) + scores[:, k]
            forward[:, k] = np.where(there[:, k, None], now, forward[:, k - 1])
            j = lines - k
            after = (scores[:, j] + backward[:, j])[:, None, :] + transitions
            backward[:, j - 1] = np.where(there[:, j, None], np.logaddexp(after[:, :, 0], after[:, :, 1]), 0)
        norm = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - norm) * there
        slope_w = np.einsum("nl,nlf->f", balance[:, None] * (y * there - content), x) / total - 0.001 * weights
        slope_t = np.zeros((2, 2))
        both = there[:, 1:]
        for a in (0, 1):
            for b in (0, 1):
                expected = np.exp(forward[:, :-1, a] + transitions[a, b] + scores[:, 1:, b] + backward[:, 1:, b] - norm) * both
                slope_t[a, b] = (balance[:, None] * (((y[:, :-1] == a) & (y[:, 1:] == b)) * both - expected)).sum() / total
        speed_w, speed_t = 0.9 * speed_w + slope_w, 0.9 * speed_t + slope_t - 0.01 * transitions
        weights, transitions = weights + 0.5 * speed_w, transitions + 0.5 * speed_t
    return LineModel(weights, transitions)


def learn_lines(docs: DataFrame, labels: DataFrame, documents: int = 3_000) -> LineModel:
    """Train on about ``documents`` rows of ``docs`` that have a ``quality`` (0 or 1) in ``labels``.

    They are chosen by a hash of the doc_id, half of them of either quality, which
    bounds the cost of training at any size of the corpus.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = F.lit(0)
    for row in known.groupBy("quality").count().collect():
        share = F.when(F.col("quality") == row["quality"], int(min(1.0, documents / 2 / row["count"]) * 1_000_000)).otherwise(share)
    chosen = known.where(F.expr("pmod(xxhash64(doc_id), 1000000)") < share).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "quality").collect()
    return train_lines([(r["text"], r["quality"]) for r in rows])


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    text = text or ""
    words = text.encode().split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated = 0
    if n > WINDOW:
        windows = rolling_hashes(np.fromiter(map(hash, words), np.int64, n).view(np.uint64), WINDOW)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            starts = np.zeros(n + 1, np.int64)
            twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            starts[twice] += 1
            starts[twice + WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(starts)))
    return n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def quality(text: Column | str, model: LineModel, min_content: float = 0.5) -> Column:
    """Quality of whole texts as a struct column.

    It has the ``measures``, ``base_failed`` (fewer than 20 words, or over 30% of them
    in repeated windows), ``content`` (share of the characters in content lines) and
    ``kept``: not failed, and a share of at least ``min_content``. A null text is an
    empty one, which fails.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = measures(text)
            failed = found[0] < 20 or 100 * found[4] > 30 * found[0]
            features, sizes = line_features(text or "")
            content = float(sizes[viterbi(features @ model.weights, model.transitions)].sum() / sizes.sum()) if len(sizes) else 0.0
            rows.append((*found, failed, content, not failed and content >= min_content))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content", "kept"])

    return judge(text)
