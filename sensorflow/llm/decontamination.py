"""Benchmark passages inside documents, by q-gram filtering and banded alignment.

A passage of m characters with at most e edits still shares m - q + 1 - q * e of
its q-grams with the text, all of them near one diagonal (position in the text
less position in the passage). Shared q-grams are counted in overlapping bands
of diagonals; bands that reach the bound are verified by alignment. Passages
shorter than a q-gram are sought exactly, at the edges of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpointed

#: Characters of a q-gram: two overlapping groups of 8 bytes.
Q = 12
#: Bits of the table that sorts out most q-grams of a text.
TABLE_BITS = 22
#: Characters of a text, and q-grams it shares with passages, that are held at once.
SLICE = 1 << 20


@dataclass(frozen=True)
class Passages:
    """Passages and their q-grams: sorted ``grams`` with the passage and the position of each.

    ``short`` has the places of those without a q-gram, by length and text.
    """

    ids: np.ndarray
    texts: list[bytes]
    lengths: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    table: np.ndarray
    short: dict[int, dict[bytes, list[int]]]


#: A-Z are lower-cased, and white space counts as a space.
PLAIN = bytes(32 if chr(c) in "\t\n\v\f\r" else ord(chr(c).lower()) if c < 128 else c for c in range(256))


def characters(text: str | None) -> bytes:
    """A text as plain UTF-8; each byte counts as a character."""
    return (text or "").encode().translate(PLAIN)


def qgrams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position of a text."""
    n = len(text) - 7
    if n <= Q - 8:
        return np.empty(0, np.uint64)
    eights = np.empty(n, np.uint64)
    for k in range(min(8, n)):
        eights[k::8] = np.frombuffer(text, "<u8", count=(len(text) - k) // 8, offset=k)
    return eights[: n - Q + 8] * np.uint64(0x9E3779B97F4A7C15) ^ eights[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)


def slots(grams: np.ndarray) -> np.ndarray:
    return grams * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - TABLE_BITS)


def index_passages(rows: list[tuple[int, str]], edit_share: float) -> Passages:
    """Index passages for search with up to ``edit_share`` of their length in edits."""
    rows = [(i, t) for i, t in ((i, characters(t).strip()) for i, t in rows) if t]
    short: dict[int, dict[bytes, list[int]]] = {}
    for k, (_, text) in enumerate(rows):
        if len(text) < Q:
            short.setdefault(len(text), {}).setdefault(text, []).append(k)
    each = [qgrams(t) for _, t in rows]
    sizes = np.array([len(g) for g in each], np.int64)
    grams = np.concatenate([np.empty(0, np.uint64), *each])
    order = np.argsort(grams, kind="stable")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[slots(grams)] = True
    lengths = np.array([len(t) for _, t in rows], np.int64)
    return Passages(
        np.array([i for i, _ in rows], np.int64), [t for _, t in rows], lengths, np.minimum((lengths * edit_share).astype(np.int64), (lengths - Q) // Q),
        grams[order], np.repeat(np.arange(len(rows)), sizes)[order],
        np.concatenate([np.empty(0, np.int64), *(np.arange(n) for n in sizes)])[order], table, short)


def passage_blocks(benchmark: DataFrame, edit_share: float = 0.05, block_chars: int = 8_000_000) -> Iterator[Passages]:
    """Indexes over all passages of ``benchmark`` (``item_id, text``), for ``passages_in``, one after the other.

    Every block holds about ``block_chars`` characters, which bounds what the driver and
    a task hold of the benchmark; a larger benchmark takes more passes over the
    documents. Null and empty passages are not sought.
    """
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // block_chars + 1
    rows = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    for k in range(n):
        yield index_passages([tuple(r) for r in rows.where(F.expr(f"pmod(xxhash64(item_id, text), {n})") == k).collect()], edit_share)


def alignment(passage: bytes, text: bytes, low: int, high: int) -> int:
    """Fewest edits that turn ``passage`` into a part of ``text`` on the diagonals ``low`` to ``high``."""
    width = high - low + 1
    around = np.full(len(passage) + width, 255, np.uint8)  # 255 is in no UTF-8 text
    start, end = max(0, low), min(len(text), low + len(around))
    around[start - low : max(start, end) - low] = np.frombuffer(text, np.uint8)[start:end]
    slope = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, character in enumerate(passage):
        now = costs + (around[i : i + width] != character)
        np.minimum(now[:-1], costs[1:] + 1, out=now[:-1])
        costs = np.minimum.accumulate(now - slope) + slope
    return int(costs.min())


def short_passages_in(plain: bytes, sought: Passages) -> Iterator[int]:
    """The passages shorter than a q-gram that stand in a text with no ASCII letter or digit cut off from them."""
    if not sought.short:
        return
    octets = np.frombuffer(b" " + plain + b" ", np.uint8)
    inside = ((octets >= 97) & (octets <= 122)) | ((octets >= 48) & (octets <= 57))
    edge = ~(inside[:-1] & inside[1:])  # edge[k]: a word may start at, or end before, position k
    for length, passages in sought.short.items():
        at = np.flatnonzero(edge[: len(plain) - length + 1] & edge[length:]) if len(plain) >= length else ()
        for found in {part for k in at if (part := plain[k : k + length]) in passages}:
            yield from passages[found]


def shared_qgrams(plain: bytes, sought: Passages) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The q-grams that a text shares with passages: owner and diagonal of each, about ``SLICE`` at a time.

    Each part begins with the position in the text up to which all were given before.
    """
    for start in range(0, len(plain) - Q + 1, SLICE):
        grams = qgrams(plain[start : start + SLICE + Q - 1])
        at = np.flatnonzero(sought.table[slots(grams)])
        first = np.searchsorted(sought.grams, grams[at])
        hits = np.searchsorted(sought.grams, grams[at], side="right") - first
        total = np.cumsum(hits)
        begin = 0
        while begin < len(at) and total[-1]:
            end = max(begin + 1, int(np.searchsorted(total, total[begin] - hits[begin] + SLICE, side="right")))
            some = hits[begin:end]
            entries = np.repeat(first[begin:end] - np.cumsum(some) + some, some) + np.arange(some.sum())
            yield start + int(at[begin]), sought.owners[entries], np.repeat(at[begin:end] + start, some) - sought.positions[entries]
            begin = end


def full_bands(plain: bytes, sought: Passages) -> Iterator[tuple[int, int]]:
    """Passage and band of diagonals wherever a text shares enough q-grams with a passage.

    Band b holds the diagonals from b * (e + 1) to (b + 2) * (e + 1) - 1, so any e + 1
    neighbours lie in one band. Bands that the text has passed are given and forgotten.
    """
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def full(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        owner = keys >> 40
        enough = keys[counts >= sought.lengths[owner] - Q + 1 - Q * sought.edits[owner]]
        yield from zip((enough >> 40).tolist(), ((enough & ((1 << 40) - 1)) - (1 << 39)).tolist())

    for position, owners, diagonals in shared_qgrams(plain, sought):
        if len(keys):
            owner, band = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 39)
            passed = (band + 2) * (sought.edits[owner] + 1) + sought.lengths[owner] <= position
            yield from full(keys[passed], counts[passed])
            keys, counts = keys[~passed], counts[~passed]
        bands = diagonals // (sought.edits[owners] + 1)
        new, found = np.unique(np.concatenate([bands, bands - 1]) + (np.tile(owners, 2) << 40) + (1 << 39), return_counts=True)
        if len(keys):
            both, places = np.unique(np.concatenate([keys, new]), return_inverse=True)
            new, found = both, np.bincount(places, np.concatenate([counts, found])).astype(np.int64)
        keys, counts = new, found
    if len(keys):
        yield from full(keys, counts)


def passages_in(text: str | None, sought: Passages) -> dict[int, int]:
    """The passages found in a text: position in ``sought`` and number of edits."""
    plain = characters(text)
    found = dict.fromkeys(short_passages_in(plain, sought), 0)
    for owner, band in full_bands(plain, sought):
        if found.get(owner) == 0:
            continue
        e, passage = int(sought.edits[owner]), sought.texts[owner]
        low = band * (e + 1)
        if plain.find(passage, max(0, low), max(0, low + 2 * (e + 1) + len(passage))) >= 0:
            found[owner] = 0
        elif (cost := alignment(passage, plain, low - e, low + 3 * e + 1)) <= e:
            found[owner] = min(cost, found.get(owner, cost))
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = 8_000_000) -> DataFrame:
    """The benchmark passages that documents contain: ``doc_id, item_id, edits``, one row for each pair.

    Null and empty texts contain none. Rows that repeat a doc_id are searched
    each; a null doc_id is returned as such. Other columns are ignored.
    """

    def leaks(block: Passages) -> DataFrame:
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), int(block.ids[k]), edits)
                        for doc_id, text in zip(batch["doc_id"], batch["text"]) for k, edits in passages_in(text.as_py(), block).items()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                                 names=["doc_id", "item_id", "edits"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, "doc_id long, item_id long, edits long")

    return reduce(DataFrame.unionAll, map(leaks, passage_blocks(benchmark, block_chars=block_chars)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark passage; all columns stay.

    If the benchmark has several blocks, the documents kept after each are written to the
    checkpoint folder, so that no task holds two blocks.
    """

    def clean(block: Passages) -> Column:
        @F.pandas_udf("boolean")
        def without_passage(texts: pd.Series) -> pd.Series:
            return pd.Series([not passages_in(t, block) for t in texts], dtype=bool)

        return without_passage("text")

    kept = None
    for block in passage_blocks(benchmark, block_chars=block_chars):
        kept = (docs if kept is None else checkpointed(kept)).where(clean(block))
    return kept
