"""What several operators of this package share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpoint_root

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Later reads start from those files, so the loss of an executor costs no
    recomputation of the steps before.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast of ``df`` if it has at most ``max_rows`` (narrow) rows.

    Above that, Spark plans a shuffled join, whose skewed partitions adaptive
    execution splits.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive 64-bit units (none if there are fewer)."""
    n = len(units) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + units[k : k + n]
    return mix64(out)
