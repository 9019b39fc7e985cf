"""State of a stream by key, kept as files that micro-batches add to.

A micro-batch writes only what it changes, to a folder of its own, and replaces that
folder if it runs again after a failure.  Readers fold all changes of a key together.
Every so often the whole state is written too, so that a micro-batch reads no more
than that and the changes since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class StateTable:
    """Rows of ``schema`` in ``folder``; ``fold`` reduces the rows of each key.

    ``fold`` gets changes of any number of micro-batches, also already folded ones, and
    must return the same columns.  Micro-batches are numbered from 0 without gaps.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, fold: Callable[[DataFrame], DataFrame], whole_every: int = 20):
        self.spark, self.folder, self.schema, self.fold, self.whole_every = spark, folder, schema, fold, whole_every

    def _read(self, whole: int, until: int) -> DataFrame:
        """The state after the micro-batches before ``until``, from the whole state of ``whole`` on."""
        paths = [f"{self.folder}/whole/batch_id={whole}"] if whole >= 0 else []
        paths += [f"{self.folder}/changes/batch_id={k}" for k in range(whole + 1, until)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.fold(self.spark.read.schema(self.schema).parquet(*paths))

    def before(self, batch_id: int) -> DataFrame:
        """The state that micro-batch ``batch_id`` starts from."""
        return self._read(batch_id // self.whole_every * self.whole_every - 1, batch_id)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write what micro-batch ``batch_id`` changes."""
        changes.write.mode("overwrite").parquet(f"{self.folder}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.whole_every == 0:
            state = self._read(batch_id - self.whole_every, batch_id + 1)
            state.write.mode("overwrite").parquet(f"{self.folder}/whole/batch_id={batch_id}")

    def latest(self) -> DataFrame:
        """The state after all micro-batches."""
        return self.fold(self.spark.read.schema(self.schema).parquet(f"{self.folder}/changes"))
