"""Data placement: where rows sit, not what they contain.

Every function returns the rows unchanged plus a ``partition`` column naming
the partition that physically holds the row (``spark_partition_id()`` read
after the placement), so the placement can be checked and later stages can
rely on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", F.spark_partition_id())


def place_by(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Put each row in the partition ``partition`` (an int in ``0..n-1``) names.

    ``repartitionById`` uses the value as the partition index directly, where
    ``repartition(n, col)`` would hash it.
    """
    return _tag(df.withColumn("_pid", partition.cast("int")).repartitionById(n, "_pid").drop("_pid"))


def custom_partition(df: DataFrame, rules: dict[str, int] | None = None, default: int = 2,
                     key: str = "id") -> DataFrame:
    """Place rows by exact key match: ``source_1`` to 0, ``source_2`` to 1, others to 2."""
    rules = rules or {"source_1": 0, "source_2": 1}
    expr = F.lit(default)
    for value, part in reversed(list(rules.items())):
        expr = F.when(F.col(key) == F.lit(value), F.lit(part)).otherwise(expr)
    n = max([default, *rules.values()]) + 1
    return place_by(df, n, expr)


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of content."""
    return _tag(df.repartition(n))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Change the partition count moving rows only between neighbouring partitions.

    Shrinking merges whole input partitions (``coalesce``, no shuffle);
    growing cannot avoid a shuffle and spreads rows round-robin.
    """
    current = df.rdd.getNumPartitions()
    return _tag(df.coalesce(n) if n <= current else df.repartition(n))


def random_placement(df: DataFrame, n: int, seed: int = 0, order: str = "seq") -> DataFrame:
    """Pseudo-random partition, a pure function of ``(seed, order)``: reruns place rows identically."""
    return place_by(df, n, F.pmod(F.xxhash64(F.lit(seed), F.col(order)), F.lit(n)))


def broadcast_copies(df: DataFrame, n: int) -> DataFrame:
    """One copy of every row in each of the ``n`` partitions."""
    copies = df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return place_by(copies, n, F.col("_copy")).drop("_copy")


def hash_by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """All rows of a key in one of ``n`` partitions (null keys together)."""
    return _tag(df.repartition(n, F.col(key)))


def single_partition(df: DataFrame) -> DataFrame:
    """Everything in one partition, 0."""
    return _tag(df.repartition(1))


def map_with_lifecycle(df: DataFrame, parallelism: int,
                       setup: Callable[[int], object] | None = None,
                       teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Run a per-task function with setup and teardown, tagging rows with the task index.

    Rows are dealt round-robin to ``parallelism`` tasks.  In each task
    ``setup(task_index)`` runs once before the first row and ``teardown``
    once after the last, even when the task fails; each row gets
    ``subtask``, the index of the task that handled it.  Batches cross into
    Python through Arrow.
    """
    def run(batches):
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        resource = setup(index) if setup else None
        try:
            for pdf in batches:
                pdf["subtask"] = index
                yield pdf
        finally:
            if teardown:
                teardown(resource)

    schema = T.StructType(df.schema.fields + [T.StructField("subtask", T.IntegerType(), False)])
    return df.repartition(parallelism).mapInPandas(run, schema)
