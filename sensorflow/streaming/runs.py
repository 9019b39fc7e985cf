"""Running streaming queries to completion and reading their output.

``run_to_table`` starts a query with a checkpoint under the session's shared
checkpoint folder, processes everything available (``availableNow``) and
returns the sink's contents as a batch DataFrame.  The Parquet file sink is
exactly-once: it records committed micro-batches next to the data, so a
replayed micro-batch after a restart is not written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from sensorflow.session import new_run_dir


class state_partitions:
    """Context manager fixing the shuffle partitions of queries started inside it.

    A stateful query keeps the partition count of its first checkpoint for
    ever (one state store per partition), so it is chosen on purpose rather
    than inherited: by default the cluster's parallelism.  The session
    setting is restored on exit; queries already started keep theirs.
    """

    def __init__(self, spark, n: int | None = None):
        self.spark = spark
        self.n = n

    def __enter__(self):
        key = "spark.sql.shuffle.partitions"
        self.before = self.spark.conf.get(key)
        n = self.n
        if n is None:
            try:
                n = self.spark.sparkContext.defaultParallelism
            except Exception:
                n = int(self.before)
        self.spark.conf.set(key, str(n))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.before)
        return False


def start_to_files(stream: DataFrame, output: str, checkpoint: str, output_mode: str = "append",
                   trigger: dict | None = None, partition_by: list[str] | None = None):
    """Start ``stream`` writing Parquet files to ``output`` with ``checkpoint``.

    ``trigger`` defaults to ``availableNow``; pass ``{"processingTime": "300
    milliseconds"}`` for a live job that commits every 300 ms.
    """
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", output).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def await_query(query, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; fail on errors, or after ``timeout_s`` seconds if given."""
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def run_to_table(stream: DataFrame, label: str, output_mode: str = "append",
                 run_dir: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """Process all available input of ``stream`` and return what the sink holds.

    ``run_dir`` (default: a fresh folder under the checkpoint root) receives
    ``out/`` and ``checkpoint/``; passing the same folder again resumes the
    query from its checkpoint.
    """
    spark = stream.sparkSession
    base = run_dir or new_run_dir(spark, label)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    with state_partitions(spark):
        query = start_to_files(stream, out, ckpt, output_mode)
    await_query(query, timeout_s)
    return spark.read.schema(stream.schema).parquet(out)


def run_until_caught_up(stream: DataFrame, label: str, run_dir: str | None = None,
                        interval: str = "200 milliseconds", timeout_s: float | None = None) -> DataFrame:
    """Like ``run_to_table`` for queries with processing-time timers.

    Such queries keep running timer-only micro-batches, so ``availableNow``
    never ends and ``processAllAvailable`` never returns.  This runs on a
    processing-time trigger and stops once a micro-batch has completed with no
    new input and no data waiting.
    """
    import time

    spark = stream.sparkSession
    base = run_dir or new_run_dir(spark, label)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    with state_partitions(spark):
        query = start_to_files(stream, out, ckpt, "append", trigger={"processingTime": interval})
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while True:
            if query.exception() is not None:
                raise query.exception()
            progress = query.lastProgress
            if (progress is not None and progress.get("numInputRows", 0) == 0
                    and not query.status.get("isDataAvailable", True)):
                break
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"streaming query did not catch up within {timeout_s} s")
            time.sleep(0.2)
    finally:
        query.stop()
    return spark.read.schema(stream.schema).parquet(out)
