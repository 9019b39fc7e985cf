"""Incremental ingest: newly landed lines or topic records into readings and quarantine.

One streaming query reads each new file (or topic offset range) once.  Every
micro-batch is parsed once, persisted, and written to both tables from that
copy.  Each write goes to a folder named by the micro-batch id and replaces
it, so a micro-batch replayed after a failure rewrites the same files instead
of adding copies; the query checkpoint records the source position, so a
restart resumes after the last committed micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from sensorflow.sources.lines import accepted, parse_lines, rejected
from sensorflow.sources.topic import parse_topic
from sensorflow.functions.fields import select_where
from pyspark.sql import functions as F

TOPIC_READING_COLUMNS = ["partition", "offset", "key", "broker_time", "id", "timestamp", "temperature"]


def _write_both(good: DataFrame, bad: DataFrame, readings_path: str, quarantine_path: str,
                batch_id: int) -> None:
    part = f"batch_id={batch_id}"
    good.write.mode("overwrite").parquet(os.path.join(readings_path, part))
    bad.write.mode("overwrite").parquet(os.path.join(quarantine_path, part))


def line_ingest_batch(readings_path: str, quarantine_path: str, fail_on_bad: bool = False):
    """``foreachBatch`` function: parse a batch of lines once and write both tables."""
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, fail_on_bad=fail_on_bad).persist()
        try:
            _write_both(accepted(parsed), rejected(parsed), readings_path, quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return run


def topic_ingest_batch(readings_path: str, quarantine_path: str, topic: str = "sensor"):
    """``foreachBatch`` function for topic records: accepted readings with their
    partition and offset, and rejects (``partition, offset, reason``)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_topic(batch, topic).persist()
        try:
            good = select_where(parsed, F.col("reason").isNull(), TOPIC_READING_COLUMNS)
            bad = select_where(parsed, F.col("reason").isNotNull(), ["partition", "offset", "reason"])
            _write_both(good, bad, readings_path, quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return run


def start_ingest(stream: DataFrame, batch_fn, checkpoint: str, trigger: dict | None = None):
    """Start an ingest query; ``trigger`` defaults to processing what is available."""
    return (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
