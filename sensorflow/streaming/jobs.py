"""Long-running stream jobs: the live forms of the batch-checked queries.

Each returns the started ``StreamingQuery``.  Sources, parsing and state are
the tested library functions; only the trigger and the sink differ from the
bounded runs the tests use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.fields import select_where
from sensorflow.sinks.topic import reading_payloads
from sensorflow.sources.lines import accepted, parse_lines
from sensorflow.sources.topic import parse_topic
from sensorflow.streaming.ingest import start_ingest
from sensorflow.streaming.runs import start_to_files

CHECKPOINT_INTERVAL = "300 milliseconds"
MESSAGE = "partition int, offset bigint, value string"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def checkpointed_readings(lines: DataFrame, output: str, checkpoint: str,
                          interval: str = CHECKPOINT_INTERVAL):
    """Parse streamed sensor lines into readings, committing every ``interval``.

    The file sink and the checkpoint make delivery exactly-once: after a stop
    the query resumes from the last committed micro-batch, and a micro-batch
    replayed after a failure is not written twice.
    """
    readings = accepted(parse_lines(lines), ["seq", "id", "timestamp", "temperature"])
    return start_to_files(readings, output, checkpoint, trigger={"processingTime": interval})


def republish_batch(send: Callable[[DataFrame, int], None], folder: str, source_topic: str = "sensor"):
    """``foreachBatch`` function: parse topic records, publish the readings' text, quarantine the rest.

    The messages of a micro-batch (``partition, offset, value``) are written to ``outbox`` first and
    ``send`` gets them from there, with the number of the micro-batch.  Once it returns the
    batch is entered in ``sent``, so one that runs again is not published twice; only a
    stop between sending and entering can repeat it, with the same messages and number.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch_id={batch_id}"
        parsed = parse_topic(batch, source_topic).persist()
        try:
            good = select_where(parsed, F.col("reason").isNull(),
                                ["partition", "offset", "id", "timestamp", "temperature"])
            reading_payloads(good).write.mode("overwrite").parquet(f"{folder}/outbox/{part}")
            bad = select_where(parsed, F.col("reason").isNotNull(), ["partition", "offset", "reason"])
            bad.write.mode("overwrite").parquet(f"{folder}/quarantine/{part}")
        finally:
            parsed.unpersist()
        if not exists(spark, f"{folder}/sent/{part}"):
            send(spark.read.schema(MESSAGE).parquet(f"{folder}/outbox/{part}"), batch_id)
            spark.range(1).write.parquet(f"{folder}/sent/{part}")

    return run


def topic_writer(servers: str, topic: str = "sinktest") -> Callable[[DataFrame, int], None]:
    """Sends messages to a topic, without a key.  Needs the Kafka connector."""
    def send(messages: DataFrame, batch_id: int) -> None:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())

    return send


def file_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """Writes the messages of each micro-batch to a part of ``folder``; one that is sent again is replaced."""
    def send(messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return send


def topic_to_topic(records: DataFrame, send: Callable[[DataFrame, int], None], folder: str, trigger: dict | None = None,
                   source_topic: str = "sensor"):
    """Start republishing the readings of the stream ``records`` through ``send``.

    ``folder`` keeps the consumed offsets, the outbox and the quarantine, so a restart
    resumes after the last finished micro-batch.  The trigger defaults to what is
    available; ``{"processingTime": "300 milliseconds"}`` makes a live job.
    """
    return start_ingest(records, republish_batch(send, folder, source_topic), f"{folder}/checkpoint", trigger)
