"""Message-topic outputs: readings as text lines, keyed by sensor id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import valid_reading
from sensorflow.functions.text import reading_line, reading_text


def messages(records: DataFrame, topic: str, keyed: bool = True) -> DataFrame:
    """``seq, key, value, topic`` per valid record: value ``id,timestamp,temperature`` in UTF-8."""
    valid = records.filter(valid_reading())
    key = F.encode(F.col("id"), "UTF-8") if keyed else F.lit(None).cast("binary")
    value = F.encode(reading_line(F.col("id"), F.col("timestamp"), F.col("temperature")), "UTF-8")
    return valid.select("seq", key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def reading_payloads(readings: DataFrame) -> DataFrame:
    """``partition, offset, value``: the text rendering of each reading, to republish."""
    return readings.select("partition", "offset",
                           reading_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))


def in_key_order(df: DataFrame) -> DataFrame:
    """``messages`` placed so that one task sends all of a key's messages, by ``seq``; those without a key are spread."""
    place = F.coalesce("key", F.col("seq").cast("string").cast("binary"))
    return df.repartition(place).sortWithinPartitions("key", "seq")


def publish(df: DataFrame, servers: str, topic: str | None = None, acks: str = "all", retries: int = 1) -> None:
    """Batch-publish ``key``/``value`` (and optional ``topic``) columns with the Kafka writer.

    Messages with the same key land in the same topic partition, in ``seq`` order
    if ``df`` has ``key`` and ``seq``, else in the order written.  Needs the Kafka connector on the classpath; not exercised here.
    """
    if {"key", "seq"} <= set(df.columns):
        df = in_key_order(df)
    w = (df.select(*[c for c in ("key", "value", "topic") if c in df.columns]).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("kafka.acks", acks)
         .option("kafka.retries", str(retries)))
    if topic:
        w = w.option("topic", topic)
    w.save()
