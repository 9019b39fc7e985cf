"""Message-topic records (``key, value, topic, partition, offset, timestamp``).

Payloads of topic ``sensor`` are sensor lines in UTF-8.  Decoding replaces
each maximal invalid byte sequence by U+FFFD (Spark's ``make_valid_utf8``),
and parsing follows the sensor-line rules; a null payload (a tombstone) is
rejected with reason ``null_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.fields import select_where
from sensorflow.functions.readings import NULL_VALUE, with_parsed_line
from sensorflow.functions.text import utf8_text

SENSOR_TOPIC = "sensor"


def topic_values(records: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """``partition, offset, value`` of one topic, values decoded as UTF-8 text."""
    return (records.filter(F.col("topic") == F.lit(topic))
            .select("partition", "offset", utf8_text(F.col("value")).alias("value")))


def parse_topic(records: DataFrame, topic: str = SENSOR_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse one topic: positions, key text, broker time, columns to ``keep``, parsed fields, reason."""
    decoded = records.filter(F.col("topic") == F.lit(topic)).select(
        "partition", "offset",
        utf8_text(F.col("key")).alias("key"),
        F.col("timestamp").alias("broker_time"),
        utf8_text(F.col("value")).alias("value"),
        *keep,
    )
    parsed = with_parsed_line(decoded, "value")
    return parsed.withColumn(
        "reason", F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).otherwise(F.col("reason")))


def topic_readings(records: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Accepted records: ``partition, offset, key, broker_time, id, timestamp, temperature``."""
    return select_where(parse_topic(records, topic), F.col("reason").isNull(),
                        ["partition", "offset", "key", "broker_time", "id", "timestamp", "temperature"])


def topic_rejects(records: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Quarantined records: ``partition, offset, reason``."""
    return select_where(parse_topic(records, topic), F.col("reason").isNotNull(),
                        ["partition", "offset", "reason"])
