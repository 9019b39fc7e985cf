"""Feed quality and clean-up: reject reports, replay removal, distribution sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import BAD_TEMPERATURE, BAD_TIMESTAMP, MISSING_FIELD


def ingest_quality(parsed_lines: DataFrame) -> DataFrame:
    """Per origin: lines, accepted, rejects by reason, and repeated lines.

    A line is *repeated* when an earlier line (smaller seq) of the same origin
    has exactly the same text; so per distinct text, all copies but the first
    are repeats.  Two aggregates, both pre-combined before their shuffle, so a
    line repeated millions of times costs one row per input partition.
    """
    per_text = parsed_lines.groupBy("origin", "line", "reason").agg(F.count(F.lit(1)).alias("_n"))

    def by(reason):
        return F.sum(F.when(F.col("reason") == reason, F.col("_n")).otherwise(0)).cast("bigint").alias(reason)

    return per_text.groupBy("origin").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("accepted"),
        by(MISSING_FIELD), by(BAD_TIMESTAMP), by(BAD_TEMPERATURE),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated"),
    )


def dedupe_replays(readings: DataFrame) -> DataFrame:
    """Keep the first arrival of each distinct ``(id, timestamp, temperature)``, with its copy count."""
    return (readings.groupBy("id", "timestamp", "temperature")
            .agg(F.min("seq").alias("_seq"), F.min_by("arrived_at", "seq").alias("_arrived_at"),
                 F.min_by("temperature", "seq").alias("_temperature"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_seq").alias("seq"), F.col("_arrived_at").alias("arrived_at"), "id", "timestamp",
                    F.col("_temperature").alias("temperature"), "copies"))


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000, key: str = "id") -> DataFrame:
    """Per sensor: reading count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, combined before
    the shuffle; its rank error is at most ``1/accuracy`` of the count.
    """
    return (readings.groupBy(key)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("_q"))
            .select(F.col(key).alias("id"), "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


# Fault codes of one-wire temperature probes, as they appear in the feed:
# -127.0 (probe disconnected) and 85.0 (power-on reset value).
DISCONNECTED = -127.0
POWER_ON_RESET = 85.0


def fault_codes(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per sensor: readings, readings at each fault code, and the last arrival's fault status."""
    t = F.col("temperature")
    return (readings.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(t == F.lit(DISCONNECTED), 1)).alias("disconnected"),
        F.count(F.when(t == F.lit(POWER_ON_RESET), 1)).alias("power_on_reset"),
        F.max_by(t.isin(DISCONNECTED, POWER_ON_RESET), "seq").alias("last_is_fault"))
        .select(F.col(key).alias("id"), "readings", "disconnected", "power_on_reset", "last_is_fault"))


def fleet_coverage(stored: DataFrame, readings: DataFrame, key: str = "id") -> DataFrame:
    """Sensors known to the upsert target versus sensors reporting in the feed.

    ``status`` is ``retired`` (stored, no readings), ``unstored`` (readings,
    no stored row) or ``active`` (both); ``readings`` is the feed count.
    Both sides are reduced to one row per id before the full outer join.
    """
    seen = readings.groupBy(key).agg(F.count(F.lit(1)).alias("readings"), F.max("seq").alias("last_seq"))
    known = stored.select(F.col(key).alias("_sid")).distinct()
    joined = known.join(seen, known["_sid"] == seen[key], "full_outer")
    status = (F.when(F.col(key).isNull(), F.lit("retired"))
              .when(F.col("_sid").isNull(), F.lit("unstored")).otherwise(F.lit("active")))
    return joined.select(F.coalesce(F.col("_sid"), F.col(key)).alias("id"), status.alias("status"),
                         F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "last_seq")
