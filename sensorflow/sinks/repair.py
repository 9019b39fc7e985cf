"""Repair of the stores of latest temperatures, where late arrivals overwrote newer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import double_text
from sensorflow.sinks.upsert import HASH_NAME


def newest_readings(readings: DataFrame) -> DataFrame:
    """Per sensor the reading with the largest timestamp: ``id, timestamp, temperature``.

    Among equal timestamps the highest temperature wins, and 0.0 wins over -0.0.
    """
    minus_zero = (F.col("temperature") == 0) & F.col("temperature").cast("string").startswith("-")
    newest = F.max(F.struct("timestamp", "temperature", (~minus_zero).alias("_positive"))).alias("_newest")
    # A struct's comparison takes both zeros as equal, so the sign is put back from the flag.
    temperature = F.when((F.col("_newest.temperature") == 0) & ~F.col("_newest._positive"), F.lit(-0.0)).when(
        F.col("_newest.temperature") == 0, F.lit(0.0)).otherwise(F.col("_newest.temperature"))
    return readings.groupBy("id").agg(newest).select("id", "_newest.timestamp", temperature.alias("temperature"))


def compared(readings: DataFrame, table: DataFrame, entries: DataFrame, hash_name: str = HASH_NAME) -> DataFrame:
    """Each sensor's newest reading beside what the relational ``table`` (``id, temp``) and the hash hold.

    ``table_stale`` and ``hash_stale`` mark what is missing or differs: as a number in the
    table, as text in the hash.
    """
    stored = table.select("id", F.col("temp").alias("table_before"))
    fields = entries.filter(F.col("key") == hash_name).select(F.col("field").alias("id"), F.col("value").alias("hash_before"))
    rows = newest_readings(readings).join(stored, "id", "left").join(fields, "id", "left")
    return rows.select("id", "timestamp", "temperature", "table_before", "hash_before",
                       (~F.col("table_before").eqNullSafe(F.col("temperature"))).alias("table_stale"),
                       (~F.col("hash_before").eqNullSafe(double_text(F.col("temperature")))).alias("hash_stale"))


def table_repairs(rows: DataFrame) -> DataFrame:
    """The rows ``id, temp`` to set in the relational table, from ``compared`` ones."""
    return rows.filter("table_stale").select("id", F.col("temperature").alias("temp"))


def hash_repairs(rows: DataFrame, hash_name: str = HASH_NAME) -> DataFrame:
    """The entries ``key, field, value`` to set in the key-value store, from ``compared`` ones."""
    return rows.filter("hash_stale").select(F.lit(hash_name).alias("key"), F.col("id").alias("field"), double_text(F.col("temperature")).alias("value"))


def repaired(store: DataFrame, repairs: DataFrame, keys: list[str]) -> DataFrame:
    """``store`` after its ``repairs``: rows with the same ``keys`` replaced, missing ones added, all others as they are."""
    return store.join(repairs, keys, "left_anti").select(*store.columns).unionByName(repairs)
