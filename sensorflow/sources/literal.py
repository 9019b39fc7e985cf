"""Small tables from Python values, with list position as arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"


def readings_from_rows(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Readings from ``(id, timestamp, temperature)`` tuples; ``seq`` is the 0-based list position."""
    data = [(i, r[0], r[1], r[2]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, READING_SCHEMA)


def values(spark: SparkSession, items: Iterable, type_name: str = "int") -> DataFrame:
    """A ``seq, value`` table from literal values, ``seq`` being the list position."""
    return spark.createDataFrame(list(enumerate(items)), f"seq bigint, value {type_name}")
