"""Typed reading records (``seq, arrived_at, id, timestamp, temperature``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.functions.readings import is_finite, valid_reading
from pyspark.sql import functions as F


def valid_records(records: DataFrame) -> DataFrame:
    """Rows usable as readings: id and timestamp set, temperature finite."""
    return records.filter(valid_reading())


def records_with_id_and_finite_temperature(records: DataFrame) -> DataFrame:
    """Rows usable by the upsert outputs, where the timestamp plays no part."""
    return records.filter(F.col("id").isNotNull() & is_finite(F.col("temperature")))
