"""Distributed generation of sensor readings, reproducible by seed.

Every column is a pure function of ``(seed, row index)`` through
``xxhash64``, so any partition can be regenerated identically after a lost
executor, and a replay yields the same rows.  Rows: ids ``source_0`` ..
``source_<n_ids-1>``, one reading per ``interval`` seconds from ``start``,
temperatures uniform in ``[low, high)``, then rounded half-to-even to 2 decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, salt: int) -> F.Column:
    """A uniform value in [0, 1) from (seed, salt, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def generated_readings(spark: SparkSession, rows: int, seed: int = 0, n_ids: int = 10, start: int = 0,
                       interval: int = 1, low: float = 35.0, high: float = 45.0,
                       partitions: int | None = None) -> DataFrame:
    """``rows`` readings ``seq, id, timestamp, temperature`` generated in parallel."""
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    sensor = F.pmod(F.xxhash64(F.lit(seed), F.lit(1), F.col("id")), F.lit(n_ids))
    temperature = F.bround(F.lit(low) + _uniform(seed, 2) * F.lit(high - low), 2)
    return base.select(
        F.col("id").alias("seq"),
        F.concat(F.lit("source_"), sensor.cast("string")).alias("id"),
        (F.lit(start) + F.col("id") * F.lit(interval)).alias("timestamp"),
        temperature.alias("temperature"),
    )
