"""Fleet health reports over the readings and the upsert target."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.asof import with_latest_event
from sensorflow.operators.quality import fault_codes, fleet_coverage
from sensorflow.plans.ingest import ACCEPTED_LINES_SQL
from sensorflow.plans.inputs import accepted_line_readings, records_table, valid_record_readings
from sensorflow.sources import generate
from sensorflow.sources.tables import read_table


def fault_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor of the line feed: readings, fault-code readings, and whether the latest is a fault."""
    return fault_codes(accepted_line_readings(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sensors of ``sensor_temp`` against sensors reporting valid typed readings."""
    return fleet_coverage(read_table(spark, data_dir, "sensor_temp"), valid_record_readings(spark, data_dir))


def generated_readings(spark: SparkSession, data_dir: str, seed: int = 0, start: int | None = None) -> DataFrame:
    """Stand-in readings for load tests, as many as the table ``readings`` has, one a second from ``start`` (default: now)."""
    rows = records_table(spark, data_dir).count()
    return generate.generated_readings(spark, rows, seed, start=int(time.time()) if start is None else start)


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid typed reading beside the line feed's latest reading of the same sensor at that time."""
    typed = valid_record_readings(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    lines = accepted_line_readings(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    matched = with_latest_event(typed, lines, name="line")
    return matched.select("seq", "id", "timestamp", "temperature", F.col("line.seq").alias("line_seq"),
                          F.col("line.timestamp").alias("line_timestamp"), F.col("line.temperature").alias("line_temperature"),
                          (F.col("temperature") - F.col("line.temperature")).alias("difference"))


# DuckDB statement of the typed readings matched with the line feed.
FEED_DISAGREEMENT_SQL = f"""
WITH l AS (
  SELECT id, "timestamp", max(seq) AS seq, arg_max(temperature, seq) AS temperature FROM ({ACCEPTED_LINES_SQL}) GROUP BY id, "timestamp"
)
SELECT r.seq, r.id, r."timestamp", r.temperature, l.seq AS line_seq, l."timestamp" AS line_timestamp,
       l.temperature AS line_temperature, r.temperature - l.temperature AS difference
FROM (SELECT * FROM readings WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(temperature)) r
ASOF LEFT JOIN l ON r.id = l.id AND r."timestamp" >= l."timestamp"
"""
