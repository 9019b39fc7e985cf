"""Per-sensor stateful jobs: running values, alerts, routing and placement."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import utf16_length
from sensorflow.operators import alerts, incidents, partitioning, rolling, routing
from sensorflow.plans.ingest import ACCEPTED_LINES_SQL
from sensorflow.plans.inputs import accepted_line_readings, records_table, valid_record_readings


def rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor of the line feed, a running arg-max, sum and field-wise max for every reading,
    three labelled rows each.
    """
    return rolling.rolling_aggregates(accepted_line_readings(spark, data_dir))


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed reading, the sensor's running max temperature with its first reading's timestamp."""
    return rolling.rolling_max(valid_record_readings(spark, data_dir))


def key_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading of the line feed, how many readings its sensor has had so far."""
    return rolling.key_counts(accepted_line_readings(spark, data_dir)).select("seq", "id", "count")


def operator_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading of the line feed, its rank by arrival over all sensors."""
    return rolling.global_counts(accepted_line_readings(spark, data_dir)).select("seq", "count")


def jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings of a sensor that differ by at least ``threshold`` degrees."""
    return rolling.jump_alerts(accepted_line_readings(spark, data_dir), threshold)


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last-arriving valid typed reading: the state the upsert outputs keep."""
    return rolling.latest_per_key(valid_record_readings(spark, data_dir))


def reading_history(spark: SparkSession, data_dir: str, max_len: int = 10) -> DataFrame:
    """Per typed reading, the sensor's earlier temperatures, the last ``max_len`` of them."""
    return rolling.reading_history(valid_record_readings(spark, data_dir), max_len)


def rise_alerts(spark: SparkSession, data_dir: str, interval: int = 10) -> DataFrame:
    """Alerts when a sensor rises and does not drop within ``interval`` seconds of event time."""
    return alerts.rise_alerts(accepted_line_readings(spark, data_dir), interval)


def arrival_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained-rise alerts timed by arrival (``arrived_at``), as processing-time timers fire them."""
    return alerts.arrival_rise_alerts(valid_record_readings(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, jump alerts and sustained-rise alerts on the typed feed."""
    return alerts.alert_summary(valid_record_readings(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Runs of a sensor's alerts on the typed feed, each at most ``gap`` seconds after the one before."""
    return incidents.incidents(incidents.alert_times(valid_record_readings(spark, data_dir)), gap)


def id_length_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id length per reading; the timers it registers fire without output."""
    r = accepted_line_readings(spark, data_dir)
    return r.select("seq", "id", utf16_length(F.col("id")).alias("id_length"))


def split_and_merge(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    """High (above 35) and low routes, and both merged with high readings re-stamped by ``clock``."""
    return routing.split_and_merge(accepted_line_readings(spark, data_dir), clock=clock)


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above 30 labelled ``high-temp``, the rest ``low-temp``."""
    return routing.side_output(accepted_line_readings(spark, data_dir))


def log_task_start(index: int) -> int:
    """Per-task setup that logs the task's index and hands it to the teardown."""
    logging.getLogger("sensorflow").info("task %d starts", index)
    return index


def log_task_end(index: int) -> None:
    """Per-task teardown that logs the task's index."""
    logging.getLogger("sensorflow").info("task %d ends", index)


def subtask_tagging(spark: SparkSession, data_dir: str, parallelism: int = 4,
                    setup: Callable[[int], object] = log_task_start,
                    teardown: Callable[[object], None] = log_task_end) -> DataFrame:
    """Each reading tagged with the index of the task (of ``parallelism``) that handled it.

    Every task runs ``setup`` before its first row and ``teardown`` after its last.
    """
    r = accepted_line_readings(spark, data_dir).select("seq", "id")
    return partitioning.map_with_lifecycle(r, parallelism, setup, teardown).select("seq", "id", "subtask")


def custom_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings placed by rule: ``source_1`` in partition 0, ``source_2`` in 1, all others in 2."""
    r = accepted_line_readings(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    return partitioning.custom_partition(r)


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_table(spark, data_dir).select("seq", "id", "timestamp", "temperature")


def rebalance_round_robin(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """All typed rows spread round-robin over ``n`` partitions."""
    return partitioning.round_robin(_all_records(spark, data_dir), n)


def rescale_partitions(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """All typed rows moved to ``n`` partitions, merging neighbouring partitions when shrinking."""
    return partitioning.rescale(_all_records(spark, data_dir), n)


def random_shuffle(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """All typed rows placed by a seeded hash of ``seq``: reproducible pseudo-random placement."""
    return partitioning.random_placement(_all_records(spark, data_dir), n, seed)


def broadcast_copies(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """A copy of every typed row in each of ``n`` partitions."""
    return partitioning.broadcast_copies(_all_records(spark, data_dir), n)


def hash_partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """All typed rows hash-partitioned by sensor id over ``n`` partitions."""
    return partitioning.hash_by_key(_all_records(spark, data_dir), n)


def single_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """All typed rows gathered into one partition."""
    return partitioning.single_partition(_all_records(spark, data_dir))


VALID_READINGS_SQL = """
SELECT * FROM readings WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(temperature)
"""

# DuckDB statement of each sensor's last-arriving valid reading.
LATEST_READING_PER_SENSOR_SQL = f"""
SELECT id, max(seq) AS seq, arg_max("timestamp", seq) AS "timestamp", arg_max(temperature, seq) AS temperature
FROM ({VALID_READINGS_SQL}) GROUP BY id
"""

# DuckDB statement of the running max with the first reading's timestamp.
ROLLING_MAX_SQL = f"""
SELECT seq, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY seq) AS "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS temperature
FROM ({VALID_READINGS_SQL})
"""


def _with_accepted_lines(select_sql: str) -> str:
    return f"WITH r AS ({ACCEPTED_LINES_SQL})\n{select_sql}"


# DuckDB statement of the per-sensor running count of the line feed.
KEY_COUNT_STATE_SQL = _with_accepted_lines(
    "SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count FROM r")

# DuckDB statement of the rank by arrival over all readings of the line feed.
OPERATOR_STATE_COUNT_SQL = _with_accepted_lines("SELECT seq, row_number() OVER (ORDER BY seq) AS count FROM r")

# DuckDB statement of jumps of at least 10 degrees between consecutive readings.
JUMP_ALERTS_SQL = _with_accepted_lines("""
SELECT id, seq, previous, temperature FROM (
  SELECT id, seq, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM r
) WHERE abs(temperature - previous) >= 10
""")

# DuckDB statement of the side-output labels (above 30 degrees is the main output).
SIDE_OUTPUT_SPLIT_SQL = _with_accepted_lines("""
SELECT CASE WHEN temperature > 30 THEN 'high-temp' ELSE 'low-temp' END AS output, seq, id, "timestamp", temperature
FROM r
""")

# DuckDB statement of each reading's last 10 earlier temperatures of its sensor.
READING_HISTORY_SQL = f"""
SELECT seq, id, coalesce(list(temperature) OVER (PARTITION BY id ORDER BY seq
                                              ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []) AS history
FROM ({VALID_READINGS_SQL})
"""

# DuckDB statement of the three rolling aggregates per reading of the line feed.
ROLLING_AGGREGATES_SQL = f"""WITH r AS ({ACCEPTED_LINES_SQL}), s AS (
  SELECT seq, id,
         arg_max("timestamp", (temperature, -seq)) OVER w AS hot_ts, max(temperature) OVER w AS hot_t,
         first_value("timestamp") OVER w AS first_ts, sum(temperature) OVER w AS sum_t,
         max("timestamp") OVER w AS max_ts
  FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT 'maxTemperature' AS output, seq, id, hot_ts AS "timestamp", hot_t AS temperature FROM s
UNION ALL SELECT 'sumTemperature', seq, id, first_ts, sum_t FROM s
UNION ALL SELECT 'reduceTemperature', seq, id, max_ts, hot_t FROM s
"""

# DuckDB statement of the custom placement rule.
CUSTOM_PARTITIONING_SQL = _with_accepted_lines("""
SELECT seq, id, "timestamp", temperature,
       CASE WHEN id = 'source_1' THEN 0 WHEN id = 'source_2' THEN 1 ELSE 2 END AS partition
FROM r
""")
