"""Window, watermark and late-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import lateness, windows
from sensorflow.plans.ingest import ACCEPTED_LINES_SQL
from sensorflow.plans.inputs import accepted_line_readings, valid_record_readings
from sensorflow.session import new_run_dir


def tumbling_window_min(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Coldest typed reading per sensor and ``size``-second event-time window, late rows included."""
    return windows.tumbling_min(valid_record_readings(spark, data_dir), size)


def arrival_window_counts(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Readings per sensor and 15-second window of arrival time."""
    r = valid_record_readings(spark, data_dir).withColumn("_arrival_s", windows.arrival_seconds(F.col("arrived_at")))
    return windows.tumbling_counts(r, size, time_col="_arrival_s")


def arrival_window_min(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Coldest reading per sensor and 15-second window of arrival time."""
    r = valid_record_readings(spark, data_dir).withColumn("_arrival_s", windows.arrival_seconds(F.col("arrived_at")))
    return windows.tumbling_min(r, size, time_col="_arrival_s")


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 15-second event-time windows sliding by 2 seconds."""
    return windows.sliding_counts(valid_record_readings(spark, data_dir), 15, 2)


def session_window_counts(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Readings per sensor and event-time session closed by ``gap`` seconds of silence."""
    return windows.session_counts(valid_record_readings(spark, data_dir), gap)


def count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every 2nd reading of a sensor, the mean of its last 10 readings."""
    return windows.count_window_average(accepted_line_readings(spark, data_dir), 10, 2)


def count_window_tumbling_average(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Mean of each full block of ``size`` consecutive readings of a sensor."""
    return windows.count_window_tumbling_average(valid_record_readings(spark, data_dir), size)


def window_sum_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of temperatures per sensor and 15-second window, with the window's first arrival."""
    return windows.tumbling_sum_first(valid_record_readings(spark, data_dir), 15)


def sensor_window_stats(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Count, min, max, mean, first and last temperature per sensor and window."""
    return windows.window_stats(valid_record_readings(spark, data_dir), size)


def event_watermarks(spark: SparkSession, data_dir: str, delay: int = 2) -> DataFrame:
    """Per typed reading, the event-time watermark in force when it arrives."""
    return lateness.watermarks(valid_record_readings(spark, data_dir), delay)


def ascending_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings whose timestamp is below one that arrived earlier."""
    return lateness.order_violations(valid_record_readings(spark, data_dir))


def late_row_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed reading: its window, the watermark it met and whether it was on time, an update or late."""
    return lateness.row_classes(valid_record_readings(spark, data_dir), 15, 2, 5)


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how many readings were on time, updates or late."""
    return lateness.class_report(valid_record_readings(spark, data_dir), 15, 2, 5)


def window_min_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15-second window with a 2 s watermark delay, 5 s allowed
    lateness and late output.
    """
    return lateness.window_min_firings(accepted_line_readings(spark, data_dir), 15, 2, 5)


def window_counts(spark: SparkSession, data_dir: str, delay: int = 0, late_path: str | None = None) -> DataFrame:
    """On-time readings per sensor and 15-second window.

    Readings that arrive 60 s or more after their window closed are written as
    Parquet to ``late_path``, by default a folder ``late`` in a new run folder.
    """
    classes = lateness.classified(accepted_line_readings(spark, data_dir), 15, delay, 60)
    lateness.late_side_output(classes).write.parquet(late_path or f"{new_run_dir(spark, 'window_counts')}/late")
    return lateness.on_time_window_counts(classes)


def late_window_corrections(spark: SparkSession, data_dir: str, delay: int = 0, late_after: int = 60) -> DataFrame:
    """Temperature sums per sensor and 15-second window that late readings change, before and after.

    The sums are first published without them, as Parquet in ``published`` of a new run
    folder, and the late readings go to ``late``; the corrections come from these two.
    """
    folder = new_run_dir(spark, "late_window_corrections")
    classes = lateness.classified(accepted_line_readings(spark, data_dir), 15, delay, late_after)
    lateness.published_sums(classes).write.parquet(f"{folder}/published")
    lateness.late_side_output(classes).write.parquet(f"{folder}/late")
    return lateness.corrected_sums(spark.read.parquet(f"{folder}/published"), spark.read.parquet(f"{folder}/late"))


def resampled_readings(spark: SparkSession, data_dir: str, step: int = 60, max_fill: int = 5) -> DataFrame:
    """One temperature per sensor and minute, with gaps of up to ``max_fill`` minutes filled."""
    return windows.resampled(valid_record_readings(spark, data_dir), step, max_fill)


def event_time_timers(spark: SparkSession, data_dir: str, delay: int = 10) -> DataFrame:
    """One row per distinct (sensor, timer time); every registered timer fires once."""
    r = valid_record_readings(spark, data_dir)
    return (r.groupBy("id", windows.to_ms(F.try_add("timestamp", F.lit(delay))).alias("timer_ms"))
            .agg(F.count(F.lit(1)).alias("readings")))


_VALID = """(SELECT * FROM readings WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(temperature))"""

# DuckDB statement of the coldest reading per sensor and 15 s window.
TUMBLING_WINDOW_MIN_SQL = f"""
SELECT id, (("timestamp" - ("timestamp" % 15 + 15) % 15) + 15) * 1000 AS window_end_ms,
       arg_min(seq, (temperature, seq)) AS seq, arg_min("timestamp", (temperature, seq)) AS "timestamp",
       min(temperature) AS temperature
FROM {_VALID} GROUP BY 1, 2
"""

# DuckDB statement of per-window sums with the first arrival's fields.
WINDOW_SUM_FIRST_SQL = f"""
SELECT id, (("timestamp" - ("timestamp" % 15 + 15) % 15) + 15) * 1000 AS window_end_ms,
       min(seq) AS seq, arg_min("timestamp", seq) AS "timestamp", sum(temperature) AS temperature
FROM {_VALID} GROUP BY 1, 2
"""

# DuckDB statement of per-window statistics.
SENSOR_WINDOW_STATS_SQL = f"""
SELECT id, (("timestamp" - ("timestamp" % 15 + 15) % 15) + 15) * 1000 AS window_end_ms, count(*) AS count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, arg_min(temperature, seq) AS first_temperature,
       arg_max(temperature, seq) AS last_temperature
FROM {_VALID} GROUP BY 1, 2
"""

# DuckDB statement of counts per 15 s window of arrival time.
ARRIVAL_WINDOW_COUNTS_SQL = f"""
SELECT id, ((epoch_us(arrived_at) // 15000000) + 1) * 15000 AS window_end_ms, count(*) AS count
FROM {_VALID} GROUP BY 1, 2
"""

# DuckDB statement of distinct event-time timers.
EVENT_TIME_TIMERS_SQL = f"""
SELECT id, ("timestamp" + 10) * 1000 AS timer_ms, count(*) AS readings FROM {_VALID} GROUP BY 1, 2
"""

# DuckDB statement of the watermark each reading meets.
EVENT_WATERMARKS_SQL = f"""
SELECT seq, id, "timestamp",
       (max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2) * 1000
         AS watermark_ms
FROM {_VALID}
"""

# DuckDB statement of the on-time / update / late class of each reading.
LATE_ROW_CLASSES_SQL = f"""
WITH w AS (
  SELECT seq, id, "timestamp", ("timestamp" - ("timestamp" % 15 + 15) % 15) + 15 AS wend,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM {_VALID}
)
SELECT seq, id, "timestamp", wend * 1000 AS window_end_ms, wm * 1000 AS watermark_ms,
       CASE WHEN wm IS NULL OR wm < wend THEN 'on_time' WHEN wm < wend + 5 THEN 'update' ELSE 'late' END AS kind
FROM w
"""

# DuckDB statement of the mean of each full block of ten readings per sensor.
COUNT_WINDOW_TUMBLING_AVERAGE_SQL = f"""
WITH n AS (SELECT seq, id, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {_VALID})
SELECT id, max(seq) AS seq, avg(temperature) AS avg_temperature
FROM n GROUP BY id, (n - 1) // 10 HAVING count(*) = 10
"""

# DuckDB statement of the per-sensor counts of on-time, update and late readings.
LATE_DATA_REPORT_SQL = f"""
WITH c AS ({LATE_ROW_CLASSES_SQL})
SELECT id, count(*) AS readings, count(*) FILTER (WHERE kind = 'on_time') AS on_time,
       count(*) FILTER (WHERE kind = 'update') AS "update", count(*) FILTER (WHERE kind = 'late') AS late
FROM c GROUP BY id
"""

# DuckDB statement of the sliding count-window averages (10 rows, every 2nd row).
COUNT_WINDOW_AVERAGE_SQL = f"""
WITH r AS ({ACCEPTED_LINES_SQL}), n AS (
  SELECT id, seq, row_number() OVER w AS n, count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS readings,
         avg(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
  FROM r WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT id, seq, CAST(readings AS INTEGER) AS readings, avg_temperature FROM n WHERE n % 2 = 0
"""

# DuckDB statement of event-time sessions closed by 60 s without readings.
SESSION_WINDOW_COUNTS_SQL = f"""
WITH v AS {_VALID}, s AS (
  SELECT id, "timestamp",
         CASE WHEN lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") IS NULL
                OR "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") > 60
              THEN 1 ELSE 0 END AS starts
  FROM v
), g AS (
  SELECT id, "timestamp", sum(starts) OVER (PARTITION BY id ORDER BY "timestamp"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM s
)
SELECT id, min("timestamp") * 1000 AS session_start_ms, (max("timestamp") + 60) * 1000 AS session_end_ms,
       count(*) AS count
FROM g GROUP BY id, session
"""

# DuckDB statement of readings below the largest timestamp that arrived before them.
ASCENDING_ORDER_VIOLATIONS_SQL = f"""
SELECT seq, id, "timestamp", max_before FROM (
  SELECT seq, id, "timestamp",
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM {_VALID}
) WHERE "timestamp" < max_before
"""

# DuckDB statement of on-time readings per sensor and window (watermark delay 0).
WINDOW_COUNTS_SQL = f"""
WITH r AS ({ACCEPTED_LINES_SQL}), w AS (
  SELECT id, ("timestamp" - ("timestamp" % 15 + 15) % 15) + 15 AS wend,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM r
)
SELECT id, wend * 1000 AS window_end_ms, count(*) AS count FROM w WHERE wm IS NULL OR wm < wend GROUP BY 1, 2
"""

# DuckDB statement of the coldest reading per sensor and 15 s window of arrival time.
ARRIVAL_WINDOW_MIN_SQL = f"""
SELECT id, ((epoch_us(arrived_at) // 15000000) + 1) * 15000 AS window_end_ms,
       arg_min(seq, (temperature, seq)) AS seq, arg_min("timestamp", (temperature, seq)) AS "timestamp",
       min(temperature) AS temperature
FROM {_VALID} GROUP BY 1, 2
"""

# DuckDB statement of counts in 15 s windows sliding by 2 s.
SLIDING_WINDOW_COUNTS_SQL = f"""
WITH k AS (
  SELECT id, unnest(generate_series(floor(("timestamp" - 15) / 2)::BIGINT + 1, floor("timestamp" / 2)::BIGINT)) AS k
  FROM {_VALID}
)
SELECT id, k * 2000 AS window_start_ms, k * 2000 + 15000 AS window_end_ms, count(*) AS count FROM k GROUP BY id, k
"""

# DuckDB statement of the window sums that readings 60 s behind their window change.
LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH r AS ({ACCEPTED_LINES_SQL}), w AS (
  SELECT id, temperature, ("timestamp" - ("timestamp" % 15 + 15) % 15) + 15 AS wend,
         coalesce(max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  >= ("timestamp" - ("timestamp" % 15 + 15) % 15) + 75, false) AS late
  FROM r
)
SELECT id, wend * 1000 AS window_end_ms, count(*) FILTER (WHERE NOT late) AS published, count(*) FILTER (WHERE late) AS late,
       sum(temperature) FILTER (WHERE NOT late) AS published_sum, sum(temperature) AS corrected_sum
FROM w GROUP BY id, wend HAVING count(*) FILTER (WHERE late) > 0
"""

# DuckDB statement of one value per sensor and minute, gaps of up to 5 minutes filled.
RESAMPLED_READINGS_SQL = f"""
WITH s AS (
  SELECT id, floor("timestamp" / 60)::BIGINT AS k, count(*) AS readings, avg(temperature) AS temperature FROM {_VALID} GROUP BY 1, 2
), n AS (SELECT *, lead(k) OVER (PARTITION BY id ORDER BY k) AS next FROM s),
f AS (SELECT *, unnest(range(0, least(coalesce(next - k, 1), 6))) AS i FROM n)
SELECT id, (k + i) * 60 AS slot_start, CASE WHEN i = 0 THEN readings ELSE 0 END AS readings, temperature FROM f
"""
