"""Jobs whose input is read as a stream.

Each starts a Structured Streaming query over the landed table files with a
checkpoint in the session's shared checkpoint folder, processes all available
input, and returns what its exactly-once sink holds.  The same query with a
``processingTime`` trigger is the live job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.readings import valid_reading
from sensorflow.operators.words import tokens
from sensorflow.session import configure, new_run_dir
from sensorflow.sources.lines import accepted, parse_lines
from sensorflow.sources.topic import topic_values
from sensorflow.sources.tables import read_table
from sensorflow.streaming import keyed
from sensorflow.streaming.counters import key_numbering_batch
from sensorflow.streaming.ingest import start_ingest
from sensorflow.streaming.monitor import SensorMonitor
from sensorflow.streaming.runs import await_query, run_to_table
from sensorflow.streaming.silence import SilenceWatch
from sensorflow.streaming.sources import table_stream


def line_stream_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line, unchanged, exactly once."""
    configure(spark)
    lines = table_stream(spark, data_dir, "reading_lines").select("seq", "origin", "line")
    return run_to_table(lines, "line_stream_echo")


def topic_string_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of topic ``sensor`` as text."""
    configure(spark)
    return run_to_table(topic_values(table_stream(spark, data_dir, "topic_records")), "topic_string_stream")


def checkpointed_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings parsed from streamed lines, checkpointed so stops and restarts lose nothing."""
    configure(spark)
    parsed = parse_lines(table_stream(spark, data_dir, "reading_lines"))
    readings = accepted(parsed, ["seq", "id", "timestamp", "temperature"])
    return run_to_table(readings, "checkpointed_reading_stream")


def _counted_by_key(stream: DataFrame, label: str, key: str, order: list[str]) -> DataFrame:
    """The rows of ``stream`` with the running ``count`` of their key along ``order``."""
    base = new_run_dir(stream.sparkSession, label)
    await_query(start_ingest(stream, key_numbering_batch(f"{base}/out", key, order), f"{base}/checkpoint"))
    return _batch_folders(stream.sparkSession, f"{base}/out", [*stream.columns, "count"])


def resume_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor running count over streamed readings that resumes from its stored counts."""
    configure(spark)
    stream = table_stream(spark, data_dir, "readings").filter(valid_reading()).select("seq", "id")
    return _counted_by_key(stream, "resume_running_count", "id", ["seq"])


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token occurrence of streamed text lines, how often its word has occurred so far."""
    configure(spark)
    words = tokens(table_stream(spark, data_dir, "text_lines"), keep=("line_id",))
    words = words.select("line_id", F.col("pos").cast("int").alias("pos"), "word")
    return _counted_by_key(words, "running_word_count", "word", ["line_id", "pos"])


def stream_window_counts_watermark(spark: SparkSession, data_dir: str, size: int = 15, delay: int = 2,
                                   lateness: int = 5) -> DataFrame:
    """Tumbling-window counts per sensor, each window emitted once when final.

    The watermark trails the largest event time by ``delay + lateness``;
    readings older than that are dropped, and a window is emitted when the
    watermark passes its end.
    """
    configure(spark)
    readings = table_stream(spark, data_dir, "readings").filter(valid_reading())
    timed = readings.withColumn("event_time", F.timestamp_seconds("timestamp"))
    counts = (timed.withWatermark("event_time", f"{delay + lateness} seconds")
              .groupBy("id", F.window("event_time", f"{size} seconds"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select("id", F.unix_millis("window.end").alias("window_end_ms"), "count"))
    return run_to_table(counts, "stream_window_counts_watermark")


def _batch_folders(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly landed lines parsed once per micro-batch into a readings and a quarantine table.

    Returns the readings table; the quarantine table sits beside it.
    """
    from sensorflow.session import new_run_dir
    from sensorflow.sources.lines import READING_COLUMNS
    from sensorflow.streaming.ingest import line_ingest_batch, start_ingest
    from sensorflow.streaming.runs import await_query

    configure(spark)
    base = new_run_dir(spark, "ingest_reading_lines")
    good, bad = f"{base}/readings", f"{base}/quarantine"
    query = start_ingest(table_stream(spark, data_dir, "reading_lines"), line_ingest_batch(good, bad),
                         f"{base}/checkpoint")
    await_query(query)
    return _batch_folders(spark, good, READING_COLUMNS)


def ingest_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic ``sensor`` records into readings with their positions, rejects quarantined;
    the query checkpoint holds the consumed positions, so a restart resumes after them."""
    from sensorflow.session import new_run_dir
    from sensorflow.streaming.ingest import TOPIC_READING_COLUMNS, start_ingest, topic_ingest_batch
    from sensorflow.streaming.runs import await_query

    configure(spark)
    base = new_run_dir(spark, "ingest_topic_readings")
    good, bad = f"{base}/readings", f"{base}/quarantine"
    query = start_ingest(table_stream(spark, data_dir, "topic_records"), topic_ingest_batch(good, bad),
                         f"{base}/checkpoint")
    await_query(query)
    return _batch_folders(spark, good, TOPIC_READING_COLUMNS)


def operator_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global running count of parsed readings whose committed total survives restarts."""
    from sensorflow.session import new_run_dir
    from sensorflow.streaming.counters import numbering_batch
    from sensorflow.streaming.ingest import start_ingest
    from sensorflow.streaming.runs import await_query

    configure(spark)
    base = new_run_dir(spark, "operator_state_count")
    readings = accepted(parse_lines(table_stream(spark, data_dir, "reading_lines")), ["seq"])
    await_query(start_ingest(readings, numbering_batch(f"{base}/out"), f"{base}/checkpoint"))
    return _batch_folders(spark, f"{base}/out", ["seq", "count"])


def topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed records of topic ``sensor`` as a table: the last good reading of each key, deletions applied."""
    configure(spark)
    return keyed.topic_table(table_stream(spark, data_dir, "topic_records"), new_run_dir(spark, "topic_to_table"))


def sensor_origin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and origin it reports through: number of readings and the latest of them."""
    configure(spark)
    return keyed.origin_maps(table_stream(spark, data_dir, "reading_lines"), new_run_dir(spark, "sensor_origin_map"))


def reading_history_stream(spark: SparkSession, data_dir: str, max_len: int = 10) -> DataFrame:
    """Per streamed reading, the sensor's earlier temperatures, handed on from one micro-batch to the next."""
    configure(spark)
    readings = table_stream(spark, data_dir, "readings").filter(valid_reading())
    return keyed.histories(readings, new_run_dir(spark, "reading_history"), max_len)


def silence_alerts(spark: SparkSession, data_dir: str, limit: int = 600) -> DataFrame:
    """Alerts on sensors of the line feed that sent nothing for ``limit`` seconds, with the time they came back."""
    configure(spark)
    watch = SilenceWatch(spark, new_run_dir(spark, "silence_alerts"), limit)
    watch.run(table_stream(spark, data_dir, "reading_lines"))
    return watch.alerts()


def monitor_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor feed as one job: per sensor its readings, repeats, alerts, and temperature before and after.

    The tables of readings, rejected lines, alerts and stored temperatures are in a new run folder.
    """
    configure(spark)
    folder = new_run_dir(spark, "monitor_sensors")
    monitor = SensorMonitor(spark, folder)
    monitor.run(table_stream(spark, data_dir, "reading_lines"))
    before = read_table(spark, data_dir, "sensor_temp")
    monitor.stored(before).write.parquet(f"{folder}/sensor_temp")
    return monitor.report().join(before.select("id", F.col("temp").alias("stored_before")), "id", "left").select(
        "id", "readings", "dropped", "stored_before", "temperature", "jump_alerts", "rise_alerts")


def id_length_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id length per reading, each registering a processing-time timer 5 s later that emits nothing."""
    from sensorflow.streaming.runs import run_until_caught_up
    from sensorflow.streaming.stateful import id_length_timer_stream

    configure(spark)
    readings = accepted(parse_lines(table_stream(spark, data_dir, "reading_lines")), ["seq", "id"])
    return run_until_caught_up(id_length_timer_stream(readings), "id_length_timers")


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main (above 30) and side outputs written as two sinks from one scan, read back together."""
    from sensorflow.operators.routing import side_output
    from sensorflow.plans.inputs import accepted_line_readings
    from sensorflow.session import new_run_dir
    from sensorflow.sinks.files import write_routes

    path = new_run_dir(spark, "side_output_split")
    write_routes(side_output(accepted_line_readings(spark, data_dir)), path)
    return spark.read.parquet(path).select("output", "seq", "id", "timestamp", "temperature")
