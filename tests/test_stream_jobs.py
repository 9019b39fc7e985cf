"""Incremental ingest, restart-safe counters and processing-time timers on streams."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from sensorflow.plans.inputs import accepted_line_readings
from sensorflow.sources.lines import parse_lines, rejected
from sensorflow.sources.tables import read_table
from sensorflow.sources.topic import topic_readings, topic_rejects
from sensorflow.streaming.counters import numbering_batch
from sensorflow.streaming.ingest import line_ingest_batch, start_ingest, topic_ingest_batch
from sensorflow.streaming.runs import await_query, run_to_table, run_until_caught_up
from sensorflow.streaming.sources import folder_stream, table_stream
from sensorflow.streaming.stateful import id_length_timer_stream, running_word_count_stream


def _land(df, folder, name):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path + ".parquet")
    now = time.time()
    os.utime(path + ".parquet", (now, now))


def test_line_ingest_writes_both_tables_incrementally(spark, sf0001):
    lines = read_table(spark, sf0001, "reading_lines")
    cut = lines.agg(F.percentile_approx("seq", 0.5)).first()[0]
    scratch = tempfile.mkdtemp(prefix="ingest-")
    landing, good, bad, ckpt = (os.path.join(scratch, p) for p in ("landing", "good", "bad", "ckpt"))
    os.makedirs(landing)
    _land(lines.filter(F.col("seq") <= cut), landing, "a")
    fn = line_ingest_batch(good, bad)
    await_query(start_ingest(folder_stream(spark, landing, lines.schema), fn, ckpt))
    time.sleep(1.1)
    _land(lines.filter(F.col("seq") > cut), landing, "b")
    await_query(start_ingest(folder_stream(spark, landing, lines.schema), fn, ckpt))
    got_good = spark.read.parquet(good)
    got_bad = spark.read.parquet(bad)
    assert got_good.drop("batch_id").exceptAll(accepted_line_readings(spark, sf0001)).count() == 0
    assert got_good.count() == accepted_line_readings(spark, sf0001).count()
    assert got_bad.drop("batch_id").exceptAll(rejected(parse_lines(lines))).count() == 0
    assert got_bad.count() == rejected(parse_lines(lines)).count()


def test_topic_ingest_with_quarantine(spark, sf0001):
    records = read_table(spark, sf0001, "topic_records")
    scratch = tempfile.mkdtemp(prefix="topic-")
    good, bad, ckpt = (os.path.join(scratch, p) for p in ("good", "bad", "ckpt"))
    await_query(start_ingest(table_stream(spark, sf0001, "topic_records"), topic_ingest_batch(good, bad), ckpt))
    assert spark.read.parquet(good).drop("batch_id").exceptAll(topic_readings(records)).count() == 0
    assert spark.read.parquet(good).count() == topic_readings(records).count()
    assert spark.read.parquet(bad).count() == topic_rejects(records).count()


def test_global_count_continues_after_restart(spark, sf0001):
    readings = accepted_line_readings(spark, sf0001).select("seq")
    cut = readings.agg(F.percentile_approx("seq", 0.4)).first()[0]
    scratch = tempfile.mkdtemp(prefix="count-")
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    _land(readings.filter(F.col("seq") <= cut), landing, "a")
    fn = numbering_batch(out)
    await_query(start_ingest(folder_stream(spark, landing, readings.schema), fn, ckpt))
    time.sleep(1.1)
    _land(readings.filter(F.col("seq") > cut), landing, "b")
    await_query(start_ingest(folder_stream(spark, landing, readings.schema), fn, ckpt))
    got = sorted((r.seq, r["count"]) for r in spark.read.parquet(out).collect())
    assert [c for _, c in got] == list(range(1, len(got) + 1))
    assert len(got) == readings.count()


def test_running_word_count_stream_matches_batch(spark):
    from sensorflow.operators.words import running_word_count, tokens

    # Made-up lines for the test.
    rows = [(1, "a b a"), (2, ""), (3, "b  a"), (4, "  "), (5, "A a")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    scratch = tempfile.mkdtemp(prefix="words-")
    df.coalesce(1).write.parquet(os.path.join(scratch, "in"))
    stream = folder_stream(spark, os.path.join(scratch, "in"), df.schema)
    occ = tokens(stream, keep=("line_id",)).withColumn("pos", F.col("pos").cast("int"))
    got = run_to_table(running_word_count_stream(occ), "w", run_dir=os.path.join(scratch, "run"))
    exp = running_word_count(df)
    assert got.count() == exp.count()
    assert got.exceptAll(exp.select(*got.columns)).count() == 0


def _records_stream(spark, sf0001, scratch):
    from sensorflow.functions.readings import valid_reading

    recs = read_table(spark, sf0001, "readings").filter(valid_reading())
    recs.coalesce(1).write.parquet(os.path.join(scratch, "in"))
    return recs, folder_stream(spark, os.path.join(scratch, "in"), recs.schema)


def test_keyed_state_streams_match_batch(spark, sf0001):
    from sensorflow.operators.alerts import arrival_rise_alerts
    from sensorflow.operators.rolling import jump_alerts, reading_history
    from sensorflow.streaming.stateful import (arrival_rise_alert_stream, jump_alert_stream,
                                               reading_history_stream)

    scratch = tempfile.mkdtemp(prefix="keyed-")
    recs, stream = _records_stream(spark, sf0001, scratch)
    jumps = run_to_table(jump_alert_stream(stream), "j", run_dir=os.path.join(scratch, "j"))
    exp = jump_alerts(recs)
    assert jumps.count() == exp.count() and jumps.exceptAll(exp.select(*jumps.columns)).count() == 0

    hist = run_to_table(reading_history_stream(stream, 3), "h", run_dir=os.path.join(scratch, "h"))
    exp = reading_history(recs, 3)
    assert hist.count() == exp.count() and hist.exceptAll(exp.select(*hist.columns)).count() == 0

    rises = run_until_caught_up(arrival_rise_alert_stream(stream), "r", run_dir=os.path.join(scratch, "r"))
    exp = arrival_rise_alerts(recs)
    assert rises.count() == exp.count() and rises.exceptAll(exp.select(*rises.columns)).count() == 0


def test_live_checkpointed_readings_job(spark, sf0001):
    from sensorflow.streaming.jobs import checkpointed_readings

    scratch = tempfile.mkdtemp(prefix="live-")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = checkpointed_readings(table_stream(spark, sf0001, "reading_lines"), out, ckpt)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(out)
    exp = accepted_line_readings(spark, sf0001).select("seq", "id", "timestamp", "temperature")
    assert got.count() == exp.count() and got.exceptAll(exp).count() == 0


def test_event_time_timers_stream(spark):
    from sensorflow.streaming.stateful import event_time_timer_stream

    # Made-up readings, one file per micro-batch; the last one arrives behind the watermark.
    rows = [(1, "a", 100, 1.0), (2, "a", 100, 1.0), (3, "b", 105, 1.0), (4, "a", 130, 1.0), (5, "a", 95, 1.0)]
    schema = "seq long, id string, timestamp long, temperature double"
    scratch = tempfile.mkdtemp(prefix="evt-")
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    for i, r in enumerate(rows):
        _land(spark.createDataFrame([r], schema), landing, f"f{i}")
        time.sleep(0.05)
    stream = folder_stream(spark, landing, spark.createDataFrame(rows, schema).schema)
    got = {(r.id, r.timer_ms): r.readings
           for r in run_to_table(event_time_timer_stream(stream), "e", run_dir=os.path.join(scratch, "run")).collect()}
    # Every timer at or below the final watermark (130 s) has fired once; 140 s is still pending.
    assert got == {("a", 110000): 2, ("b", 115000): 1, ("a", 105000): 1}


def test_window_min_lateness_stream_one_row_per_batch(spark):
    from sensorflow.operators.lateness import window_min_firings
    from sensorflow.streaming.stateful import window_min_lateness_stream

    # Made-up readings, one per micro-batch: the lateness walk-through.
    rows = [(1, "a", 1, 30.0), (2, "a", 15, 31.0), (3, "a", 14, 29.0), (4, "b", 17, 32.0), (5, "a", 5, 20.0),
            (6, "a", 6, 25.0), (7, "c", 3, 40.0), (8, "b", 22, 33.0), (9, "a", 7, 5.0)]
    schema = "seq long, id string, timestamp long, temperature double"
    scratch = tempfile.mkdtemp(prefix="late-")
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    for i, r in enumerate(rows):
        _land(spark.createDataFrame([r], schema), landing, f"f{i}")
        time.sleep(0.05)
    df = spark.createDataFrame(rows, schema)
    stream = folder_stream(spark, landing, df.schema)
    got = run_to_table(window_min_lateness_stream(stream), "l", run_dir=os.path.join(scratch, "run"))
    streamed = {(r.id, r.window_end_ms, r.firing, r.trigger_seq if r.firing != "first" else None): r.temperature
                for r in got.collect()}
    batch = {(r.id, r.window_end_ms, r.firing, r.trigger_seq if r.firing != "first" else None): r.temperature
             for r in window_min_firings(df).collect() if not (r.firing == "first" and r.trigger_seq is None)}
    assert streamed == batch


def test_keyed_state_streams_across_micro_batches(spark, sf0001):
    from sensorflow.functions.readings import valid_reading
    from sensorflow.operators.rolling import jump_alerts, key_counts, reading_history
    from sensorflow.streaming.stateful import jump_alert_stream, reading_history_stream, running_count_stream

    recs = read_table(spark, sf0001, "readings").filter(valid_reading())
    lo, hi = recs.agg(F.percentile_approx("seq", [0.33, 0.66])).first()[0]
    scratch = tempfile.mkdtemp(prefix="batches-")
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    for i, cond in enumerate([F.col("seq") <= lo, (F.col("seq") > lo) & (F.col("seq") <= hi), F.col("seq") > hi]):
        _land(recs.filter(cond), landing, f"part{i}")
        time.sleep(0.05)
    checks = [
        (jump_alert_stream, lambda: jump_alerts(recs)),
        (lambda s: reading_history_stream(s, 4), lambda: reading_history(recs, 4)),
        (running_count_stream, lambda: key_counts(recs).select("seq", "id", "count")),
    ]
    for i, (make_stream, batch) in enumerate(checks):
        got = run_to_table(make_stream(folder_stream(spark, landing, recs.schema)), f"b{i}",
                           run_dir=os.path.join(scratch, f"run{i}"))
        exp = batch().select(*got.columns)
        assert got.count() == exp.count() and got.exceptAll(exp).count() == 0, i


def test_processing_time_timers_fire(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="timers-")
    readings = table_stream(spark, sf0001, "readings").select("seq", "id")
    query = (id_length_timer_stream(readings, delay_ms=1).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(processingTime="200 milliseconds").start())
    try:
        fired, deadline = 0, time.monotonic() + 90
        while not fired and time.monotonic() < deadline:
            assert query.exception() is None
            # A timer that has fired is deleted, and nothing else deletes these.
            fired = sum(int(op.customMetrics.get("numDeletedTimers", 0)) for p in query.recentProgress for op in p.stateOperators)
            time.sleep(0.3)
    finally:
        query.stop()
    assert fired > 0
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == read_table(spark, sf0001, "readings").filter("id is not null").count()
