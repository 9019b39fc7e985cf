"""Streaming forms: restart from checkpoints, and agreement with the batch forms."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from sensorflow.functions.readings import valid_reading
from sensorflow.operators.rolling import key_counts
from sensorflow.plans import streams
from sensorflow.sources.tables import read_table
from sensorflow.streaming.runs import run_to_table
from sensorflow.streaming.sources import folder_stream
from sensorflow.streaming.stateful import running_count_stream


def _land(df, folder, name):
    """Write one landed file (a folder of parts) and give it a fresh modification time."""
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path + ".parquet")
    now = time.time()
    os.utime(path + ".parquet", (now, now))


def test_running_count_resumes_after_restart(spark, sf0001):
    readings = read_table(spark, sf0001, "readings").filter(valid_reading())
    cut = readings.agg(F.percentile_approx("seq", 0.5)).first()[0]
    scratch = tempfile.mkdtemp(prefix="resume-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(readings.filter(F.col("seq") <= cut), landing, "part1")
    run_dir = os.path.join(scratch, "run")
    schema = readings.schema

    first = run_to_table(running_count_stream(folder_stream(spark, landing, schema)), "t", run_dir=run_dir)
    n_first = first.count()
    time.sleep(1.1)
    _land(readings.filter(F.col("seq") > cut), landing, "part2")
    both = run_to_table(running_count_stream(folder_stream(spark, landing, schema)), "t", run_dir=run_dir)

    expected = {(r.seq, r.id, r["count"]) for r in key_counts(readings).select("seq", "id", "count").collect()}
    got = [(r.seq, r.id, r["count"]) for r in both.collect()]
    assert 0 < n_first < len(got)
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_checkpointed_stream_equals_batch(spark, sf0001):
    from sensorflow.plans.inputs import accepted_line_readings

    got = streams.checkpointed_reading_stream(spark, sf0001)
    exp = accepted_line_readings(spark, sf0001).select("seq", "id", "timestamp", "temperature")
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0


def test_line_echo_is_exact(spark, sf0001):
    got = streams.line_stream_echo(spark, sf0001)
    exp = read_table(spark, sf0001, "reading_lines").select("seq", "origin", "line")
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0
