"""Jobs on the sample tables against row-by-row Python models of the stream rules.

Each check runs twice: with the default scan (one chunk on small data) and
with scans forced into many small chunks, which must not change any result.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from sensorflow.plans import keyed, windowed
from tests import helpers, models

MODES = ["plain", "chunked"]


@pytest.fixture(params=MODES)
def mode(request, spark):
    if request.param == "chunked":
        spark.conf.set("sensorflow.scan.minRowsPerChunk", "16")
        spark.conf.set("sensorflow.scan.maxChunks", "64")
    yield request.param
    spark.conf.unset("sensorflow.scan.minRowsPerChunk")
    spark.conf.unset("sensorflow.scan.maxChunks")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    """The sample tables, and a copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(sample):
    return helpers.line_readings(sample)


@pytest.fixture(scope="module")
def records(sample):
    return helpers.valid_records(sample)


def test_rolling_aggregates(spark, sample, lines, mode):
    got = {(r.output, r.seq): (r.id, r.timestamp, r.temperature)
           for r in keyed.rolling_aggregates(spark, sample).collect()}
    assert helpers.same_rows(got, models.rolling(lines)) == []


def test_key_counts_and_global_count(spark, sample, lines, mode):
    got = {r.seq: r["count"] for r in keyed.key_count_state(spark, sample).collect()}
    assert helpers.same_rows(got, models.key_counts(lines)) == []
    glob = {r.seq: r["count"] for r in keyed.operator_state_count(spark, sample).collect()}
    assert helpers.same_rows(glob, {seq: i + 1 for i, (seq, *_) in enumerate(lines)}) == []


def test_jump_alerts(spark, sample, lines, mode):
    got = {r.seq: (r.id, r.previous, r.temperature) for r in keyed.jump_alerts(spark, sample).collect()}
    assert helpers.same_rows(got, models.jump_alerts(lines)) == []


def test_rise_alerts_event_time(spark, sample, lines, mode):
    by_key = defaultdict(list)
    for seq, key, ts, temp in sorted(lines, key=lambda r: (r[2], r[0])):
        by_key[key].append((ts, temp))
    exp = models.rise_alerts(by_key, 10)
    rows = keyed.rise_alerts(spark, sample).collect()
    got = {(r.id, r.alert_time) for r in rows}
    assert len(rows) == len(got)
    assert got == exp
    assert all(r.message == f"传感器{r.id}温度值连续10s上升" for r in rows[:50])


def test_rise_alerts_arrival_time(spark, sample, records, mode):
    rows, arrival = records
    by_key = defaultdict(list)
    for seq, key, _ts, temp in rows:
        by_key[key].append((arrival[seq], temp))
    exp = models.rise_alerts(by_key, 10_000)
    got = {(r.id, r.alert_time_ms) for r in keyed.arrival_rise_alerts(spark, sample).collect()}
    assert got == exp


def test_window_min_lateness(spark, sample, lines, mode):
    got = {(r.id, r.window_end_ms, r.firing, r.trigger_seq): (r.seq, r.timestamp, r.temperature)
           for r in windowed.window_min_lateness(spark, sample).collect()}
    assert helpers.same_rows(got, models.window_min_lateness(lines)) == []


def test_late_row_classes(spark, sample, records, mode):
    rows, _ = records
    got = {r.seq: (r.window_end_ms, r.watermark_ms, r.kind)
           for r in windowed.late_row_classes(spark, sample).collect()}
    assert helpers.same_rows(got, models.classes(rows)) == []


def test_count_window_average(spark, sample, lines, mode):
    got = {r.seq: (r.id, r.readings, r.avg_temperature)
           for r in windowed.count_window_average(spark, sample).collect()}
    assert helpers.same_rows(got, models.count_window_average(lines)) == []


def test_session_windows(spark, sample, records, mode):
    rows, _ = records
    got = {(r.id, r.session_start_ms): (r.session_end_ms, r["count"])
           for r in windowed.session_window_counts(spark, sample).collect()}
    assert helpers.same_rows(got, models.sessions([(k, ts) for _, k, ts, _ in rows])) == []


def test_reading_history(spark, sample, records, mode):
    rows, _ = records
    hist = defaultdict(list)
    exp = {}
    for seq, key, _ts, temp in rows:
        exp[seq] = (key, tuple(hist[key][-10:]))
        hist[key].append(temp)
    got = {r.seq: (r.id, tuple(r.history)) for r in keyed.reading_history(spark, sample).collect()}
    assert got == exp


def test_rise_alerts_by_doubling_in_chunks(spark, sample, lines, chunked):
    by_key = defaultdict(list)
    for seq, key, ts, temp in sorted(lines, key=lambda r: (r[2], r[0])):
        by_key[key].append((ts, temp))
    got = {(r.id, r.alert_time) for r in keyed.rise_alerts(spark, sample).collect()}
    assert got == models.rise_alerts(by_key, 10)


def test_arrival_rise_alerts_by_doubling_in_chunks(spark, sample, records, chunked):
    rows, arrival = records
    by_key = defaultdict(list)
    for seq, key, _ts, temp in rows:
        by_key[key].append((arrival[seq], temp))
    got = {(r.id, r.alert_time_ms) for r in keyed.arrival_rise_alerts(spark, sample).collect()}
    assert got == models.rise_alerts(by_key, 10_000)
