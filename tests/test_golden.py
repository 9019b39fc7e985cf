"""Hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.fields import java_split
from sensorflow.operators import alerts, lateness, partitioning, rolling, windows, words
from sensorflow.sources.lines import line_readings, parse_lines, rejected

READING_SCHEMA = "seq long, id string, timestamp long, temperature double"


def readings(spark, rows):
    """A readings frame from made-up rows written in each test."""
    return spark.createDataFrame(rows, READING_SCHEMA)


def lines_df(spark, texts):
    """A raw-line frame from made-up (possibly malformed) lines written in each test."""
    return spark.createDataFrame([(i + 1, "f", t) for i, t in enumerate(texts)], "seq long, origin string, line string")


# Made-up sensor lines for the test, several deliberately malformed.
@pytest.mark.parametrize("line,expected", [
    ("a,100,20.5", ("a", 100, 20.5, None)),
    ("a,100,20.5,extra", ("a", 100, 20.5, None)),
    (",100,20.5", ("", 100, 20.5, None)),
    ('"a",100,20.5', ('"a"', 100, 20.5, None)),
    ("﻿a,100,20.5", ("﻿a", 100, 20.5, None)),
    ("a,100", (None, None, None, "missing_field")),
    ("a,1.5,20.5", (None, None, None, "bad_timestamp")),
    ("a, 100,20.5", (None, None, None, "bad_timestamp")),
    ("a,123456789012345678901,20.5", (None, None, None, "bad_timestamp")),
    ("a,100,warm", (None, None, None, "bad_temperature")),
    ("a,100,NaN", (None, None, None, "bad_temperature")),
    ("a,100,Infinity", (None, None, None, "bad_temperature")),
    ("a,100,0x1F", (None, None, None, "bad_temperature")),
    ("a,100, 36.50 ", ("a", 100, 36.5, None)),
    ("a,100,3.6500e+01", ("a", 100, 36.5, None)),
    ("a,100,36,6", ("a", 100, 36.0, None)),
    ("a,100,36.5\r", ("a", 100, 36.5, None)),
    ("a,-5,-127.0", ("a", -5, -127.0, None)),
    ("", (None, None, None, "missing_field")),
    (",,,", (None, None, None, "missing_field")),
    ("id,timestamp,temperature", (None, None, None, "bad_timestamp")),
    ("a;100;20.5", (None, None, None, "missing_field")),
])
def test_line_parsing(spark, line, expected):
    row = parse_lines(lines_df(spark, [line])).first()
    assert (row.id, row.timestamp, row.temperature, row.reason) == expected


def test_rejected_lines_carry_reason(spark):
    df = lines_df(spark, ["a,1,2", "bad", "a,x,1"])
    got = sorted((r.seq, r.reason) for r in rejected(parse_lines(df)).collect())
    assert got == [(2, "missing_field"), (3, "bad_timestamp")]
    assert [r.seq for r in line_readings(df).collect()] == [1]


def test_fail_on_bad_line(spark):
    df = lines_df(spark, ["a,1,2", "a,1,warm"])
    with pytest.raises(Exception, match="unparseable sensor line at seq 2"):
        line_readings(df, fail_on_bad=True).collect()


@pytest.mark.parametrize("text,tokens", [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb,c", ["a\tb,c"]),
])
def test_space_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(java_split(F.col("line"), " ").alias("t")).first().t == tokens


def test_word_counts_keep_case_and_unicode_forms(spark):
    composed, decomposed = "café", "café"
    df = spark.createDataFrame([(1, f"The the {composed}"), (2, f"{decomposed} the"), (3, "")],
                               "line_id long, line string")
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == {"The": 1, "the": 2, composed: 1, decomposed: 1, "": 1}
    run = {(r.line_id, r.pos): (r.word, r["count"]) for r in words.running_word_count(df).collect()}
    assert run[(1, 1)] == ("the", 1) and run[(2, 1)] == ("the", 2)


def test_rolling_table(spark):
    df = readings(spark, [(1, "k", 100, 20.0), (2, "k", 110, 30.0), (3, "k", 120, 30.0), (4, "k", 90, 25.0)])
    got = {(r.output, r.seq): (r.timestamp, r.temperature) for r in rolling.rolling_aggregates(df).collect()}
    assert [got[("maxTemperature", s)] for s in range(1, 5)] == [(100, 20.0), (110, 30.0), (110, 30.0), (110, 30.0)]
    assert [got[("sumTemperature", s)] for s in range(1, 5)] == [(100, 20.0), (100, 50.0), (100, 80.0), (100, 105.0)]
    assert [got[("reduceTemperature", s)] for s in range(1, 5)] == [(100, 20.0), (110, 30.0), (120, 30.0), (120, 30.0)]
    mx = {r.seq: (r.timestamp, r.temperature) for r in rolling.rolling_max(df).collect()}
    assert [mx[s] for s in range(1, 5)] == [(100, 20.0), (100, 30.0), (100, 30.0), (100, 30.0)]
    assert [r["count"] for r in rolling.key_counts(df).orderBy("seq").collect()] == [1, 2, 3, 4]
    latest = rolling.latest_per_key(df).first()
    assert (latest.seq, latest.temperature) == (4, 25.0)


def test_custom_partition_placement(spark):
    df = readings(spark, [(1, "source_1", 1, 1.0), (2, "source_10", 1, 1.0), (3, "source_2", 1, 1.0),
                          (4, "SOURCE_1", 1, 1.0)])
    placed = partitioning.custom_partition(df)
    assert placed.rdd.getNumPartitions() == 3
    assert {r.seq: r.partition for r in placed.collect()} == {1: 0, 2: 2, 3: 1, 4: 2}


def test_tumbling_sliding_session_windows(spark):
    df = readings(spark, [(1, "k", 0, 1.0), (2, "k", 14, 2.0), (3, "k", 15, 3.0)])
    got = {(r.window_end_ms, r["count"]) for r in windows.tumbling_counts(df).collect()}
    assert got == {(15000, 2), (30000, 1)}
    sl = readings(spark, [(1, "k", 100, 1.0), (2, "j", 101, 1.0)])
    per_key = {k: 0 for k in "kj"}
    for r in windows.sliding_counts(sl, 15, 2).collect():
        per_key[r.id] += 1
        assert r.window_end_ms - r.window_start_ms == 15000
    assert per_key == {"k": 8, "j": 7}
    ss = readings(spark, [(1, "k", 0, 1.0), (2, "k", 60, 1.0), (3, "k", 121, 1.0), (4, "k", 60, 1.0)])
    got = {(r.session_start_ms, r.session_end_ms, r["count"]) for r in windows.session_counts(ss, 60).collect()}
    assert got == {(0, 120000, 3), (121000, 181000, 1)}


def test_count_windows(spark):
    df = readings(spark, [(i, "k", i, float(i)) for i in range(1, 14)])
    avgs = [r.avg_temperature for r in windows.count_window_average(df, 10, 2).orderBy("seq").collect()]
    assert avgs == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]
    tumbling = windows.count_window_tumbling_average(df, 10).collect()
    assert [(r.seq, r.avg_temperature) for r in tumbling] == [(10, 5.5)]
    single = readings(spark, [(1, "x", 1, 1.0)])
    assert windows.count_window_average(single).count() == 0


def test_lateness_walkthrough(spark):
    rows = [(1, "a", 1, 30.0), (2, "a", 15, 31.0), (3, "a", 14, 29.0), (4, "b", 17, 32.0), (5, "a", 5, 20.0),
            (6, "a", 6, 25.0), (7, "c", 3, 40.0), (8, "b", 22, 33.0), (9, "a", 7, 5.0)]
    df = readings(spark, rows)
    kinds = {r.seq: r.kind for r in lateness.row_classes(df, 15, 2, 5).collect()}
    assert kinds == {1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "update", 6: "update",
                     7: "update", 8: "on_time", 9: "late"}
    fired = {(r.id, r.window_end_ms, r.firing, r.trigger_seq): r.temperature
             for r in lateness.window_min_firings(df, 15, 2, 5).collect()}
    assert fired == {
        ("a", 15000, "first", 4): 29.0,
        ("a", 15000, "update", 5): 20.0,
        ("a", 15000, "update", 6): 20.0,
        ("c", 15000, "update", 7): 40.0,
        ("a", 15000, "late", 9): 5.0,
        ("a", 30000, "first", None): 31.0,
        ("b", 30000, "first", None): 32.0,
    }


def test_window_counts_with_late_side_output(spark):
    df = readings(spark, [(1, "k", 0, 1.0), (2, "k", 14, 1.0), (3, "k", 15, 1.0), (4, "k", 200, 1.0),
                          (5, "k", 3, 1.0), (6, "k", 180, 1.0)])
    got = {(r.window_end_ms, r["count"]) for r in lateness.on_time_window_counts(lateness.classified(df, 15, 0, 60)).collect()}
    assert got == {(15000, 2), (30000, 1), (210000, 1)}
    late = {r.seq for r in lateness.late_side_output(lateness.classified(df, 15, 0, 60)).collect()}
    assert late == {5}


def test_watermarks_and_violations(spark):
    df = readings(spark, [(1, "a", 10, 1.0), (2, "b", 5, 1.0), (3, "a", 10, 1.0), (4, "a", 12, 1.0)])
    wm = {r.seq: r.watermark_ms for r in lateness.watermarks(df, 2).collect()}
    assert wm == {1: None, 2: 8000, 3: 8000, 4: 8000}
    viol = {r.seq: r.max_before for r in lateness.order_violations(df).collect()}
    assert viol == {2: 10}


def test_jump_alerts(spark):
    df = readings(spark, [(i + 1, "k", i, t) for i, t in enumerate([20.0, 30.0, 39.5, 29.5, 29.5])])
    got = [(r.previous, r.temperature) for r in rolling.jump_alerts(df, 10.0).orderBy("seq").collect()]
    assert got == [(20.0, 30.0), (39.5, 29.5)]


@pytest.mark.parametrize("series,expected", [
    ([(0, 20)], [10]),
    ([(0, 20), (5, 19)], []),
    ([(0, 20), (5, 20)], [10]),
    ([(0, 20), (5, 21), (12, 22)], [10, 22]),
    ([(0, 20), (3, 19), (6, 21)], [16]),
    ([(0, 20), (10, 19)], [10]),
    ([(0, 0)], []),
    ([(0, -5), (2, -4)], [12]),
])
def test_rise_alert_cases(spark, series, expected):
    df = readings(spark, [(i + 1, "k", t, float(v)) for i, (t, v) in enumerate(series)])
    got = sorted(r.alert_time for r in alerts.rise_alerts(df, 10).collect())
    assert got == expected


def test_history_cap(spark):
    df = readings(spark, [(i, "k", i, float(i)) for i in range(1, 6)])
    got = {r.seq: r.history for r in rolling.reading_history(df, 2).collect()}
    assert got == {1: [], 2: [1.0], 3: [1.0, 2.0], 4: [2.0, 3.0], 5: [3.0, 4.0]}
    full = {r.seq: r.history for r in rolling.reading_history(df, 0).collect()}
    assert full[5] == [1.0, 2.0, 3.0, 4.0]


def test_literal_sources(spark):
    from sensorflow.sources.literal import readings_from_rows, values

    # Made-up readings for the test.
    df = readings_from_rows(spark, [("s1", 5, 20.0), ("s2", 3, 21.5)])
    assert [(r.seq, r.id) for r in df.orderBy("seq").collect()] == [(0, "s1"), (1, "s2")]
    assert [r.value for r in values(spark, [3, 1, 2]).orderBy("seq").collect()] == [3, 1, 2]


def test_batch_ingest_writes_readings_and_quarantine(spark):
    import os
    import tempfile

    from sensorflow.sources.lines import write_ingest

    out = tempfile.mkdtemp(prefix="ingest-")
    df = lines_df(spark, ["a,1,2.5", "broken", "b,2,warm", "c,3,4"])
    write_ingest(df, os.path.join(out, "readings"), os.path.join(out, "quarantine"))
    good = {r.seq: (r.id, r.temperature) for r in spark.read.parquet(os.path.join(out, "readings")).collect()}
    bad = {r.seq: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert good == {1: ("a", 2.5), 4: ("c", 4.0)}
    assert bad == {2: "missing_field", 3: "bad_temperature"}
