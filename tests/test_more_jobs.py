"""More jobs on the sample tables against brute force or their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sensorflow.plans import keyed, streams, windowed
from tests import helpers, models


def test_split_and_merge_law(spark, sf001):
    df = keyed.split_and_merge(spark, sf001, clock=F.lit(7))
    counts = Counter(r.output for r in df.collect())
    n = len(helpers.line_readings(sf001))
    assert counts["high"] + counts["low"] == n and counts["allStream"] == n
    high = {r.seq for r in df.filter("output = 'high'").collect()}
    restamped = {r.seq for r in df.filter("output = 'allStream' AND timestamp = 7").collect()}
    assert high <= restamped


def test_alert_summary_matches_models(spark, sf001):
    rows, _ = helpers.valid_records(sf001)
    readings = Counter(k for _, k, _, _ in rows)
    jumps = Counter(v[0] for v in models.jump_alerts(rows).values())
    by_key = defaultdict(list)
    for seq, k, ts, t in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key[k].append((ts, t))
    rises = Counter(k for k, _ in models.rise_alerts(by_key, 10))
    got = {r.id: (r.readings, r.jump_alerts, r.rise_alerts) for r in keyed.alert_summary(spark, sf001).collect()}
    assert got == {k: (readings[k], jumps[k], rises[k]) for k in readings}


def test_stream_window_counts_are_final_and_bounded(spark, sf001):
    got = streams.stream_window_counts_watermark(spark, sf001).collect()
    batch = {(r.id, r.window_end_ms): r["count"] for r in windowed.tumbling_window_min(spark, sf001)
             .join(windowed.sensor_window_stats(spark, sf001).select("id", "window_end_ms", "count"),
                   ["id", "window_end_ms"]).collect()}
    keys = [(r.id, r.window_end_ms) for r in got]
    assert len(keys) == len(set(keys))
    assert all(0 < r["count"] <= batch[(r.id, r.window_end_ms)] for r in got)
