"""Streams with state by key, cut into micro-batches and stopped in between, against row-by-row models."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.functions.readings import valid_reading
from sensorflow.plans import streams
from sensorflow.plans import keyed as keyed_plans
from sensorflow.sources.tables import read_table
from sensorflow.streaming import keyed
from sensorflow.streaming.monitor import SensorMonitor
from sensorflow.streaming.sources import table_stream
from sensorflow.streaming.state import StateTable
from tests import helpers, models


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


class Feed:
    """A table that arrives in parts, each a file newer than those before."""

    def __init__(self, spark, source: str, name: str, order: str, folder, parts: int = 3):
        self.spark, self.name, self.folder, self.landed = spark, name, str(folder), 0
        rows = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by(order)
        cuts = [k * len(rows) // parts for k in range(parts + 1)]
        self.parts = [rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
        os.makedirs(f"{self.folder}/{name}.parquet")

    def land(self, n: int = 1):
        """The stream after ``n`` more parts have arrived, one file to a micro-batch."""
        for _ in range(n):
            path = f"{self.folder}/{self.name}.parquet/{self.landed}.parquet"
            pq.write_table(self.parts[self.landed], path)
            os.utime(path, (1_000_000 + self.landed,) * 2)
            self.landed += 1
        return table_stream(self.spark, self.folder, self.name, 1)


def payload(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def test_topic_table_follows_offsets(spark, tables, tmp_path):
    feed = Feed(spark, tables, "topic_records", "offset", tmp_path)
    keyed.topic_table(feed.land(), f"{tmp_path}/run")
    got = keyed.topic_table(feed.land(2), f"{tmp_path}/run").collect()
    state = {}
    for r in helpers.load(tables, "topic_records").sort_values("offset").itertuples():
        if r.topic == "sensor" and r.key is not None:
            place = (r.partition, bytes(r.key))
            if r.value is None:
                state.pop(place, None)
            elif found := models.parse_line(payload(r.value))[0]:
                state[place] = (r.offset, *found)
    assert {(r.partition, bytes(r.key)): (r.offset, r.id, r.timestamp, r.temperature) for r in got} == state and len(got) == len(state)
    whole = streams.topic_to_table(spark, tables)
    assert sorted(map(str, whole.collect())) == sorted(map(str, got))
    assert spark.read.parquet(f"{tmp_path}/run/quarantine").filter("reason = 'null_value'").count() == 0


def test_topic_table_keeps_deletions_if_older_records_come_later(spark, tmp_path):
    rows = [(0, b"a", 5, b"a,1,20.0"), (0, b"a", 7, None), (0, b"b", 8, b"b,1,20.0"), (0, b"a", 6, b"a,2,21.0"), (0, b"b", 9, b"bad"), (1, b"a", 1, b"x,3,1")]
    state = StateTable(spark, str(tmp_path / "s"), keyed.ENTRY, keyed.last_entries, whole_every=2)
    for batch_id, (partition, key, offset, value) in enumerate(rows):
        found = models.parse_line(payload(value))[0] if value else (None,) * 3
        if found:
            for _ in range(2):  # a micro-batch that runs again
                state.add(spark.createDataFrame([(partition, key, offset, *found)], keyed.ENTRY), batch_id)
        else:
            state.add(spark.createDataFrame([], keyed.ENTRY), batch_id)
        assert state.before(batch_id + 1).exceptAll(state.latest()).isEmpty()
    assert {(r.partition, bytes(r.key), r.offset, r.id) for r in state.latest().collect()} == {(0, b"a", 7, None), (0, b"b", 8, "b"), (1, b"a", 1, "x")}


def test_origin_maps(spark, tables, tmp_path):
    feed = Feed(spark, tables, "reading_lines", "seq", tmp_path)
    keyed.origin_maps(feed.land(), f"{tmp_path}/run")
    got = {(r.id, r.origin): tuple(r)[2:] for r in keyed.origin_maps(feed.land(2), f"{tmp_path}/run").collect()}
    origins = helpers.load(tables, "reading_lines").set_index("seq")["origin"]
    expected = {}
    for seq, key, ts, temp in helpers.line_readings(tables):
        place = (key, origins[seq])
        expected[place] = (expected.get(place, (0,))[0] + 1, seq, ts, temp)
    assert got == expected
    assert {(r.id, r.origin): tuple(r)[2:] for r in streams.sensor_origin_map(spark, tables).collect()} == expected


@pytest.mark.parametrize("max_len", [10, 1, 0])
def test_histories_equal_the_batch_form(spark, sf0001, tmp_path, max_len):
    feed = Feed(spark, sf0001, "readings", "seq", tmp_path)
    keyed.histories(feed.land().filter(valid_reading()), f"{tmp_path}/run", max_len)
    got = keyed.histories(feed.land(2).filter(valid_reading()), f"{tmp_path}/run", max_len)
    expected = keyed_plans.reading_history(spark, sf0001, max_len)
    assert {r.seq: (r.id, r.history) for r in got.collect()} == {r.seq: (r.id, r.history) for r in expected.collect()}
    assert got.count() == expected.count()


def monitored(tables):
    """Per sensor: readings, dropped, temperature, jump alerts, rise alerts."""
    arrived = {int(s): int(t.value // 1_000_000) for s, t in helpers.load(tables, "reading_lines").set_index("seq")["arrived_at"].items()}
    seen, kept, dropped = set(), defaultdict(list), defaultdict(int)
    for seq, key, ts, temp in helpers.line_readings(tables):
        if (key, ts, temp) in seen:
            dropped[key] += 1
        else:
            seen.add((key, ts, temp))
            kept[key].append((seq, arrived[seq], temp))
    rises = defaultdict(int)
    for key, _ in models.rise_alerts({k: [(ms, t) for _, ms, t in rows] for k, rows in kept.items()}, 10_000):
        rises[key] += 1
    return {k: (len(rows), dropped[k], rows[-1][2], sum(abs(b[2] - a[2]) >= 10 for a, b in zip(rows, rows[1:])), rises[k]) for k, rows in kept.items()}


def test_monitor_in_one_run_and_with_stops(spark, tables, tmp_path):
    expected = monitored(tables)
    whole = streams.monitor_sensors(spark, tables).collect()
    assert {r.id: (r.readings, r.dropped, r.temperature, r.jump_alerts, r.rise_alerts) for r in whole} == expected
    before = dict(helpers.load(tables, "sensor_temp")[["id", "temp"]].itertuples(index=False))
    assert all(helpers.close(r.stored_before, before.get(r.id)) or before[r.id] != before[r.id] for r in whole)

    feed = Feed(spark, tables, "reading_lines", "seq", tmp_path, parts=5)
    for n in (2, 3):
        monitor = SensorMonitor(spark, f"{tmp_path}/run")
        monitor.run(feed.land(n))
    assert {r.id: tuple(r)[1:] for r in monitor.report().collect()} == expected
    assert monitor.alerts().count() == sum(v[3] + v[4] for v in expected.values())
    assert spark.read.parquet(f"{tmp_path}/run/readings").count() == sum(v[0] for v in expected.values())
    stored = {r.id: r.temp for r in monitor.stored(read_table(spark, tables, "sensor_temp")).collect()}
    assert stored.keys() == before.keys() | expected.keys() and all(stored[k] == v[2] for k, v in expected.items())


def test_pending_rises_go_on_across_micro_batches(spark, tmp_path):
    """Made-up readings of one sensor, one to a micro-batch, with equal values, drops and negative temperatures."""
    steps = [(0, -5.0), (2, -4.0), (5, -4.0), (12, -4.0), (13, -3.0), (20, -6.0), (21, 1.0), (31, 0.5), (32, 2.0), (33, 3.0), (60, 3.0), (61, 9.0)]
    monitor = SensorMonitor(spark, str(tmp_path / "run"))
    for batch_id, (second, temp) in enumerate(steps):
        line = spark.createDataFrame([(batch_id, "o", f"a,{second},{temp}")], "seq long, origin string, line string")
        monitor.take_in(line.withColumn("arrived_at", F.timestamp_seconds(F.lit(second))), batch_id)
    got = {(r.id, r.alert_time_ms) for r in monitor.alerts().filter("kind = 'rise'").collect()}
    assert got == models.rise_alerts({"a": [(1000 * s, t) for s, t in steps]}, 10_000)
    assert len(got) > 2


def test_monitor_goes_through_lines_and_readings_few_times(spark, monkeypatch, tmp_path):
    passes = {name: spark.sparkContext.accumulator(0) for name in ("lines", "readings")}

    def counted(df, name):
        total = passes[name]

        def count(batches):
            for batch in batches:
                total.add(len(batch))
                yield batch

        return df.mapInPandas(count, df.schema)

    read = SensorMonitor._read
    monkeypatch.setattr(SensorMonitor, "_read", lambda self, table, *a: counted(read(self, table, *a), table) if table == "readings" else read(self, table, *a))
    monitor = SensorMonitor(spark, str(tmp_path / "run"))
    lines = spark.range(100).selectExpr("id seq", "timestamp_seconds(id) arrived_at", "'o' origin", "concat('s', id % 2, ',', id, ',2.0') line")
    monitor.take_in(counted(lines, "lines"), 0)
    assert passes["lines"].value == 2 * 100 and passes["readings"].value <= 4 * 100
    # s0 repeats a reading and sends a new one twice, s1 only repeats one, and s2 is new.
    later = [(200, "s0,0,2.0"), (201, "s0,200,20.0"), (202, "s0,200,20.0"), (203, "s1,1,2.0"), (204, "s2,1,-1.0"), (205, "bad")]
    monitor.take_in(spark.createDataFrame(later, "seq long, line string").selectExpr("seq", "timestamp_seconds(seq) arrived_at", "'o' origin", "line"), 1)
    assert {tuple(r) for r in monitor.report().collect()} == {("s0", 51, 2, 20.0, 1, 2), ("s1", 50, 1, 2.0, 0, 1), ("s2", 1, 0, -1.0, 0, 0)}
