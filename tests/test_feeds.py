"""As-of matches, resampled readings and late corrections: worked examples, and a hot sensor in many chunks."""

from __future__ import annotations

import random

from sensorflow.operators import lateness, windows
from sensorflow.operators.asof import with_latest_event

READINGS = "seq long, id string, timestamp long, temperature double"


def made_up(seed: int, n: int):
    """Readings of which one sensor has most, with equal and extreme times."""
    draw = random.Random(seed)
    rows = [(k, draw.choice(["hot"] * 8 + ["a", "b", "é"]), draw.randrange(-200, 2000), round(draw.uniform(-5, 40), 2)) for k in range(n)]
    return rows + [(n, "hot", 2**63 - 1, 1.0), (n + 1, "hot", -(2**63), 2.0), (n + 2, "c", 5, 3.0)]


def test_matches_follow_time_not_arrival(spark, chunked):
    rows, events = made_up(1, 700), made_up(2, 500)
    got = with_latest_event(spark.createDataFrame(rows, READINGS), spark.createDataFrame(events, READINGS)).collect()
    expected = {}
    for seq, key, time, _ in rows:
        known = [(t, s, v) for s, k, t, v in events if k == key and t <= time]
        expected[seq] = max(known, default=None)
    assert len(got) == len(rows)
    assert {r.seq: r.event and (r.event.timestamp, r.event.seq, r.event.temperature) for r in got} == expected


def test_matches_of_the_worked_example(spark):
    events = spark.createDataFrame([(1, "a", 10, 1.0), (2, "a", 20, 2.0)], READINGS)
    rows = spark.createDataFrame([(k, "a", t, 0.0) for k, t in enumerate((9, 10, 19, 25))], READINGS)
    got = {r.timestamp: r.event and r.event.timestamp for r in with_latest_event(rows, events).collect()}
    assert got == {9: None, 10: 10, 19: 10, 25: 20}
    assert with_latest_event(rows, events.limit(0)).where("event is null").count() == 4


def resampled(rows, step=60, max_fill=5):
    slots = {}
    for _, key, time, temp in rows:
        slots.setdefault((key, time // step), []).append(temp)
    out = {}
    for (key, k), temps in slots.items():
        out[key, k * step] = (len(temps), sum(temps) / len(temps))
        later = [other for name, other in slots if name == key and other > k]
        for i in range(1, min(min(later, default=k) - k - 1, max_fill) + 1):
            out[key, (k + i) * step] = (0, sum(temps) / len(temps))
    return out


def test_resampled_slots(spark, chunked):
    example = [(1, "a", 0, 20.0), (2, "a", 30, 22.0), (3, "a", 150, 25.0), (4, "a", 900, 30.0)]
    got = {r.slot_start: (r.readings, r.temperature) for r in windows.resampled(spark.createDataFrame(example, READINGS)).collect()}
    assert got == {0: (2, 21.0), 60: (0, 21.0), 120: (1, 25.0), **{s: (0, 25.0) for s in range(180, 421, 60)}, 900: (1, 30.0)}
    rows = [r for r in made_up(3, 600) if abs(r[2]) < 2**62] + [(9000, "far", 0, 1.0), (9001, "far", 2**50, 2.0)]
    for max_fill in (0, 5):
        found = windows.resampled(spark.createDataFrame(rows, READINGS), 60, max_fill).collect()
        got = {(r.id, r.slot_start): (r.readings, round(r.temperature, 6)) for r in found}
        assert got == {k: (n, round(t, 6)) for k, (n, t) in resampled(rows, 60, max_fill).items()} and len(got) == len(found)


def test_corrections_of_the_worked_example(spark):
    rows = spark.createDataFrame([(1, "a", 0, 20.0), (2, "a", 75, 21.0), (3, "a", 3, 22.0), (4, "b", 1, 5.0)], READINGS)
    classes = lateness.classified(rows, 15, 0, 60)
    got = lateness.corrected_sums(lateness.published_sums(classes), lateness.late_side_output(classes)).collect()
    assert {tuple(r) for r in got} == {("a", 15000, 1, 1, 20.0, 42.0), ("b", 15000, 0, 1, None, 5.0)}
