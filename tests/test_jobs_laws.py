"""Jobs on the sample tables checked against brute-force results and their laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import keyed, text, windowed
from sensorflow.sources.lines import parse_lines
from sensorflow.sources.tables import read_table
from tests import helpers, models


def _records(spark, d):
    return read_table(spark, d, "readings").select("seq", "id", "timestamp", "temperature")


def test_placement_laws(spark, sf001):
    recs = _records(spark, sf001)
    total = recs.count()
    in_parts = recs.rdd.getNumPartitions()

    rr = keyed.rebalance_round_robin(spark, sf001, 8)
    sizes = Counter(r.partition for r in rr.select("partition").collect())
    assert sum(sizes.values()) == total and set(sizes) <= set(range(8))
    assert max(sizes.values()) <= math.ceil(total / 8) + in_parts

    one = keyed.single_partition(spark, sf001)
    assert one.rdd.getNumPartitions() == 1 and {r.partition for r in one.collect()} == {0}

    h = keyed.hash_partition_by_key(spark, sf001, 8).collect()
    by_key = defaultdict(set)
    for r in h:
        by_key[r.id].add(r.partition)
    assert len(h) == total and all(len(p) == 1 for p in by_key.values())

    a = {r.seq: r.partition for r in keyed.random_shuffle(spark, sf001, 8, 7).collect()}
    b = {r.seq: r.partition for r in keyed.random_shuffle(spark, sf001, 8, 7).collect()}
    assert a == b and len(a) == total
    counts = Counter(a.values())
    sd = math.sqrt(total * (1 / 8) * (7 / 8))
    assert all(abs(c - total / 8) <= 5 * sd for c in counts.values())

    copies = keyed.broadcast_copies(spark, sf001, 4)
    assert copies.count() == 4 * total
    assert copies.groupBy("seq").agg(F.countDistinct("partition").alias("n")).filter("n != 4").count() == 0
    placed = copies.withColumn("_real", F.spark_partition_id()).filter("_real != partition").count()
    assert placed == 0


def test_rescale_keeps_input_partitions_together(spark, sf001):
    recs = _records(spark, sf001).repartition(6)
    tagged = recs.withColumn("_in", F.spark_partition_id())
    from sensorflow.operators.partitioning import rescale

    out = rescale(tagged, 2).collect()
    groups = defaultdict(set)
    for r in out:
        groups[r._in].add(r.partition)
    assert len(out) == recs.count() and all(len(p) == 1 for p in groups.values())


def test_quantiles_within_rank_error(spark, sf001):
    rows, _ = helpers.valid_records(sf001)
    temps = defaultdict(list)
    for _, k, _, t in rows:
        temps[k].append(t)
    for r in text.approx_temperature_quantiles(spark, sf001).collect():
        vals = sorted(temps[r.id])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_distinct_words_within_ten_percent(spark, sf001):
    lines = helpers.load(sf001, "text_lines")
    exact = defaultdict(set)
    counts = Counter()
    ntok = Counter()
    for path, line in zip(lines["path"], lines["line"]):
        toks = models.java_split(line, " ")
        exact[path].update(toks)
        counts[path] += 1
        ntok[path] += len(toks)
    for r in text.approx_distinct_words(spark, sf001).collect():
        assert r.lines == counts[r.path] and r.tokens == ntok[r.path]
        assert abs(r.distinct_tokens - len(exact[r.path])) <= 0.1 * len(exact[r.path])


def test_word_count_matches_model(spark, sf001):
    lines = helpers.load(sf001, "text_lines")
    exp = Counter()
    for line in lines["line"]:
        exp.update(models.java_split(line, " "))
    got = {r.word: r["count"] for r in text.word_count_batch(spark, sf001).collect()}
    assert got == dict(exp)


def test_running_word_count_matches_model(spark, sf001):
    lines = helpers.load(sf001, "text_lines").sort_values("line_id")
    seen = Counter()
    exp = {}
    for lid, line in zip(lines["line_id"], lines["line"]):
        for pos, w in enumerate(models.java_split(line, " ")):
            seen[w] += 1
            exp[(int(lid), pos)] = (w, seen[w])
    got = {(r.line_id, r.pos): (r.word, r["count"]) for r in text.running_word_count(spark, sf001).collect()}
    assert got == exp


@pytest.mark.parametrize("job", ["tumbling_window_min", "window_sum_first", "sensor_window_stats",
                                 "arrival_window_counts", "arrival_window_min", "sliding_window_counts",
                                 "count_window_tumbling_average", "event_watermarks",
                                 "ascending_order_violations", "late_data_report", "event_time_timers"])
def test_window_jobs_against_brute_force(spark, sf001, job):
    rows, arrival = helpers.valid_records(sf001)
    got_df = getattr(windowed, job)(spark, sf001)
    got = [r.asDict() for r in got_df.collect()]
    exp = BRUTE[job](rows, arrival)
    key_cols = list(exp[0].keys())[:KEYS[job]] if exp else []
    g = {tuple(r[c] for c in key_cols): r for r in got}
    e = {tuple(r[c] for c in key_cols): r for r in exp}
    assert g.keys() == e.keys()
    for k, er in e.items():
        for c, v in er.items():
            assert helpers.close(g[k][c], v), (job, k, c, g[k][c], v)


def _tumbling(rows, time_of, size=15):
    groups = defaultdict(list)
    for seq, k, ts, t in rows:
        s = time_of(seq, ts)
        groups[(k, (s - s % size + size) * 1000)].append((seq, ts, t))
    return groups


def _min_rows(groups):
    out = []
    for (k, end), g in groups.items():
        t, seq, ts = min((t, seq, ts) for seq, ts, t in g)
        out.append({"id": k, "window_end_ms": end, "seq": seq, "timestamp": ts, "temperature": t})
    return out


def _sum_first(rows, arrival):
    out = []
    for (k, end), g in _tumbling(rows, lambda s, ts: ts).items():
        seq, ts, _ = min(g)
        out.append({"id": k, "window_end_ms": end, "seq": seq, "timestamp": ts,
                    "temperature": sum(t for _, _, t in sorted(g))})
    return out


def _stats(rows, arrival):
    out = []
    for (k, end), g in _tumbling(rows, lambda s, ts: ts).items():
        g = sorted(g)
        ts_ = [t for _, _, t in g]
        out.append({"id": k, "window_end_ms": end, "count": len(g), "min_temperature": min(ts_),
                    "max_temperature": max(ts_), "avg_temperature": sum(ts_) / len(ts_),
                    "first_temperature": ts_[0], "last_temperature": ts_[-1]})
    return out


def _sliding(rows, arrival, size=15, slide=2):
    c = Counter()
    for _, k, ts, _ in rows:
        kmax = ts // slide
        kk = kmax
        while slide * kk + size > ts:
            c[(k, kk)] += 1
            kk -= 1
    return [{"id": k, "window_start_ms": kk * slide * 1000, "window_end_ms": kk * slide * 1000 + size * 1000,
             "count": n} for (k, kk), n in c.items()]


def _tumbling_count_avg(rows, arrival, size=10):
    per = defaultdict(list)
    out = []
    for seq, k, _, t in rows:
        per[k].append(t)
        if len(per[k]) % size == 0:
            out.append({"seq": seq, "id": k, "avg_temperature": sum(per[k][-size:]) / size})
    return out


def _watermarks(rows, arrival, delay=2):
    out, mx = [], None
    for seq, k, ts, _ in rows:
        out.append({"seq": seq, "id": k, "timestamp": ts,
                    "watermark_ms": None if mx is None else (mx - delay) * 1000})
        mx = ts if mx is None else max(mx, ts)
    return out


def _violations(rows, arrival):
    out, mx = [], None
    for seq, k, ts, _ in rows:
        if mx is not None and ts < mx:
            out.append({"seq": seq, "id": k, "timestamp": ts, "max_before": mx})
        mx = ts if mx is None else max(mx, ts)
    return out


def _late_report(rows, arrival):
    cls = models.classes(rows)
    per = defaultdict(Counter)
    for seq, k, _, _ in rows:
        per[k]["readings"] += 1
        per[k][cls[seq][2]] += 1
    return [{"id": k, "readings": c["readings"], "on_time": c["on_time"], "update": c["update"],
             "late": c["late"]} for k, c in per.items()]


def _timers(rows, arrival):
    c = Counter((k, (ts + 10) * 1000) for _, k, ts, _ in rows)
    return [{"id": k, "timer_ms": t, "readings": n} for (k, t), n in c.items()]


BRUTE = {
    "tumbling_window_min": lambda rows, arr: _min_rows(_tumbling(rows, lambda s, ts: ts)),
    "arrival_window_min": lambda rows, arr: _min_rows(_tumbling(rows, lambda s, ts: arr[s] // 1000)),
    "arrival_window_counts": lambda rows, arr: [
        {"id": k, "window_end_ms": e, "count": len(g)}
        for (k, e), g in _tumbling(rows, lambda s, ts: arr[s] // 1000).items()],
    "window_sum_first": _sum_first,
    "sensor_window_stats": _stats,
    "sliding_window_counts": _sliding,
    "count_window_tumbling_average": _tumbling_count_avg,
    "event_watermarks": _watermarks,
    "ascending_order_violations": _violations,
    "late_data_report": _late_report,
    "event_time_timers": _timers,
}
KEYS = {"tumbling_window_min": 2, "arrival_window_min": 2, "arrival_window_counts": 2, "window_sum_first": 2,
        "sensor_window_stats": 2, "sliding_window_counts": 2, "count_window_tumbling_average": 1,
        "event_watermarks": 1, "ascending_order_violations": 1, "late_data_report": 1, "event_time_timers": 2}
