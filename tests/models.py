"""Row-by-row Python models of the stream semantics, used as brute-force oracles.

They walk the rows one at a time exactly as a single-threaded stream job
would, so they are slow but obviously faithful to the rules.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict

TS_RE = re.compile(r"[+-]?[0-9]+")
TEMP_RE = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
MIN_POSITIVE = 5e-324


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strip_control(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def parse_line(line):
    """(id, timestamp, temperature), None  or  None, reason."""
    if line is None:
        return None, "null_value"
    f = java_split(line, ",")
    if len(f) < 3:
        return None, "missing_field"
    if not TS_RE.fullmatch(f[1]) or not (-(2 ** 63) <= int(f[1]) < 2 ** 63):
        return None, "bad_timestamp"
    t = strip_control(f[2])
    if not TEMP_RE.fullmatch(t):
        return None, "bad_temperature"
    v = float(t)
    if not math.isfinite(v):
        return None, "bad_temperature"
    return (f[0], int(f[1]), v), None


def rolling(rows):
    """rows: (seq, id, ts, temp) in seq order -> {(output, seq): (id, ts, temp)}."""
    state = {}
    out = {}
    for seq, key, ts, temp in rows:
        s = state.get(key)
        if s is None:
            s = state[key] = {"hot": (ts, temp), "first_ts": ts, "sum": temp, "max_ts": ts, "max_t": temp}
        else:
            if temp > s["hot"][1]:
                s["hot"] = (ts, temp)
            s["sum"] += temp
            s["max_ts"] = max(s["max_ts"], ts)
            s["max_t"] = max(s["max_t"], temp)
        out[("maxTemperature", seq)] = (key, s["hot"][0], s["hot"][1])
        out[("sumTemperature", seq)] = (key, s["first_ts"], s["sum"])
        out[("reduceTemperature", seq)] = (key, s["max_ts"], s["max_t"])
    return out


def key_counts(rows):
    counts = defaultdict(int)
    out = {}
    for seq, key, *_ in rows:
        counts[key] += 1
        out[seq] = counts[key]
    return out


def jump_alerts(rows, threshold=10.0):
    prev = {}
    out = {}
    for seq, key, _ts, temp in rows:
        if key in prev and abs(temp - prev[key]) >= threshold:
            out[seq] = (key, prev[key], temp)
        prev[key] = temp
    return out


def rise_alerts(rows_by_key, interval):
    """rows_by_key: {key: [(time, temp), ...] in processing order} -> set of (key, deadline)."""
    out = set()
    for key, rows in rows_by_key.items():
        prev, pending = MIN_POSITIVE, None
        for t, temp in rows:
            if pending is not None and t >= pending:
                out.add((key, pending))
                pending = None
            if temp > prev:
                if pending is None:
                    pending = t + interval
            elif temp < prev:
                pending = None
            prev = temp
        if pending is not None:
            out.add((key, pending))
    return out


def window_min_lateness(rows, size=15, delay=2, lateness=5):
    """rows: (seq, id, ts, temp) in seq order -> {(id, end_ms, firing, trigger_seq): (seq, ts, temp)}."""
    out = {}
    max_ts = None
    on_time = {}
    updates = {}
    heap = []
    for seq, key, ts, temp in rows:
        wm = None if max_ts is None else max_ts - delay
        end = ts - ts % size + size
        cand = (temp, seq, ts)
        if wm is None or wm < end:
            w = (key, end)
            if w not in on_time:
                on_time[w] = cand
                heapq.heappush(heap, (end, key))
            else:
                on_time[w] = min(on_time[w], cand)
        elif wm < end + lateness:
            w = (key, end)
            updates[w] = min(updates[w], cand) if w in updates else cand
            best = min(updates[w], on_time[w]) if w in on_time else updates[w]
            out[(key, end * 1000, "update", seq)] = (best[1], best[2], best[0])
        else:
            out[(key, end * 1000, "late", seq)] = (seq, ts, temp)
        max_ts = ts if max_ts is None else max(max_ts, ts)
        # This arrival moves the watermark; windows it passes fire now.
        while heap and heap[0][0] <= max_ts - delay:
            w_end, k = heapq.heappop(heap)
            c = on_time[(k, w_end)]
            out[(k, w_end * 1000, "first", seq)] = (c[1], c[2], c[0])
    while heap:
        end, k = heapq.heappop(heap)
        c = on_time[(k, end)]
        out[(k, end * 1000, "first", None)] = (c[1], c[2], c[0])
    return out


def classes(rows, size=15, delay=2, lateness=5):
    """rows in seq order -> {seq: (end_ms, wm_ms, kind)}."""
    out = {}
    max_ts = None
    for seq, _key, ts, _temp in rows:
        wm = None if max_ts is None else max_ts - delay
        end = ts - ts % size + size
        if wm is None or wm < end:
            kind = "on_time"
        elif wm < end + lateness:
            kind = "update"
        else:
            kind = "late"
        out[seq] = (end * 1000, None if wm is None else wm * 1000, kind)
        max_ts = ts if max_ts is None else max(max_ts, ts)
    return out


def count_window_average(rows, size=10, slide=2):
    hist = defaultdict(list)
    out = {}
    for seq, key, _ts, temp in rows:
        h = hist[key]
        h.append(temp)
        n = len(h)
        if n % slide == 0:
            last = h[-min(n, size):]
            out[seq] = (key, len(last), sum(last) / len(last))
    return out


def sessions(rows, gap=60):
    """rows: (id, ts) -> {(id, start_ms): (end_ms, count)}."""
    by_key = defaultdict(list)
    for key, ts in rows:
        by_key[key].append(ts)
    out = {}
    for key, tss in by_key.items():
        tss.sort()
        start = last = tss[0]
        n = 0
        for t in tss:
            if t - last > gap:
                out[(key, start * 1000)] = ((last + gap) * 1000, n)
                start, n = t, 0
            last = t
            n += 1
        out[(key, start * 1000)] = ((last + gap) * 1000, n)
    return out
