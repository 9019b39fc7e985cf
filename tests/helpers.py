"""Shared helpers: load tables with pandas and compare results."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from tests import models


def load(data_dir: str, name: str):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas()


def line_readings(data_dir: str):
    """Accepted line readings per the Python model: [(seq, id, ts, temp)] in seq order."""
    df = load(data_dir, "reading_lines").sort_values("seq")
    out = []
    for seq, line in zip(df["seq"], df["line"]):
        parsed, _ = models.parse_line(line)
        if parsed:
            out.append((int(seq), parsed[0], parsed[1], parsed[2]))
    return out


def valid_records(data_dir: str):
    """Valid typed readings: [(seq, id, ts, temp)] in seq order, plus arrival ms by seq."""
    df = load(data_dir, "readings").sort_values("seq")
    rows, arrival = [], {}
    for seq, key, ts, temp, at in zip(df["seq"], df["id"], df["timestamp"], df["temperature"], df["arrived_at"]):
        if key is None or ts is None or (isinstance(ts, float) and math.isnan(ts)):
            continue
        if temp is None or not math.isfinite(temp):
            continue
        rows.append((int(seq), key, int(ts), float(temp)))
        arrival[int(seq)] = int(at.value // 1_000_000)
    return rows, arrival


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(actual: dict, expected: dict):
    """Compare keyed results; returns a list of up to 10 differences."""
    diffs = []
    for k in expected.keys() - actual.keys():
        diffs.append(("missing", k, expected[k]))
    for k in actual.keys() - expected.keys():
        diffs.append(("extra", k, actual[k]))
    for k in expected.keys() & actual.keys():
        e, a = expected[k], actual[k]
        e = e if isinstance(e, tuple) else (e,)
        a = a if isinstance(a, tuple) else (a,)
        if len(e) != len(a) or not all(close(x, y) for x, y in zip(a, e)):
            diffs.append(("diff", k, a, e))
    return diffs[:10]
