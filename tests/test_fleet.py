"""Fleet reports against brute force."""

from __future__ import annotations

from collections import Counter

from sensorflow.plans import fleet
from tests import helpers


def test_fault_code_report(spark, sf001):
    rows = helpers.line_readings(sf001)
    n, dis, por, last = Counter(), Counter(), Counter(), {}
    for seq, k, _ts, t in rows:
        n[k] += 1
        dis[k] += t == -127.0
        por[k] += t == 85.0
        last[k] = t in (-127.0, 85.0)
    got = {r.id: (r.readings, r.disconnected, r.power_on_reset, r.last_is_fault)
           for r in fleet.fault_code_report(spark, sf001).collect()}
    assert got == {k: (n[k], dis[k], por[k], last[k]) for k in n}
    assert sum(v[1] + v[2] for v in got.values()) > 0


def test_sensor_coverage(spark, sf001):
    rows, _ = helpers.valid_records(sf001)
    stored = set(helpers.load(sf001, "sensor_temp")["id"])
    seen = Counter(k for _, k, _, _ in rows)
    got = {r.id: (r.status, r.readings) for r in fleet.sensor_coverage(spark, sf001).collect()}
    exp = {}
    for k in stored | set(seen):
        status = "active" if k in stored and k in seen else ("retired" if k in stored else "unstored")
        exp[k] = (status, seen.get(k, 0))
    assert got == exp
