"""Property tests on random small inputs against the row-by-row models."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorflow.operators import alerts, lateness, windows
from tests import helpers, models

READING_SCHEMA = "seq long, id string, timestamp long, temperature double"

# Made-up readings: few sensors, small time range (ties and disorder), few distinct temperatures.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=60),
              st.sampled_from([-1.0, 0.0, 5e-324, 10.0, 10.5, 20.0, 21.0])),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    return spark.createDataFrame([(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)], READING_SCHEMA)


@SETTINGS
@given(rows=rows_strategy)
def test_rise_alerts_property(spark, rows):
    by_key = defaultdict(list)
    ordered = sorted(((t, i + 1, k, v) for i, (k, t, v) in enumerate(rows)))
    for t, _seq, k, v in ordered:
        by_key[k].append((t, v))
    got = {(r.id, r.alert_time) for r in alerts.rise_alerts(_df(spark, rows), 10).collect()}
    assert got == models.rise_alerts(by_key, 10)


@SETTINGS
@given(rows=rows_strategy)
def test_window_firings_property(spark, rows):
    seq_rows = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    got = {(r.id, r.window_end_ms, r.firing, r.trigger_seq): (r.seq, r.timestamp, r.temperature)
           for r in lateness.window_min_firings(_df(spark, rows), 15, 2, 5).collect()}
    assert helpers.same_rows(got, models.window_min_lateness(seq_rows)) == []


@SETTINGS
@given(rows=rows_strategy)
def test_count_windows_property(spark, rows):
    seq_rows = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    got = {r.seq: (r.id, r.readings, r.avg_temperature)
           for r in windows.count_window_average(_df(spark, rows), 4, 2).collect()}
    assert helpers.same_rows(got, models.count_window_average(seq_rows, 4, 2)) == []


@SETTINGS
@given(rows=rows_strategy)
def test_rise_alerts_property_chunked(spark, chunked, rows):
    test_rise_alerts_property.hypothesis.inner_test(spark, rows)


@SETTINGS
@given(rows=rows_strategy)
def test_window_firings_property_chunked(spark, chunked, rows):
    test_window_firings_property.hypothesis.inner_test(spark, rows)
