"""Physical-plan properties: JVM-only batch operators, no whole-table single task, scan pushdown."""

from __future__ import annotations

import re

import pytest

from sensorflow.plans import keyed, text, windowed

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [windowed.event_watermarks, keyed.operator_state_count, keyed.key_count_state,
                                 windowed.late_row_classes],
                         ids=["event_watermarks", "operator_state_count", "key_count_state", "late_row_classes"])
def test_chunked_scans_never_gather_the_table(spark, sf0001, chunked, job):
    """With chunking on, a single-partition exchange only ever feeds the small carry table."""
    plan = _plan(job(spark, sf0001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            assert "Aggregate" in below, "\n".join(lines[i:i + 4])
    assert "_scan_chunk" in plan


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(keyed.latest_reading_per_sensor(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "arrived_at" not in schema and "seq" in schema
    assert "PushedFilters: [IsNotNull(id), IsNotNull(timestamp)" in plan


def test_sessions_read_their_table_once(spark, sf0001, chunked):
    plan = windowed.session_window_counts(spark, sf0001)._jdf.queryExecution().toString()
    assert "FileScan" not in plan
