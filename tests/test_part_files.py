"""Stream jobs on tables of several part files give the rows of the single-file tables."""

import os

import pytest
from pyspark.errors import AnalysisException

from sensorflow.plans import streams
from sensorflow.session import checkpoint_root
from sensorflow.streaming.counters import _committed_total

TABLES = ("reading_lines", "readings", "topic_records")


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The tables cut into three files each, with mixed arrival order."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", ["line_stream_echo", "topic_string_stream", "checkpointed_reading_stream", "ingest_reading_lines",
                                 "ingest_topic_readings", "id_length_timers", "stream_window_counts_watermark"])
def test_same_rows_from_part_files(spark, sf0001, parts, job):
    found = rows(getattr(streams, job)(spark, parts))
    assert found
    assert found == rows(getattr(streams, job)(spark, sf0001))


def test_global_count_follows_seq_over_part_files(spark, parts):
    found = [(r["seq"], r["count"]) for r in streams.operator_state_count(spark, parts).collect()]
    assert [count for _, count in sorted(found)] == list(range(1, len(found) + 1)) and found


def test_running_count_follows_seq_over_part_files(spark, parts):
    per_sensor = {}
    for r in streams.resume_running_count(spark, parts).orderBy("seq").collect():
        per_sensor[r["id"]] = per_sensor.get(r["id"], 0) + 1
        assert r["count"] == per_sensor[r["id"]]
    assert per_sensor


def test_unreadable_totals_are_an_error(spark, tmp_path):
    assert _committed_total(spark, str(tmp_path), 5) == 0
    (tmp_path / "_totals").mkdir()
    with pytest.raises(AnalysisException):
        _committed_total(spark, str(tmp_path), 5)


def test_cluster_needs_shared_checkpoints():
    class Conf:
        def get(self, key, default=None):
            return {"spark.master": "spark://host:7077"}.get(key, default)

    class Session:
        conf = Conf()

    with pytest.raises(ValueError, match="shared storage"):
        checkpoint_root(Session())
