"""Generated readings: reproducible, in range, spread over the ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorflow.sources.generate import generated_readings


def test_generated_readings_are_reproducible_and_bounded(spark):
    a = generated_readings(spark, 5000, seed=3, partitions=4)
    b = generated_readings(spark, 5000, seed=3, partitions=7)
    assert a.exceptAll(b).count() == 0 and a.count() == 5000
    stats = a.agg(F.min("temperature"), F.max("temperature"), F.countDistinct("id")).first()
    assert 35.0 <= stats[0] and stats[1] <= 45.0 and stats[2] == 10
    assert a.filter(F.bround("temperature", 2) != F.col("temperature")).count() == 0
    c = generated_readings(spark, 5000, seed=4)
    assert c.exceptAll(a).count() > 0
