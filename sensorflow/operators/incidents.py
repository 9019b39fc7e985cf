"""Incidents: runs of alerts of one sensor that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.alerts import rise_deadlines
from sensorflow.operators.rolling import with_previous
from sensorflow.operators.scan import Agg, prefix_scan
from sensorflow.session import checkpoint_root

COUNTS = ("jump_alerts", "rise_alerts")


def alert_times(readings: DataFrame, threshold: float = 10.0, interval: int = 10) -> DataFrame:
    """Number of jump and sustained-rise alerts per sensor and second: ``id, time, jump_alerts, rise_alerts``.

    A jump has the timestamp of its second reading, a rise that of its deadline, which is
    null beyond the 64-bit range.
    """
    readings = readings.select("id", "seq", "timestamp", "temperature")
    jumps = with_previous(readings).filter(F.abs(F.col("temperature") - F.col("previous")) >= threshold)
    alerts = jumps.select("id", F.col("timestamp").alias("time"), F.lit(1).alias("jump_alerts"), F.lit(0).alias("rise_alerts")).unionByName(
        rise_deadlines(readings, interval).select("id", F.col("alert_time").alias("time"), F.lit(0).alias("jump_alerts"), F.lit(1).alias("rise_alerts")))
    return alerts.groupBy("id", "time").agg(*(F.sum(c).alias(c) for c in COUNTS))


def incidents(alerts: DataFrame, gap: int = 60) -> DataFrame:
    """Maximal runs of ``alert_times`` of a sensor, each at most ``gap`` seconds after the one before.

    Returns ``id, start_time, end_time, jump_alerts, rise_alerts``.  Alerts without a time
    are an incident of their own.  Two prefix scans find the runs, so no sensor's alerts
    are gathered in one task.
    """
    # The scans read their input several times: that is these alerts, not the readings.
    checkpoint_root(alerts.sparkSession)
    alerts = alerts.checkpoint()
    timed = prefix_scan(alerts.filter("time is not null"), ["id"], ["time"], [Agg("_before", "max", F.col("time"), inclusive=False)])
    # A difference beyond the 64-bit range is null, and so is that of the first alert.
    starts = F.coalesce(F.try_subtract("time", "_before") > gap, F.lit(True))
    runs = prefix_scan(timed.withColumn("_starts", starts.cast("bigint")), ["id"], ["time"], [Agg("_run", "sum", F.col("_starts"))])
    untimed = alerts.filter("time is null").withColumn("_run", F.lit(0).cast("bigint"))
    return (runs.select("id", "time", *COUNTS, "_run").unionByName(untimed).groupBy("id", "_run")
            .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), *(F.sum(c).alias(c) for c in COUNTS)).drop("_run"))
