"""Alerts on sensors that have gone silent.

A reading's deadline is its arrival plus a limit.  Its sensor is silent if the next
reading arrives at the deadline or later, or if there is none yet while any other
sensor's reading has arrived by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Agg, prefix_scan
from sensorflow.sources.lines import accepted, parse_lines
from sensorflow.streaming.ingest import start_ingest
from sensorflow.streaming.runs import await_query
from sensorflow.streaming.state import StateTable

SENSOR = "id string, seq bigint, arrived_at timestamp, latest timestamp"
ALERT = "id string, last_seq bigint, alert_at timestamp, resumed_at timestamp"


def last_signs(changes: DataFrame) -> DataFrame:
    """Each sensor's last reading by ``seq``, and the ``latest`` arrival of any of its readings."""
    return changes.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("arrived_at", "seq").alias("arrived_at"), F.max("latest").alias("latest"))


class SilenceWatch:
    """Takes in sensor lines in the order of ``seq``; all tables are in ``folder``.

    ``raised`` has an alert from the micro-batch on in which the silence became known,
    ``ended`` has the alerts of sensors that came back.  Micro-batches that run again
    replace what they wrote.
    """

    def __init__(self, spark, folder: str, limit: int = 600):
        self.spark, self.folder, self.limit = spark, folder, limit
        self.sensors = StateTable(spark, f"{folder}/sensors", SENSOR, last_signs)

    def _deadline(self, arrived_at: Column) -> Column:
        return F.timestamp_add("SECOND", F.lit(self.limit), arrived_at)

    def _silent(self, sensors: DataFrame) -> DataFrame:
        """The sensors without a sign of life until their deadline, as open alerts."""
        now = sensors.agg(F.max("latest")).first()[0]
        deadline = self._deadline(F.col("arrived_at"))
        return sensors.filter(deadline <= F.lit(now)).select("id", F.col("seq").alias("last_seq"), deadline.alias("alert_at"),
                                                             F.lit(None).cast("timestamp").alias("resumed_at"))

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of lines."""
        new = accepted(parse_lines(batch), ["id", "seq", "arrived_at"])
        before = self.sensors.before(batch_id)
        earlier = before.join(new.select("id").distinct(), "id", "left_semi").select("id", "seq", "arrived_at")
        sign = F.struct("seq", "arrived_at")
        followed = prefix_scan(new.unionByName(earlier), ["id"], ["seq"], [Agg("last", "last", sign, inclusive=False)])
        deadline = self._deadline(F.col("last.arrived_at"))
        ended = followed.filter(F.col("arrived_at") >= deadline).select(
            "id", F.col("last.seq").alias("last_seq"), deadline.alias("alert_at"), F.col("arrived_at").alias("resumed_at"))
        ended.write.mode("overwrite").parquet(f"{self.folder}/ended/batch_id={batch_id}")
        self.sensors.add(last_signs(new.withColumn("latest", F.col("arrived_at"))), batch_id)
        raised = self._silent(self.sensors.before(batch_id + 1)).join(self._silent(before).select("last_seq"), "last_seq", "left_anti")
        raised.select("id", "last_seq", "alert_at").write.mode("overwrite").parquet(f"{self.folder}/raised/batch_id={batch_id}")

    def run(self, lines: DataFrame) -> None:
        """Take in what is new in the stream ``lines``, resuming after the last finished micro-batch."""
        await_query(start_ingest(lines, self.take_in, f"{self.folder}/checkpoint"))

    def alerts(self) -> DataFrame:
        """All alerts so far: ``id, last_seq, alert_at, resumed_at``, the last null while a sensor is silent."""
        ended = self.spark.read.schema(ALERT).parquet(f"{self.folder}/ended")
        return ended.select("id", "last_seq", "alert_at", "resumed_at").unionByName(self._silent(self.sensors.latest()))
