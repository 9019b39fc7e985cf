"""The sensor feed as one restartable job: ingest, quarantine, removal of repeats, alerts, stored temperatures.

Every micro-batch writes its part of each table to a folder of its own, from what earlier
ones have written.  A micro-batch that runs again replaces its folders, so a stop at
any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensorflow.operators.alerts import rise_deadlines
from sensorflow.operators.quality import dedupe_replays
from sensorflow.operators.rolling import jump_alerts
from sensorflow.session import shuffles_sized_for
from sensorflow.sources.lines import accepted, parse_lines, rejected
from sensorflow.streaming.ingest import start_ingest
from sensorflow.streaming.runs import await_query
from sensorflow.streaming.state import StateTable

READINGS = "seq bigint, arrived_at timestamp, id string, timestamp bigint, temperature double, copies bigint, batch_id int"
ALERTS = "kind string, id string, seq bigint, alert_time_ms bigint"
#: Totals of a micro-batch's sensors, their last new reading, and the one before the micro-batch.
SEEN = ("id string, copies bigint, readings bigint, seq bigint, temperature double, end_ms bigint, "
        "earlier struct<seq: bigint, temperature: double, armed_ms: bigint>, batch_id int")
#: Counts so far, and a sensor's latest reading with the time at which a pending alert was set off.
SENSORS = ("id string, readings bigint, dropped bigint, jump_alerts bigint, rise_alerts bigint, "
           "last struct<seq: bigint, temperature: double, armed_ms: bigint>")
COUNTS = ("readings", "dropped", "jump_alerts", "rise_alerts")


def summed(changes: DataFrame) -> DataFrame:
    """One row for each sensor: counts summed up, the latest reading kept."""
    return changes.groupBy("id").agg(*(F.sum(c).alias(c) for c in COUNTS), F.max("last").alias("last"))


class SensorMonitor:
    """Takes in sensor lines in the order of ``seq``; all tables are in ``folder``.

    ``readings`` has each distinct reading once, ``quarantine`` the rejected lines, ``alerts``
    the jumps and sustained rises, and ``sensors`` the state of every sensor.
    """

    def __init__(self, spark, folder: str, threshold: float = 10.0, interval_ms: int = 10_000):
        self.spark, self.folder, self.threshold, self.interval_ms = spark, folder, threshold, interval_ms
        self.sensors = StateTable(spark, f"{folder}/sensors", SENSORS, summed)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch_id={batch_id}")

    def _read(self, table: str, schema: str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}/batch_id={batch_id}").drop("batch_id")

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of lines."""
        # Parsing lines twice takes less time and memory than keeping them parsed.  They are counted the first time.
        counted = Observation()
        self._write(rejected(parse_lines(batch.observe(counted, F.count(F.lit(1)).alias("lines")))), "quarantine", batch_id)
        lines = counted.get["lines"]
        with shuffles_sized_for(self.spark, lines), shuffles_sized_for(batch.sparkSession, lines):
            self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        first = dedupe_replays(accepted(parse_lines(batch), ["seq", "arrived_at", "id", "timestamp", "temperature"]))
        if batch_id == 0:
            self._write(first, "readings", batch_id)
            arrivals = kept = self._read("readings", READINGS, batch_id)
        else:
            self._write(first, "arrivals", batch_id)
            arrivals = self._read("arrivals", READINGS, batch_id)
            same = ["id", "timestamp", "temperature"]
            known = self.spark.read.schema(READINGS).parquet(f"{self.folder}/readings").filter(F.col("batch_id") < batch_id)
            self._write(arrivals.join(known.select(*same), same, "left_anti").select(*arrivals.columns), "readings", batch_id)
            kept = self._read("readings", READINGS, batch_id)

        # Alerts and state need little more than one row for each sensor, so the readings are gone through once for that.
        self._write(self._seen(arrivals, kept, batch_id), "seen", batch_id)
        seen = self._read("seen", SEEN, batch_id)
        self._write(self._alerts(kept, seen), "raised", batch_id)
        raised = self._read("raised", ALERTS, batch_id)
        self._write(raised.filter("kind != 'pending'"), "alerts", batch_id)
        self.sensors.add(self._changes(seen, raised), batch_id)

    def _seen(self, arrivals: DataFrame, kept: DataFrame, batch_id: int) -> DataFrame:
        """One row for each sensor in ``arrivals``; one without readings in ``kept`` has no ``seq``."""
        seen = kept.groupBy("id").agg(
            F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("readings"), F.max("seq").alias("seq"),
            F.max_by("temperature", "seq").alias("temperature"), F.unix_millis(F.max_by("arrived_at", "seq")).alias("end_ms"))
        if arrivals is not kept:
            copies = arrivals.groupBy("id").agg(F.sum("copies").alias("copies"))
            seen = copies.join(seen.drop("copies"), "id", "left").fillna(0, "readings")
        return seen.join(self.sensors.before(batch_id).select("id", F.col("last").alias("earlier")), "id", "left")

    def _alerts(self, kept: DataFrame, seen: DataFrame) -> DataFrame:
        """Alerts of the readings ``kept``, going on from the last one that each sensor had earlier.

        A rise that no drop or later reading has settled yet is ``pending``.
        """
        earlier = seen.filter("seq is not null and earlier.seq is not null").select("id", "earlier.*")
        jumps = jump_alerts(earlier.select("id", "seq", "temperature").unionByName(kept.select("id", "seq", "temperature")), self.threshold)
        # The earlier reading stands for the rise that set off the pending alert, or for neither rise nor drop.
        armed = F.col("armed_ms").isNotNull()
        start = earlier.select("id", "seq", "temperature", F.coalesce("armed_ms", F.lit(0)).alias("now_ms"),
                               F.when(armed, F.lit(float("-inf"))).otherwise(F.col("temperature")).alias("before"))
        timed = kept.select("id", "seq", "temperature", F.unix_millis("arrived_at").alias("now_ms"), F.lit(None).cast("double").alias("before"))
        rises = rise_deadlines(start.unionByName(timed), self.interval_ms, "now_ms", ("seq",), before="before")
        pending = F.col("last") & (F.col("alert_time") > F.col("end_ms"))
        return jumps.select(F.lit("jump").alias("kind"), "id", "seq", F.lit(None).cast("bigint").alias("alert_time_ms")).unionByName(
            rises.join(seen.select("id", "end_ms"), "id").select(F.when(pending, "pending").otherwise("rise").alias("kind"), "id", F.lit(None).cast("bigint").alias("seq"),
                                          F.col("alert_time").alias("alert_time_ms")))

    def _changes(self, seen: DataFrame, raised: DataFrame) -> DataFrame:
        """What a micro-batch adds to the state of its sensors."""
        def rows(df: DataFrame, **columns) -> DataFrame:
            values = {c: F.lit(0) for c in COUNTS} | {"seq": F.lit(None), "temperature": F.lit(None), "armed_ms": F.lit(None)} | columns
            return df.select("id", *(v.cast("double" if c == "temperature" else "bigint").alias(c) for c, v in values.items()))

        kind = F.col("kind")
        parts = rows(seen, readings=F.col("readings"), dropped=F.col("copies") - F.col("readings"), seq=F.col("seq"), temperature=F.col("temperature")).unionByName(
            rows(raised, jump_alerts=(kind == "jump").cast("int"), rise_alerts=(kind == "rise").cast("int"),
                 armed_ms=F.when(kind == "pending", F.col("alert_time_ms") - self.interval_ms)))
        last = F.when(F.max("seq").isNotNull(), F.struct(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"),
                                                         F.max("armed_ms").alias("armed_ms")))
        return parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in COUNTS), last.alias("last"))

    def run(self, lines: DataFrame) -> None:
        """Take in what is new in the stream ``lines``, resuming after the last finished micro-batch."""
        await_query(start_ingest(lines, self.take_in, f"{self.folder}/checkpoint"))

    def alerts(self) -> DataFrame:
        """All alerts, with those still pending, as if the input had ended."""
        pending = self.sensors.latest().filter("last.armed_ms is not null").select(
            F.lit("rise").alias("kind"), "id", F.lit(None).cast("bigint").alias("seq"), (F.col("last.armed_ms") + self.interval_ms).alias("alert_time_ms"))
        return self.spark.read.schema(ALERTS).parquet(f"{self.folder}/alerts").drop("batch_id").unionByName(pending)

    def report(self) -> DataFrame:
        """Per sensor: ``id, readings, dropped, temperature, jump_alerts, rise_alerts``, counting all ``alerts``."""
        state = self.sensors.latest()
        return state.select("id", "readings", "dropped", F.col("last.temperature").alias("temperature"), "jump_alerts",
                            (F.col("rise_alerts") + F.col("last.armed_ms").isNotNull().cast("int")).alias("rise_alerts"))

    def stored(self, before: DataFrame) -> DataFrame:
        """The table ``before`` (``id, temp``) with each sensor's latest temperature put in."""
        latest = self.sensors.latest().select("id", F.col("last.temperature").alias("_new"))
        return before.join(latest, "id", "full_outer").select("id", F.coalesce("_new", "temp").alias("temp"))
