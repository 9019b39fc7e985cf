"""Streams that keep something for every key: a table of a topic, maps of origins, recent values.

Each function takes in a stream to its end, with all state under ``folder``, and returns
the result so far.  Called again with the same folder it resumes after the last
finished micro-batch.  Neither the cut into micro-batches nor stops in between
change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.fields import select_where
from sensorflow.functions.readings import NULL_VALUE
from sensorflow.operators.rolling import reading_history
from sensorflow.operators.scan import running_rank
from sensorflow.sources.lines import accepted, parse_lines
from sensorflow.sources.topic import SENSOR_TOPIC, parse_topic
from sensorflow.streaming.ingest import start_ingest
from sensorflow.streaming.runs import await_query
from sensorflow.streaming.state import StateTable

ENTRY = "partition int, key binary, offset bigint, id string, timestamp bigint, temperature double"
ORIGIN = "id string, origin string, readings bigint, seq bigint, timestamp bigint, temperature double"
RECENT = "id string, seq bigint, temperature double"


def last_entries(changes: DataFrame) -> DataFrame:
    """The change with the largest offset of each ``partition, key``; one without an id is a deletion."""
    last = F.max(F.struct("offset", "id", "timestamp", "temperature")).alias("last")
    return changes.groupBy("partition", "key").agg(last).select("partition", "key", "last.*")


def topic_table(records: DataFrame, folder: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """The current entry of every key of a topic: ``partition, key, offset, id, timestamp, temperature``.

    A payload that parses sets its key's entry, a null payload deletes it, and any other is
    written to ``quarantine`` and changes nothing.  Deletions stay in the state as
    rows without an id, so that offsets decide even if older records come later.
    """
    spark = records.sparkSession
    state = StateTable(spark, f"{folder}/entries", ENTRY, last_entries)

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.filter(F.col("key").isNotNull()).withColumn("raw_key", F.col("key"))
        parsed = parse_topic(keyed, topic, keep=("raw_key",)).persist()
        try:
            reason = F.col("reason")
            bad = select_where(parsed, reason.isNotNull() & (reason != NULL_VALUE), ["partition", "offset", "reason"])
            bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
            effective = select_where(parsed, F.coalesce(reason == NULL_VALUE, F.lit(True)),
                                     ["partition", "raw_key", "offset", "id", "timestamp", "temperature"])
            state.add(last_entries(effective.withColumnRenamed("raw_key", "key")), batch_id)
        finally:
            parsed.unpersist()

    await_query(start_ingest(records, apply, f"{folder}/checkpoint"))
    return state.latest().filter(F.col("id").isNotNull())


def last_by_origin(entries: DataFrame) -> DataFrame:
    """One entry for each ``id, origin``: readings summed up, the others from the largest ``seq``."""
    last = F.max(F.struct("seq", "timestamp", "temperature")).alias("last")
    return entries.groupBy("id", "origin").agg(F.sum("readings").alias("readings"), last).select("id", "origin", "readings", "last.*")


def origin_maps(lines: DataFrame, folder: str) -> DataFrame:
    """Per sensor, every origin it reports through with its number of readings and the latest of them."""
    state = StateTable(lines.sparkSession, f"{folder}/maps", ORIGIN, last_by_origin)

    def apply(batch: DataFrame, batch_id: int) -> None:
        readings = accepted(parse_lines(batch), ["id", "origin", "seq", "timestamp", "temperature"])
        state.add(last_by_origin(readings.withColumn("readings", F.lit(1).cast("bigint"))), batch_id)

    await_query(start_ingest(lines, apply, f"{folder}/checkpoint"))
    return state.latest()


def last_rows(rows: DataFrame, n: int, key: str = "id", order: str = "seq") -> DataFrame:
    """The ``n`` rows of each key with the largest ``order``, or all if ``n`` is 0."""
    if n <= 0:
        return rows
    ranked = running_rank(rows, [key], [order], name="_back", descending=True)
    return ranked.filter(F.col("_back") <= n).drop("_back")


def histories(readings: DataFrame, folder: str, max_len: int = 10) -> DataFrame:
    """Per reading (``seq, id, temperature``), its sensor's earlier temperatures, the last ``max_len`` of them.

    Readings must arrive in the order of ``seq``.  The state holds the last ``max_len``
    readings of each sensor; with 0 it holds, and gives, the whole history.
    """
    spark = readings.sparkSession
    state = StateTable(spark, f"{folder}/recent", RECENT, lambda rows: last_rows(rows, max_len))

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("id", "seq", "temperature")
        handed_on = state.before(batch_id).join(new.select("id").distinct(), "id", "left_semi")
        both = new.withColumn("_new", F.lit(True)).unionByName(handed_on.withColumn("_new", F.lit(False)))
        found = reading_history(both, max_len, keep=("_new",)).filter("_new").drop("_new")
        found.write.mode("overwrite").parquet(f"{folder}/out/batch_id={batch_id}")
        state.add(last_rows(new, max_len), batch_id)

    await_query(start_ingest(readings, apply, f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out").select("seq", "id", "history")
