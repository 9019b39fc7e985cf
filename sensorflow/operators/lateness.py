"""Event-time watermarks and the three fates of a reading in a time window.

The watermark a reading meets on arrival is the largest timestamp among all
earlier arrivals (any sensor) minus a fixed delay; the first reading meets
none.  Relative to the end of its tumbling window a reading is

* ``on_time`` when there is no watermark yet or it is below the end,
* ``update`` when the watermark has passed the end by less than the allowed
  lateness: the window fires again with the reading included,
* ``late`` otherwise: the reading is sent to a side output.

The watermark is a running maximum over the global arrival order.  It is
computed by ``scan.prefix_scan`` in arrival-order chunks (one small carry
row per chunk, broadcast back), never by a window over the whole table.

Any 64-bit timestamp is valid: a time too large for 64-bit milliseconds is
null in the results, and a window whose end is too large for 64 bits never closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Agg, prefix_scan
from sensorflow.operators.windows import to_ms, window_end
from sensorflow.session import checkpoint_root

ON_TIME, UPDATE, LATE = "on_time", "update", "late"


def with_max_before(readings: DataFrame, time_col: str = "timestamp", order: str = "seq",
                    name: str = "max_before") -> DataFrame:
    """Add the largest ``time_col`` among rows with a smaller ``order`` (null for the first)."""
    return prefix_scan(readings, [], [order], [Agg(name, "max", F.col(time_col), inclusive=False)])


def watermarks(readings: DataFrame, delay: int = 2) -> DataFrame:
    """Per reading, the watermark in force on arrival, in epoch milliseconds."""
    scanned = with_max_before(readings)
    return scanned.select("seq", "id", "timestamp",
                          to_ms(F.try_subtract("max_before", F.lit(delay))).alias("watermark_ms"))


def order_violations(readings: DataFrame) -> DataFrame:
    """Readings whose timestamp is below the largest timestamp that arrived before them."""
    scanned = with_max_before(readings)
    return (scanned.filter(F.col("timestamp") < F.col("max_before"))
            .select("seq", "id", "timestamp", "max_before"))


def classify(readings: DataFrame, size: int = 15, delay: int = 2, lateness: int = 5) -> DataFrame:
    """Add ``end`` (window end, s), ``wm`` (s, null for the first row) and ``kind``."""
    scanned = with_max_before(readings)
    end = window_end(F.col("timestamp"), size)
    wm = F.try_subtract("max_before", F.lit(delay))
    kind = (F.when(F.coalesce(wm < end, F.lit(True)), F.lit(ON_TIME))
            .when(F.coalesce(wm < F.try_add(end, F.lit(lateness)), F.lit(True)), F.lit(UPDATE))
            .otherwise(F.lit(LATE)))
    return scanned.withColumn("end", end).withColumn("wm", wm).withColumn("kind", kind)


def row_classes(readings: DataFrame, size: int = 15, delay: int = 2, lateness: int = 5) -> DataFrame:
    """``seq, id, timestamp, window_end_ms, watermark_ms, kind`` for every reading."""
    c = classify(readings, size, delay, lateness)
    return c.select("seq", "id", "timestamp", to_ms(F.col("end")).alias("window_end_ms"),
                    to_ms(F.col("wm")).alias("watermark_ms"), "kind")


def class_report(readings: DataFrame, size: int = 15, delay: int = 2, lateness: int = 5) -> DataFrame:
    """Per sensor: readings, and how many were on time, updates or late."""
    c = classify(readings, size, delay, lateness)
    def n(k):
        return F.count(F.when(F.col("kind") == k, 1)).alias(k)
    return c.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), n(ON_TIME), n(UPDATE), n(LATE))


def first_trigger(rows: DataFrame, ends: DataFrame, delay: int) -> DataFrame:
    """For each window end (seconds) in ``ends``, the seq of the arrival that closes
    it, or null when none does before the input ends.

    A reading with timestamp ``t`` raises the watermark to ``t - delay``, so the
    window ending at ``end`` closes at the first arrival (smallest seq) with
    ``timestamp >= end + delay``.  Readings are reduced to one row per distinct
    timestamp with its smallest seq, merged with the probes ``end + delay``,
    and a suffix-min scan over the value answers every window at once: an
    as-of lookup without a range join.
    """
    marks = (rows.groupBy("timestamp").agg(F.min("seq").alias("_s"))
             .select(F.col("timestamp").alias("_v"), F.lit(1).alias("_mark"), "_s",
                     F.lit(None).cast("bigint").alias("end")))
    probes = ends.select(F.try_add("end", F.lit(delay)).alias("_v"), F.lit(0).alias("_mark"),
                         F.lit(None).cast("bigint").alias("_s"), "end").filter("_v is not null")
    merged = marks.unionByName(probes)
    scanned = prefix_scan(merged, [], ["_v", "_mark"],
                          [Agg("trigger_seq", "min", F.when(F.col("_mark") == 1, F.col("_s")))],
                          descending=True)
    return scanned.filter(F.col("_mark") == 0).select("end", "trigger_seq")


def window_min_firings(readings: DataFrame, size: int = 15, delay: int = 2,
                       lateness: int = 5) -> DataFrame:
    """Coldest reading per sensor and window with watermark, allowed lateness and late output.

    Rows: ``first`` once per window with on-time rows (``trigger_seq`` is the
    arrival whose timestamp moved the watermark to the window end, null when
    the input ended first); ``update`` for
    every reading within the allowed lateness, over the window's on-time rows
    and its updates so far; ``late`` for every later reading, alone.  The
    chosen reading is the coldest, the smaller seq on ties.
    """
    c = classify(readings, size, delay, lateness).select("seq", "id", "timestamp", "temperature",
                                                          "end", "max_before", "kind")
    # Four branches read the classified rows: write them once to the shared
    # checkpoint folder, which also cuts the lineage behind them.
    checkpoint_root(c.sparkSession)
    c = c.checkpoint(eager=True)
    coldest = F.struct("temperature", "seq", "timestamp")
    on_time = (c.filter(F.col("kind") == ON_TIME).groupBy("id", "end")
               .agg(F.min(coldest).alias("_c")))
    triggers = first_trigger(c, on_time.select("end").distinct(), delay)
    first = (on_time.join(triggers, "end", "left")
             .select("id", "end", F.lit("first").alias("firing"), "trigger_seq", "_c"))

    updates = c.filter(F.col("kind") == UPDATE)
    running = prefix_scan(updates, ["id", "end"], ["seq"], [Agg("_u", "min", coldest)])
    upd = (running.join(on_time, ["id", "end"], "left")
           .select("id", "end", F.lit("update").alias("firing"), F.col("seq").alias("trigger_seq"),
                   F.least(F.col("_c"), F.col("_u")).alias("_c")))
    late = c.filter(F.col("kind") == LATE).select(
        "id", "end", F.lit("late").alias("firing"), F.col("seq").alias("trigger_seq"),
        coldest.alias("_c"))
    out = first.unionByName(upd).unionByName(late)
    return out.select("id", to_ms(F.col("end")).alias("window_end_ms"), "firing", "trigger_seq",
                      "_c.seq", "_c.timestamp", "_c.temperature")


def classified(readings: DataFrame, size: int = 15, delay: int = 0, lateness: int = 60) -> DataFrame:
    """``classify`` for several outputs: computed once and kept in the shared checkpoint folder."""
    rows = classify(readings, size, delay, lateness).select("seq", "id", "timestamp", "temperature", "end", "kind")
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def on_time_window_counts(classes: DataFrame) -> DataFrame:
    """Per sensor and window, the number of readings that arrived before the watermark passed its end."""
    return (classes.filter(F.col("kind") == ON_TIME).groupBy("id", "end").agg(F.count(F.lit(1)).alias("count"))
            .select("id", to_ms(F.col("end")).alias("window_end_ms"), "count"))


def late_side_output(classes: DataFrame) -> DataFrame:
    """Readings that arrived after the allowed lateness of their window."""
    return classes.filter(F.col("kind") == LATE).select("seq", "id", "timestamp", "temperature",
                                                        to_ms(F.col("end")).alias("window_end_ms"))


def published_sums(classes: DataFrame) -> DataFrame:
    """Per sensor and window, number and sum of the readings that were not late."""
    return (classes.filter(F.col("kind") != LATE).groupBy("id", to_ms(F.col("end")).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature")))


def corrected_sums(published: DataFrame, late: DataFrame) -> DataFrame:
    """The ``published_sums`` that readings of the ``late_side_output`` change, before and after.

    Windows whose end doesn't fit 64-bit milliseconds are left out.
    """
    added = (late.filter("window_end_ms is not null").groupBy("id", "window_end_ms")
             .agg(F.count(F.lit(1)).alias("late"), F.sum("temperature").alias("_added")))
    before = F.coalesce("readings", F.lit(0)).cast("bigint")
    return (added.join(published, ["id", "window_end_ms"], "left")
            .select("id", "window_end_ms", before.alias("published"), "late", F.col("temperature").alias("published_sum"),
                    (F.coalesce("temperature", F.lit(0.0)) + F.col("_added")).alias("corrected_sum")))
