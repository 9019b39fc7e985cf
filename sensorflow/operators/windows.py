"""Time windows, session windows and count windows per sensor.

Time windows work on integer epoch seconds: window ``k`` of size ``s`` is
``[s*k, s*(k+1))`` aligned to the epoch, and results report window bounds in
epoch milliseconds.  Using integer arithmetic instead of Spark's
``window()`` keeps any 64-bit timestamp valid (no conversion to a
microsecond timestamp; a bound that is too large for 64-bit milliseconds is null, and
its readings are still counted) and keeps the grouping a plain hash aggregate, so a hot
sensor is pre-combined on the map side before the shuffle.

Count windows number each sensor's readings (``scan.running_rank``) and
group by block number, or use bounded row frames over halo blocks, so a hot
sensor never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Agg, halo_frames, prefix_scan, running_rank
from sensorflow.session import checkpoint_root, partitions_for


def to_ms(seconds: Column) -> Column:
    """Epoch seconds as milliseconds, null if they don't fit 64 bits."""
    return F.try_multiply(seconds, F.lit(1000))


def window_end(seconds: Column, size: int) -> Column:
    """End of the tumbling window holding ``seconds``, null if it doesn't fit 64 bits."""
    return F.try_add(seconds, F.lit(size) - F.pmod(seconds, F.lit(size)))


def window_end_ms(seconds: Column, size: int) -> Column:
    """End of the tumbling window holding ``seconds``, in epoch milliseconds."""
    return to_ms(window_end(seconds, size))


def arrival_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a TIMESTAMP (floor), for processing-time windows."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def tumbling_min(readings: DataFrame, size: int = 15, time_col: str = "timestamp",
                 key: str = "id") -> DataFrame:
    """Coldest reading per key and tumbling window; ties go to the smaller ``seq``."""
    coldest = F.min(F.struct("temperature", "seq", "timestamp")).alias("_c")
    return (readings.withColumn("window_end_ms", window_end_ms(F.col(time_col), size))
            .groupBy(key, "window_end_ms").agg(coldest)
            .select(F.col(key).alias("id"), "window_end_ms", "_c.seq", "_c.timestamp", "_c.temperature"))


def tumbling_counts(readings: DataFrame, size: int = 15, time_col: str = "timestamp",
                    key: str = "id") -> DataFrame:
    """Number of readings per key and tumbling window."""
    return (readings.withColumn("window_end_ms", window_end_ms(F.col(time_col), size))
            .groupBy(key, "window_end_ms").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col(key).alias("id"), "window_end_ms", "count"))


def tumbling_sum_first(readings: DataFrame, size: int = 15, key: str = "id") -> DataFrame:
    """Sum of temperatures per window; seq and timestamp of the window's first arrival."""
    return (readings.withColumn("window_end_ms", window_end_ms(F.col("timestamp"), size))
            .groupBy(key, "window_end_ms").agg(F.min("seq").alias("seq"),
                                               F.min_by("timestamp", "seq").alias("timestamp"),
                                               F.sum("temperature").alias("temperature"))
            .select(F.col(key).alias("id"), "window_end_ms", "seq", "timestamp", "temperature"))


def window_stats(readings: DataFrame, size: int = 15, key: str = "id") -> DataFrame:
    """Count, min, max, mean, first and last temperature per key and window."""
    return (readings.withColumn("window_end_ms", window_end_ms(F.col("timestamp"), size))
            .groupBy(key, "window_end_ms").agg(
                F.count(F.lit(1)).alias("count"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                F.avg("temperature").alias("avg_temperature"),
                F.min_by("temperature", "seq").alias("first_temperature"),
                F.max_by("temperature", "seq").alias("last_temperature"))
            .select(F.col(key).alias("id"), "window_end_ms", "count", "min_temperature",
                    "max_temperature", "avg_temperature", "first_temperature", "last_temperature"))


def sliding_counts(readings: DataFrame, size: int = 15, slide: int = 2, key: str = "id") -> DataFrame:
    """Readings per key in windows ``[slide*k, slide*k + size)`` for every integer ``k``.

    Readings are first pre-counted per ``(key, timestamp)``.  These counts go to the
    block of successive windows they lie in (at an edge, to both blocks), and are
    expanded into the ``ceil(size/slide)`` or so windows that hold them only there: the
    expanded rows don't move, and a task holds the windows of a bounded number of readings.
    """
    width = max(512, -(-size // slide)) * slide * 1000

    def start(k: Column) -> Column:
        return F.try_multiply(k, F.lit(slide * 1000))

    def block(k: Column) -> Column:
        return F.coalesce(F.floor(start(k) / F.lit(width)), F.lit(0))

    per_second = readings.groupBy(key, "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    # The last window that starts at or before the timestamp, and how far into it that lies.
    into = F.pmod("timestamp", F.lit(slide))
    last_k = F.expr(f"timestamp div {slide}") - ((F.col("timestamp") < 0) & (into != 0)).cast("bigint")
    held = per_second.filter(into < size).select(
        key, "_n", last_k.alias("_last"), (last_k - F.floor((F.lit(size - 1) - into) / F.lit(slide))).alias("_first"))
    blocks = held.withColumn("_block", F.explode(F.array_distinct(F.array(block(F.col("_first")), block(F.col("_last"))))))
    # A reading gives size/slide windows.
    parts = partitions_for(readings.sparkSession, readings.count() * max(1, size // slide))
    expanded = (blocks.repartition(parts, key, "_block").withColumn("_k", F.explode(F.sequence("_first", "_last")))
                .filter(block(F.col("_k")) == F.col("_block")))
    return (expanded.groupBy(key, "_block", start(F.col("_k")).alias("window_start_ms")).agg(F.sum("_n").alias("count"))
            .select(F.col(key).alias("id"), "window_start_ms",
                    F.try_add("window_start_ms", F.lit(size * 1000)).alias("window_end_ms"), "count"))


def resampled(readings: DataFrame, step: int = 60, max_fill: int = 5, key: str = "id") -> DataFrame:
    """Mean temperature per key and slot ``[step*k, step*(k+1))`` of its timestamps, short gaps filled.

    An empty slot between two filled ones takes the value of the earlier one, for at
    most ``max_fill`` slots in a row; its ``readings`` is 0.  A gap costs as many rows as
    it gives, however long it is.
    """
    late_part = (F.col("timestamp") < 0) & (F.pmod("timestamp", F.lit(step)) != 0)
    slot = F.expr(f"timestamp div {step}") - late_part.cast("bigint")
    slots = readings.groupBy(key, slot.alias("_slot")).agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temperature"))
    ahead = prefix_scan(slots, [key], ["_slot"], [Agg("_next", "min", F.col("_slot"), inclusive=False)], descending=True)
    empty = F.coalesce(F.try_subtract("_next", "_slot") - 1, F.lit(max_fill))
    fill = F.when(F.col("_next").isNull(), F.lit(0)).otherwise(F.least(empty, F.lit(max_fill)))
    return (ahead.withColumn("_after", F.explode(F.sequence(F.lit(0).cast("bigint"), fill.cast("bigint"))))
            .select(F.col(key).alias("id"), F.try_multiply(F.col("_slot") + F.col("_after"), F.lit(step)).alias("slot_start"),
                    F.when(F.col("_after") == 0, F.col("readings")).otherwise(F.lit(0)).cast("bigint").alias("readings"), "temperature"))


def session_counts(readings: DataFrame, gap: int = 60, key: str = "id") -> DataFrame:
    """Sessions per key: maximal runs of timestamps at most ``gap`` seconds apart.

    A session spans ``[first, last + gap)`` in epoch milliseconds.  Readings
    are pre-counted per distinct ``(key, timestamp)``; two prefix scans over
    those (previous timestamp, then the start of the current session) assign
    sessions without gathering a whole key in one task.
    """
    # The scans read their input several times: that is these counts, not the readings.
    checkpoint_root(readings.sparkSession)
    per_second = readings.groupBy(key, "timestamp").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    with_prev = prefix_scan(per_second, [key], ["timestamp"],
                            [Agg("_prev", "max", F.col("timestamp"), inclusive=False)])
    starts = with_prev.withColumn(
        "_start", F.when(F.coalesce(F.try_subtract("timestamp", "_prev") > F.lit(gap), F.lit(True)), F.col("timestamp")))
    sessions = prefix_scan(starts, [key], ["timestamp"], [Agg("_session", "max", F.col("_start"))])
    return (sessions.groupBy(key, "_session").agg(F.max("timestamp").alias("_last"),
                                                  F.sum("_n").alias("count"))
            .select(F.col(key).alias("id"),
                    to_ms(F.col("_session")).alias("session_start_ms"),
                    to_ms(F.try_add("_last", F.lit(gap))).alias("session_end_ms"),
                    F.col("count").cast("bigint").alias("count")))


def count_window_average(readings: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                         block: int = 1 << 16) -> DataFrame:
    """At every ``slide``-th reading of a key, the mean of its last ``size`` readings.

    Early windows are partial (``readings`` says how many rows were covered).
    """
    ranked = running_rank(readings.select("seq", key, "temperature"), [key], ["seq"], name="_n")
    expanded, window = halo_frames(ranked, [key], "_n", size - 1, block)
    frame = window.rowsBetween(-(size - 1), 0)
    out = (expanded.withColumn("avg_temperature", F.avg("temperature").over(frame))
           .withColumn("readings", F.count(F.lit(1)).over(frame).cast("int"))
           .filter(~F.col("_halo") & (F.col("_n") % F.lit(slide) == 0)))
    return out.select(F.col(key).alias("id"), "seq", "readings", "avg_temperature")


def count_window_tumbling_average(readings: DataFrame, size: int = 10, key: str = "id") -> DataFrame:
    """Mean temperature of each full block of ``size`` consecutive readings of a key.

    The mean adds the block's values in arrival order, so the result does not
    depend on how Spark partitioned the block.
    """
    ranked = running_rank(readings.select("seq", key, "temperature"), [key], ["seq"], name="_n")
    blocks = ranked.withColumn("_b", F.floor((F.col("_n") - 1) / F.lit(size)))
    items = F.array_sort(F.collect_list(F.struct("seq", "temperature")))
    total = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["temperature"])
    grouped = blocks.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"), F.max("seq").alias("seq"),
                                            (total / F.lit(float(size))).alias("avg_temperature"))
    return grouped.filter(F.col("_c") == size).select(F.col(key).alias("id"), "seq", "avg_temperature")
