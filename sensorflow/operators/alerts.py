"""Alerts on a sensor's series: sustained rises, and a per-sensor summary.

Sustained-rise alert, per sensor in a given order: keep the previous
temperature (initially the smallest positive double, so a positive first
reading counts as a rise) and at most one pending deadline.  A rise arms a
deadline ``time + interval`` unless one is pending; a drop cancels it; an
equal reading changes nothing.  A pending deadline fires (one alert) before
the first reading at or after it, or at the end of the input.

Batch plan: a drop is the only event that cancels, so the series is cut into
*runs* that start at each drop.  Inside a run the deadlines form a chain: the first
rise arms one, and the first rise at or after a deadline arms the next.  Every deadline
of a chain fires except possibly the last, which is cancelled when the next run's
first reading (the drop) comes before it.

Readings are sorted into *chunks*, ranges of (sensor, order), and each task follows the
runs inside its chunk.  The runs at the edges of chunks are few readings as a rule, which
are then followed together.  If they are many, because a sensor rises steadily over
chunks, two prefix scans (previous value, then a running count of drops) cut them into
runs, and the chains of all runs are followed together by pointer doubling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sensorflow.operators.rolling import jump_alerts
from sensorflow.operators.scan import MAX_CHUNKS, MAX_CHUNKS_CONF, MIN_ROWS_CONF, Agg, prefix_scan
from sensorflow.session import ROWS_PER_PARTITION, checkpoint_root

# Java's Double.MIN_VALUE, the smallest positive double: the starting "previous" value.
SMALLEST_POSITIVE_DOUBLE = 5e-324


def rise_message(key: str, interval_text: str):
    """Alert text: '传感器<id>温度值连续<interval>s上升' ("sensor <id> temperature rising for <interval> s")."""
    return F.concat(F.lit("传感器"), F.col(key), F.lit("温度值连续"), F.lit(interval_text), F.lit("s上升"))


def rise_deadlines(readings: DataFrame, interval: int, time_col: str = "timestamp",
                   order: Sequence[str] = ("timestamp", "seq"), key: str = "id",
                   initial: float = SMALLEST_POSITIVE_DOUBLE, before: str | None = None) -> DataFrame:
    """``key, alert_time, last`` for every deadline that fires (``time_col`` units).

    ``last`` marks a deadline that no later rise or drop follows: it fires once its time
    has come, at the latest at the end of the input.  The column ``before``, if given,
    has the temperature before a key's first reading, else that is ``initial``.

    ``order`` must end with ``seq`` (unique), and ``time_col`` must not
    decrease along it within a key.  A deadline beyond the 64-bit range is null;
    it fires at the end of the input unless a drop follows.
    """
    order = list(order)
    spark = readings.sparkSession
    known = F.col(before) if before else F.lit(None).cast("double")
    columns = list(dict.fromkeys([time_col, *order]))
    # Read several times: to count, to find the ranges and to sort.
    checkpoint_root(spark)
    rows = readings.select(key, "temperature", known.alias("_before"), *columns).checkpoint()
    per_chunk = int(spark.conf.get(MIN_ROWS_CONF, str(ROWS_PER_PARTITION)))
    fired = []
    chunks = min(-(-rows.count() // per_chunk), int(spark.conf.get(MAX_CHUNKS_CONF, str(MAX_CHUNKS))))
    if chunks > 1:
        followed = _follow_runs(rows.repartitionByRange(chunks, key, *order), key, order, time_col, interval, initial, False).checkpoint()
        fired = [followed.filter("_state > 0")]
        rows = followed.filter("_state = 0").drop("_state")
        chunks = -(-rows.count() // per_chunk)
    if chunks <= 1:
        fired.append(_follow_runs(rows.repartition(1), key, order, time_col, interval, initial, True))
        rows = None
    deadlines = [df.select(key, F.try_add(time_col, F.lit(interval)).alias("alert_time"), (F.col("_state") == 2).alias("last")) for df in fired]
    if rows is not None:
        deadlines.append(_scanned_deadlines(rows, interval, time_col, order, key, initial))
    return reduce(DataFrame.unionByName, deadlines)


def _follow_runs(chunks: DataFrame, key: str, order: list[str], time_col: str, interval: int, initial: float, whole: bool) -> DataFrame:
    """The rises of each partition whose deadline fires, with ``_state`` 2 if it is the ``last`` one, else 1.

    Unless the partition is the ``whole`` series, its first and last run may go on in others.
    Their readings, and the drop that ends the first, are returned with ``_state`` 0 and the temperature before.
    """
    def follow(batches):
        rows = pd.concat(batches, ignore_index=True)
        if rows.empty:
            return
        ids = pd.factorize(rows[key], use_na_sentinel=False)[0]
        new = np.append(True, ids[1:] != ids[:-1])
        temperature = rows["temperature"].to_numpy(float)
        previous = np.where(new, initial, np.append(initial, temperature[:-1]))
        given = rows["_before"].to_numpy(float)
        previous = np.where(np.isnan(given), previous, given)
        starts = np.flatnonzero(new | (temperature < previous))
        run = np.searchsorted(starts, np.arange(len(rows)), "right") - 1
        state = np.full(len(rows), -1)
        rises = np.flatnonzero(temperature > previous)
        edges = np.zeros(len(rows), bool)
        if not whole:
            # Whether the first reading is a rise or a drop depends on the partition before.
            first_end = starts[1] + (not new[starts[1]]) if len(starts) > 1 else len(rows)
            edges[:first_end] = True
            edges[starts[-1]:] = True
            rises = rises[(run[rises] > 0) & (run[rises] < len(starts) - 1)]
            previous[0] = given[0]
        times = rows[time_col].to_numpy()
        # The drop that ends each run, if one does.
        ends = [int(times[i]) if not new[i] else None for i in starts[1:]] + [None]
        armed = None
        for i, r, time in zip(rises.tolist(), run[rises].tolist(), times[rises].tolist()):
            if armed is not None and armed[1] == r:
                if time < deadline:
                    continue
                state[armed[0]] = 1
            elif armed is not None:
                settle(state, armed, ends, deadline)
            armed, deadline = (i, r), time + interval
        if armed is not None:
            settle(state, armed, ends, deadline)
        out = rows.assign(_before=previous, _state=state)
        yield out[state > 0]
        yield out[edges].assign(_state=0)

    def settle(state, armed, ends, deadline):
        end = ends[armed[1]]
        if end is None or deadline <= end:
            state[armed[0]] = 2 if end is None else 1

    schema = StructType([*chunks.schema.fields, StructField("_state", IntegerType())])
    return chunks.sortWithinPartitions(key, *order).mapInPandas(follow, schema)


def _scanned_deadlines(rows: DataFrame, interval: int, time_col: str, order: list[str], key: str, initial: float) -> DataFrame:
    """``rise_deadlines`` by scans and pointer doubling: for runs too long for one task."""
    last = F.struct(*[F.col(c) for c in order], F.col("temperature").alias("_t"))
    # Event times repeat (bad clocks report the same second many times), so
    # time-ordered scans cut chunks by range over (key, time, seq).
    by_range = len(order) > 1
    with_prev = prefix_scan(rows, [key], order, [Agg("_prev", "max", last, inclusive=False)],
                            by_range=by_range)
    prev = F.coalesce("_before", F.col("_prev._t"), F.lit(initial))
    marked = (with_prev.withColumn("_rise", F.col("temperature") > prev)
              .withColumn("_drop", F.col("temperature") < prev).drop("_prev"))
    runs = prefix_scan(marked, [key], order, [Agg("_run", "sum", F.col("_drop").cast("bigint"))],
                       by_range=by_range)
    # Rises and drops feed several branches: write them once to the shared
    # checkpoint folder (this also cuts the lineage of the two scans).
    runs = (runs.filter(F.col("_rise") | F.col("_drop"))
            .select(key, "_run", "seq", time_col, "_rise", "_drop").checkpoint(eager=True))

    # The reading that starts run r + 1 bounds the last deadline of run r.
    next_start = (runs.filter("_drop").select(key, (F.col("_run") - 1).alias("_run"),
                                              F.col(time_col).alias("_cut")))
    chained = deadline_chains(runs.filter("_rise").select(key, "_run", F.col(time_col).alias("_time")), key, interval)
    with_cut = chained.join(next_start, [key, "_run"], "left")
    last = F.col("_next").isNull() & F.col("_cut").isNull()
    fires = last | F.col("_next").isNotNull() | (F.col("_deadline") <= F.col("_cut"))
    return with_cut.filter(fires).select(key, F.col("_deadline").alias("alert_time"), last.alias("last"))


def deadline_chains(rises: DataFrame, key: str, interval: int) -> DataFrame:
    """The rises (``key, _run, _time``) that arm a deadline: ``key, _run, _time, _next, _deadline``.

    ``_next`` is the time of the rise that arms the run's next deadline: the first
    one at or after this deadline, found for every rise by a suffix-min scan.  The
    chain of a run starts at its first rise.  Each round follows pointers twice as
    long as the last and drops those that leave their run, so a chain of length L takes
    about log2(L) rounds, short chains leave after the first ones, and no run is
    gathered in one task.
    """
    run = [key, "_run"]
    times = rises.distinct()
    deadline = F.try_add("_time", F.lit(interval))
    points = times.select(*run, F.col("_time").alias("_v"), F.lit(1).alias("_mark"), F.col("_time").alias("_at"),
                          F.lit(None).cast("bigint").alias("_time"))
    probes = times.select(*run, deadline.alias("_v"), F.lit(0).alias("_mark"), F.lit(None).cast("bigint").alias("_at"),
                          "_time").filter("_v is not null")
    scanned = prefix_scan(points.unionByName(probes), run, ["_v", "_mark"], [Agg("_next", "min", F.col("_at"))],
                          descending=True)
    step = scanned.filter("_mark = 0 and _next is not null").select(*run, "_time", "_next").checkpoint()
    reached = times.groupBy(*run).agg(F.min("_time").alias("_time"))
    jump = step
    while not jump.isEmpty():
        ahead = reached.join(jump, [*run, "_time"]).select(*run, F.col("_next").alias("_time"))
        reached = reached.unionByName(ahead).checkpoint()
        onward = jump.select(*run, F.col("_time").alias("_next"), F.col("_next").alias("_after"))
        jump = jump.join(onward, [*run, "_next"]).select(*run, "_time", F.col("_after").alias("_next")).checkpoint()
    return reached.join(step, [*run, "_time"], "left").withColumn("_deadline", deadline)


def rise_alerts(readings: DataFrame, interval: int = 10, key: str = "id") -> DataFrame:
    """Event-time sustained-rise alerts: ``id, alert_time`` (epoch s), ``message``."""
    d = rise_deadlines(readings, interval, "timestamp", ("timestamp", "seq"), key)
    return d.select(F.col(key).alias("id"), "alert_time", rise_message(key, str(interval)).alias("message"))


def arrival_rise_alerts(readings: DataFrame, interval_ms: int = 10_000, key: str = "id") -> DataFrame:
    """Sustained-rise alerts timed by arrival (``arrived_at`` in epoch ms), rows in seq order."""
    timed = readings.withColumn("_now_ms", F.unix_millis("arrived_at"))
    d = rise_deadlines(timed, interval_ms, "_now_ms", ("seq",), key)
    text = str(interval_ms // 1000) if interval_ms % 1000 == 0 else str(interval_ms / 1000)
    return d.select(F.col(key).alias("id"), F.col("alert_time").alias("alert_time_ms"),
                    rise_message(key, text).alias("message"))


def alert_summary(readings: DataFrame, threshold: float = 10.0, interval: int = 10) -> DataFrame:
    """Per sensor: readings, jump alerts and sustained-rise alerts (zero when none)."""
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    jumps = jump_alerts(readings, threshold).groupBy("id").agg(F.count(F.lit(1)).alias("jump_alerts"))
    rises = rise_alerts(readings, interval).groupBy("id").agg(F.count(F.lit(1)).alias("rise_alerts"))
    return (counts.join(jumps, "id", "left").join(rises, "id", "left")
            .select("id", "readings", F.coalesce("jump_alerts", F.lit(0)).cast("bigint").alias("jump_alerts"),
                    F.coalesce("rise_alerts", F.lit(0)).cast("bigint").alias("rise_alerts")))
