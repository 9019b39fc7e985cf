"""Stateful stream processors (``transformWithStateInPandas``).

Spark hands a processor the rows of one key per micro-batch, unsorted and
possibly in several pandas chunks; each processor concatenates them, sorts by
the arrival column and reads and writes its state once per key and batch.
State lives in the checkpointed state store (RocksDB), so a restarted query
continues from the last committed micro-batch.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorflow.functions.text import utf16_length

COUNT_STATE = T.StructType([T.StructField("n", T.LongType())])

# Ship the processors with the job (by value), so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RunningCount(StatefulProcessor):
    """Per key, number its rows 1, 2, 3... in ``order`` across micro-batches."""

    def __init__(self, order: list[str], out_cols: list[str], name: str = "count"):
        self.order = order
        self.out_cols = out_cols
        self.name = name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", COUNT_STATE)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        start = self.state.get()[0] if self.state.exists() else 0
        pdf[self.name] = range(start + 1, start + 1 + len(pdf))
        self.state.update((start + len(pdf),))
        yield pdf[self.out_cols + [self.name]]

    def close(self) -> None:
        pass


class LengthWithTimers(StatefulProcessor):
    """Pass the rows on, one part in memory at a time, and register a processing-time
    timer ``delay_ms`` later whose firing emits nothing."""

    def __init__(self, delay_ms: int = 5000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        yield from rows

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        return iter([])

    def close(self) -> None:
        pass


def running_count_stream(stream: DataFrame, key: str = "id", order: tuple[str, ...] = ("seq",),
                         keep: tuple[str, ...] = ("seq", "id")) -> DataFrame:
    """Per-key running count on a stream: one output row per input row."""
    out_fields = [stream.schema[c] for c in keep]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in out_fields]
                          + [T.StructField("count", T.LongType(), False)])
    cols = list(dict.fromkeys([*keep, key, *order]))
    return (stream.select(*cols).groupBy(key)
            .transformWithStateInPandas(statefulProcessor=RunningCount(list(order), list(keep)),
                                        outputStructType=schema, outputMode="Append", timeMode="None"))


def running_word_count_stream(occurrences: DataFrame) -> DataFrame:
    """Running count per word over ``line_id, pos, word`` occurrences of a stream."""
    return running_count_stream(occurrences, key="word", order=("line_id", "pos"),
                                keep=("line_id", "pos", "word"))


def id_length_timer_stream(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Id length per reading, with a processing-time timer per reading that emits nothing."""
    schema = "seq long, id string, id_length int"
    measured = readings.filter(F.col("id").isNotNull()).select("seq", "id", utf16_length(F.col("id")).alias("id_length"))
    return (measured.groupBy("id")
            .transformWithStateInPandas(statefulProcessor=LengthWithTimers(delay_ms), outputStructType=schema,
                                        outputMode="Append", timeMode="ProcessingTime"))


PREV_STATE = T.StructType([T.StructField("t", T.DoubleType())])
RISE_STATE = T.StructType([T.StructField("prev", T.DoubleType()), T.StructField("deadline", T.LongType())])
HISTORY_ITEM = T.StructType([T.StructField("t", T.DoubleType())])

# Java's Double.MIN_VALUE: the starting "previous" temperature of the rise alert.
SMALLEST_POSITIVE_DOUBLE = 5e-324


class JumpAlerts(StatefulProcessor):
    """Alert when consecutive readings of a key differ by at least ``threshold``."""

    def __init__(self, threshold: float = 10.0):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prev = handle.getValueState("prev", PREV_STATE)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        before = self.prev.get()[0] if self.prev.exists() else None
        previous = pdf["temperature"].shift(1)
        if before is not None:
            previous.iloc[0] = before
        pdf["previous"] = previous
        self.prev.update((float(pdf["temperature"].iloc[-1]),))
        hit = pdf[(pdf["temperature"] - pdf["previous"]).abs() >= self.threshold]
        yield hit[["id", "seq", "previous", "temperature"]]

    def close(self) -> None:
        pass


class ArrivalRiseAlerts(StatefulProcessor):
    """Sustained-rise alert timed by arrival, with processing-time timers.

    A rise arms a deadline (``now + interval_ms``) and registers a timer; a
    drop cancels it and deletes the timer.  A row handler fires an overdue
    deadline itself before handling the row, because Spark delivers a
    micro-batch's rows before its expired timers.
    """

    def __init__(self, interval_ms: int = 10_000, message_interval: str = "10"):
        self.interval_ms = interval_ms
        self.message_interval = message_interval

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rise", RISE_STATE)

    def _alert(self, key_id, when):
        return {"id": key_id, "alert_time_ms": int(when),
                "message": f"传感器{key_id}温度值连续{self.message_interval}s上升"}

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        prev, deadline = self.state.get() if self.state.exists() else (SMALLEST_POSITIVE_DOUBLE, None)
        out = []
        for now, temp in zip(pdf["now_ms"].tolist(), pdf["temperature"].tolist()):
            if deadline is not None and now >= deadline:
                out.append(self._alert(key[0], deadline))
                self.handle.deleteTimer(int(deadline))
                deadline = None
            if temp > prev and deadline is None:
                deadline = int(now) + self.interval_ms
                self.handle.registerTimer(deadline)
            elif temp < prev and deadline is not None:
                self.handle.deleteTimer(int(deadline))
                deadline = None
            prev = temp
        self.state.update((float(prev), deadline))
        yield pd.DataFrame(out, columns=["id", "alert_time_ms", "message"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        when = expiredTimerInfo.getExpiryTimeInMs()
        prev, deadline = self.state.get() if self.state.exists() else (SMALLEST_POSITIVE_DOUBLE, None)
        if deadline is not None and deadline == when:
            self.state.update((prev, None))
            yield pd.DataFrame([self._alert(key[0], when)], columns=["id", "alert_time_ms", "message"])

    def close(self) -> None:
        pass


class ReadingHistory(StatefulProcessor):
    """Per reading, the key's earlier temperatures (oldest first), kept in list state of at most ``max_len``."""

    def __init__(self, max_len: int = 10):
        self.max_len = max_len

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.items = handle.getListState("history", HISTORY_ITEM)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        hist = [r[0] for r in self.items.get()] if self.items.exists() else []
        out = []
        for temp in pdf["temperature"].tolist():
            out.append(list(hist[-self.max_len:]) if self.max_len > 0 else list(hist))
            hist.append(float(temp))
            if self.max_len > 0 and len(hist) > self.max_len:
                hist = hist[-self.max_len:]
        self.items.put([(t,) for t in hist])
        yield pd.DataFrame({"seq": pdf["seq"].tolist(), "id": pdf["id"].tolist(), "history": out})

    def close(self) -> None:
        pass


def jump_alert_stream(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Jump alerts on a stream of readings (``seq, id, temperature``)."""
    schema = "id string, seq long, previous double, temperature double"
    return (readings.select("seq", "id", "temperature").groupBy("id")
            .transformWithStateInPandas(statefulProcessor=JumpAlerts(threshold), outputStructType=schema,
                                        outputMode="Append", timeMode="None"))


def arrival_rise_alert_stream(readings: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Sustained-rise alerts timed by ``arrived_at`` on a stream, with processing-time timers."""
    schema = "id string, alert_time_ms long, message string"
    text = str(interval_ms // 1000) if interval_ms % 1000 == 0 else str(interval_ms / 1000)
    timed = readings.select("seq", "id", "temperature", F.unix_millis("arrived_at").alias("now_ms"))
    return (timed.groupBy("id")
            .transformWithStateInPandas(statefulProcessor=ArrivalRiseAlerts(interval_ms, text),
                                        outputStructType=schema, outputMode="Append",
                                        timeMode="ProcessingTime"))


def reading_history_stream(readings: DataFrame, max_len: int = 10) -> DataFrame:
    """Per reading, the key's earlier temperatures from capped list state."""
    schema = "seq long, id string, history array<double>"
    return (readings.select("seq", "id", "temperature").groupBy("id")
            .transformWithStateInPandas(statefulProcessor=ReadingHistory(max_len), outputStructType=schema,
                                        outputMode="Append", timeMode="None"))


TIMER_COUNT = T.StructType([T.StructField("n", T.LongType())])
TIMER_KEY = T.StructType([T.StructField("timer_ms", T.LongType())])


class EventTimeTimers(StatefulProcessor):
    """Register an event-time timer ``delay_ms`` after each reading; report each timer once it fires.

    Map state counts the readings that registered each pending timer, so
    registering the same time again adds no timer.
    """

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", TIMER_KEY, TIMER_COUNT)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True)
        counts = (pdf["timestamp"] * 1000 + self.delay_ms).value_counts()
        for when, n in counts.items():
            k = (int(when),)
            if self.pending.containsKey(k):
                self.pending.updateValue(k, (self.pending.getValue(k)[0] + int(n),))
            else:
                self.pending.updateValue(k, (int(n),))
                self.handle.registerTimer(int(when))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        when = expiredTimerInfo.getExpiryTimeInMs()
        k = (int(when),)
        if self.pending.containsKey(k):
            n = self.pending.getValue(k)[0]
            self.pending.removeKey(k)
            yield pd.DataFrame({"id": [key[0]], "timer_ms": [int(when)], "readings": [int(n)]})

    def close(self) -> None:
        pass


def event_time_timer_stream(readings: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Event-time timers per sensor on a stream; a timer fires when the watermark passes it.

    The watermark follows the largest event time seen.  The watermarked
    column is dropped before grouping so that readings behind the watermark
    still register timers (they fire at the next micro-batch).
    """
    timed = (readings.select("id", "timestamp", F.timestamp_seconds("timestamp").alias("_event_time"))
             .withWatermark("_event_time", "0 seconds").select("id", "timestamp"))
    schema = "id string, timer_ms long, readings long"
    return (timed.groupBy("id")
            .transformWithStateInPandas(statefulProcessor=EventTimeTimers(delay_ms), outputStructType=schema,
                                        outputMode="Append", timeMode="EventTime"))


WINDOW_KEY = T.StructType([T.StructField("end_ms", T.LongType())])
WINDOW_VALUE = T.StructType([
    T.StructField("on_t", T.DoubleType()), T.StructField("on_seq", T.LongType()),
    T.StructField("on_ts", T.LongType()),
    T.StructField("up_t", T.DoubleType()), T.StructField("up_seq", T.LongType()),
    T.StructField("up_ts", T.LongType()),
])
FIRING_COLUMNS = ["id", "window_end_ms", "firing", "trigger_seq", "seq", "timestamp", "temperature"]


class WindowMinLateness(StatefulProcessor):
    """Coldest reading per window with allowed lateness and a late side output, on a stream.

    Open windows live in map state, keyed by their end.  A reading is on
    time while the watermark is below its window end (it joins the window
    and registers an event-time timer at the end), an update while the
    watermark is less than ``lateness`` past the end (the window is emitted
    again), and late after that (emitted alone).  The end timer emits the
    window's first result; a second timer at ``end + lateness`` drops its
    state.  The watermark is Spark's, advanced between micro-batches, so a
    reading is judged against the watermark of its micro-batch, and a first
    firing names no triggering reading.
    """

    def __init__(self, size: int = 15, lateness: int = 5):
        self.size_ms = size * 1000
        self.lateness_ms = lateness * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState("windows", WINDOW_KEY, WINDOW_VALUE)

    @staticmethod
    def _better(a, b):
        """The colder of two (temperature, seq, timestamp) candidates; None-safe."""
        if a is None or a[0] is None:
            return b
        if b is None or b[0] is None:
            return a
        return a if (a[0], a[1]) <= (b[0], b[1]) else b

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        wm = timerValues.getCurrentWatermarkInMs()
        out = []
        for seq, ts, temp in zip(pdf["seq"].tolist(), pdf["timestamp"].tolist(), pdf["temperature"].tolist()):
            end = (ts - ts % (self.size_ms // 1000) + self.size_ms // 1000) * 1000
            k = (int(end),)
            cand = (float(temp), int(seq), int(ts))
            state = self.windows.getValue(k) if self.windows.containsKey(k) else (None,) * 6
            on, up = (state[0], state[1], state[2]), (state[3], state[4], state[5])
            if wm <= 0 or wm < end:
                if state[0] is None and state[3] is None:
                    self.handle.registerTimer(int(end))
                    self.handle.registerTimer(int(end) + self.lateness_ms)
                on = self._better(on, cand)
                self.windows.updateValue(k, (*on, *up))
            elif wm < end + self.lateness_ms:
                up = self._better(up, cand)
                self.windows.updateValue(k, (*on, *up))
                best = self._better(on, up)
                out.append((key[0], int(end), "update", int(seq), best[1], best[2], best[0]))
            else:
                out.append((key[0], int(end), "late", int(seq), int(seq), int(ts), float(temp)))
        yield pd.DataFrame(out, columns=FIRING_COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        when = expiredTimerInfo.getExpiryTimeInMs()
        if self.windows.containsKey((int(when),)):
            on = self.windows.getValue((int(when),))
            if on[0] is not None:
                yield pd.DataFrame([(key[0], int(when), "first", None, on[1], on[2], on[0])],
                                   columns=FIRING_COLUMNS)
        else:
            end = int(when) - self.lateness_ms
            if self.windows.containsKey((end,)):
                self.windows.removeKey((end,))

    def close(self) -> None:
        pass


def window_min_lateness_stream(readings: DataFrame, size: int = 15, delay: int = 2,
                               lateness: int = 5) -> DataFrame:
    """Window firings (``first``, ``update``, ``late``) of the coldest reading on a stream.

    The watermark trails the largest event time by ``delay``; the watermarked
    column is dropped before grouping, so readings behind the watermark still
    reach the processor (as updates or late rows) instead of being discarded.
    """
    timed = (readings.select("seq", "id", "timestamp", "temperature",
                             F.timestamp_seconds("timestamp").alias("_event_time"))
             .withWatermark("_event_time", f"{delay} seconds")
             .select("seq", "id", "timestamp", "temperature"))
    schema = ("id string, window_end_ms long, firing string, trigger_seq long, seq long, "
              "timestamp long, temperature double")
    return (timed.groupBy("id")
            .transformWithStateInPandas(statefulProcessor=WindowMinLateness(size, lateness),
                                        outputStructType=schema, outputMode="Append", timeMode="EventTime"))
