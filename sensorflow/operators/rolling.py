"""Rolling per-key operators: one output row for every input reading.

A sensor's readings are taken in arrival order (``seq``).  All running values
come from ``scan.prefix_scan``, which splits a hot sensor over many tasks;
several running values share one scan (one shuffle, one sort).

Arg-max style results use ``max`` over a struct whose first field is the
ranking value; ties are broken by putting ``-seq`` (earliest wins) or ``seq``
(latest wins) second, never by Spark's undefined tie order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Agg, halo_frames, prefix_scan, running_rank

ROLLING_OUTPUTS = ("maxTemperature", "sumTemperature", "reduceTemperature")


def key_counts(readings: DataFrame, key: str = "id", order: str = "seq", name: str = "count") -> DataFrame:
    """Running count of each key's readings, 1 for its first."""
    return running_rank(readings, [key], [order], name=name)


def global_counts(readings: DataFrame, order: str = "seq", name: str = "count") -> DataFrame:
    """Running count over all readings in arrival order (the rank by ``order``)."""
    return running_rank(readings, [], [order], name=name)


def rolling_aggregates(readings: DataFrame, key: str = "id") -> DataFrame:
    """Running arg-max, sum and field-wise max per key, three labelled rows per reading.

    * ``maxTemperature``: timestamp and temperature of the hottest reading so
      far; the earliest wins a tie;
    * ``sumTemperature``: timestamp of the key's first reading, running sum;
    * ``reduceTemperature``: running max of timestamp and of temperature,
      taken independently.
    """
    scanned = prefix_scan(readings, [key], ["seq"], [
        Agg("_hot", "max", F.struct(F.col("temperature"), (-F.col("seq")).alias("ns"),
                                    F.col("timestamp"))),
        Agg("_first_ts", "first", F.col("timestamp")),
        Agg("_sum", "sum", F.col("temperature")),
        Agg("_max_ts", "max", F.col("timestamp")),
        Agg("_max_t", "max", F.col("temperature")),
    ])
    rows = F.array(
        F.struct(F.lit("maxTemperature").alias("output"), F.col("_hot.timestamp").alias("timestamp"),
                 F.col("_hot.temperature").alias("temperature")),
        F.struct(F.lit("sumTemperature").alias("output"), F.col("_first_ts").alias("timestamp"),
                 F.col("_sum").alias("temperature")),
        F.struct(F.lit("reduceTemperature").alias("output"), F.col("_max_ts").alias("timestamp"),
                 F.col("_max_t").alias("temperature")),
    )
    return (scanned.select("seq", F.col(key).alias("id"), F.explode(rows).alias("r"))
            .select("r.output", "seq", "id", "r.timestamp", "r.temperature"))


def rolling_max(readings: DataFrame, key: str = "id") -> DataFrame:
    """Running max temperature; other fields from the key's first reading."""
    scanned = prefix_scan(readings, [key], ["seq"], [
        Agg("_first_ts", "first", F.col("timestamp")),
        Agg("_max_t", "max", F.col("temperature")),
    ])
    return scanned.select("seq", F.col(key).alias("id"), F.col("_first_ts").alias("timestamp"),
                          F.col("_max_t").alias("temperature"))


def with_previous(readings: DataFrame, value: str = "temperature", key: str = "id",
                  order: tuple[str, ...] = ("seq",), name: str = "previous") -> DataFrame:
    """Add the key's previous ``value`` along ``order`` (null for its first row).

    ``value`` must not be null.
    """
    scanned = prefix_scan(readings, [key], list(order),
                          [Agg("_prev", "last", F.col(value), inclusive=False)])
    return scanned.withColumnRenamed("_prev", name)


def jump_alerts(readings: DataFrame, threshold: float = 10.0, key: str = "id") -> DataFrame:
    """Consecutive readings of a key that differ by at least ``threshold`` (either way).

    The previous value advances on every reading, alerting or not; a key's
    first reading never alerts.
    """
    prev = with_previous(readings, key=key)
    return (prev.filter(F.abs(F.col("temperature") - F.col("previous")) >= F.lit(float(threshold)))
            .select(F.col(key).alias("id"), "seq", "previous", "temperature"))


def latest_per_key(readings: DataFrame, key: str = "id", order: str = "seq",
                   fields: tuple[str, ...] = ("seq", "timestamp", "temperature")) -> DataFrame:
    """One row per key with the fields of its last-arriving row (``order`` is unique).

    A plain hash aggregate of ``max_by`` values: Spark combines partial
    results before the shuffle, so a hot key costs one row per input
    partition, not all of its rows.
    """
    fields = tuple(f for f in fields if f != order)
    aggs = [F.max(order).alias(order)] + [F.max_by(f, order).alias(f) for f in fields]
    return readings.groupBy(key).agg(*aggs).select(key, order, *fields)


def reading_history(readings: DataFrame, max_len: int = 10, key: str = "id",
                    block: int = 1 << 16, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per reading, the key's earlier temperatures, oldest first, cut to the last ``max_len``.

    The result has ``seq, id, history`` and the columns to ``keep``.

    With a cap the frame is bounded, so rows are cut into blocks with halo
    copies of the previous block's tail and no key is gathered in one task.
    ``max_len=0`` keeps the whole history: the output itself then grows with
    the square of a key's row count.
    """
    from pyspark.sql import Window

    if max_len <= 0:
        w = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        return readings.select("seq", F.col(key).alias("id"),
                               F.collect_list("temperature").over(w).alias("history"), *keep)
    ranked = running_rank(readings.select("seq", key, "temperature", *keep), [key], ["seq"], name="_n")
    expanded, window = halo_frames(ranked, [key], "_n", max_len, block)
    hist = F.collect_list("temperature").over(window.rowsBetween(-max_len, -1))
    return (expanded.withColumn("history", hist).filter(~F.col("_halo"))
            .select("seq", F.col(key).alias("id"), "history", *keep))
