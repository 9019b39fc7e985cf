"""Prefix scans that stay parallel under key skew and over a global order.

Many stream operators are *running* values: a per-sensor count, sum or
maximum up to each reading, the previous reading of a sensor, or the largest
timestamp that arrived before a row over all sensors (the watermark).  The
direct DataFrame form, ``Window.partitionBy(key).orderBy(seq)``, sends every
row of a key to one task, and ``Window.orderBy(seq)`` sends the whole table to
one task.  With one sensor holding a large share of the rows neither survives
a large cluster.

``prefix_scan`` computes the same values in two levels:

1. The order column is cut into contiguous *chunks* (``floor(order / width)``),
   and the running value is computed by a window over ``(keys, chunk)``.  A
   chunk holds a bounded slice of the order range, so a hot key is spread
   over many tasks.
2. A per-``(keys, chunk)`` summary (one row per chunk, built with map-side
   partial aggregation) gets an exclusive running value over its chunks, and
   that carry is joined back and combined with the in-chunk value.

Only associative aggregates are supported: sum, count, max and min (max and
min also work on structs, which gives arg-max, "last row so far" and similar).
The chunk width is derived from the data (robust percentiles of the order
column) so that each key has at most ``max_chunks`` chunks; when the data is
small enough for one chunk the scan is a plain window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a chunk should hold at least before it pays to split further.
MIN_ROWS_PER_CHUNK = 1 << 20
# Upper bound on chunks per scan: bounds the carry table of one key.
MAX_CHUNKS = 1 << 16
# Session settings that override the two defaults above.
MIN_ROWS_CONF = "sensorflow.scan.minRowsPerChunk"
MAX_CHUNKS_CONF = "sensorflow.scan.maxChunks"

_CHUNK = "_scan_chunk"
# Null-free stand-ins for key columns, by Spark type name.
_NULL_FREE = {"string": "", "long": 0, "integer": 0, "short": 0, "byte": 0, "double": 0.0,
              "float": 0.0, "boolean": False}


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    ``kind`` is ``sum``, ``count``, ``max``, ``min``, ``first`` or ``last``;
    ``value`` is the per-row input (ignored for ``count``); ``inclusive`` says
    whether the current row counts toward its own value (``False`` gives
    "over earlier rows only").  ``first`` and ``last`` take the value of the
    earliest / latest row along the order; their values must not be null, and
    they keep the per-chunk summary a primitive hash aggregate when the order
    is a single column.
    """

    name: str
    kind: str
    value: Column | None = None
    inclusive: bool = True

    def _frame_agg(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1))
        fn = {"sum": F.sum, "max": F.max, "min": F.min, "first": F.first, "last": F.last}[self.kind]
        return fn(self.value)

    def _summary_agg(self, order: list[str]) -> Column:
        if self.kind in ("first", "last"):
            by = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
            return (F.min_by if self.kind == "first" else F.max_by)(self.value, by)
        return self._frame_agg()

    def _carry_agg(self, col: str) -> Column:
        fn = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min, "first": F.first,
              "last": F.last}[self.kind]
        return fn(F.col(col))

    def _combine(self, carry: Column, local: Column) -> Column:
        if self.kind == "count":
            return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        if self.kind == "sum":
            return (F.when(carry.isNull(), local).when(local.isNull(), carry)
                    .otherwise(carry + local))
        if self.kind == "first":
            return F.coalesce(carry, local)
        if self.kind == "last":
            return F.coalesce(local, carry)
        if self.kind == "max":
            return F.greatest(carry, local)
        return F.least(carry, local)


# Spark's size estimate below which an input is taken to fit one chunk without
# counting it: MIN_ROWS_PER_CHUNK rows of at least this many bytes each.
BYTES_PER_ROW_FLOOR = 16


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes (no job runs), if available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def chunk_width(df: DataFrame, order_col: str, max_chunks: int | None = None,
                min_rows_per_chunk: int | None = None) -> tuple[float, float, float, int] | None:
    """``(width, low, high, rows)`` of the chunks of ``order_col``, or ``None`` when one chunk suffices.

    ``low`` and ``high`` are the 0.01 and 99.99 percentiles: the range
    between them is cut into at most ``max_chunks`` chunks of equal width, so
    a few outlying values do not stretch the chunks.  This runs one small
    aggregate job, skipped when Catalyst's size estimate already shows one
    chunk is enough.  Defaults come from the session settings
    ``sensorflow.scan.minRowsPerChunk`` and ``sensorflow.scan.maxChunks``.
    """
    conf = df.sparkSession.conf
    if min_rows_per_chunk is None:
        min_rows_per_chunk = int(conf.get(MIN_ROWS_CONF, str(MIN_ROWS_PER_CHUNK)))
    if max_chunks is None:
        max_chunks = int(conf.get(MAX_CHUNKS_CONF, str(MAX_CHUNKS)))
    estimate = estimated_bytes(df)
    if estimate is not None and estimate < min_rows_per_chunk * BYTES_PER_ROW_FLOOR:
        return None
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(order_col).cast("double"), [0.0001, 0.9999], 10000).alias("q"),
    ).first()
    n = row["n"]
    if not n or row["q"] is None:
        return None
    chunks = min(max_chunks, n // min_rows_per_chunk)
    if chunks <= 1:
        return None
    lo, hi = row["q"]
    span = max(hi - lo, 1.0)
    return max(1.0, math.ceil(span / chunks)), lo, hi, n


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                aggs: Sequence[Agg], width: tuple | None | str = "auto",
                max_chunks: int | None = None,
                min_rows_per_chunk: int | None = None,
                descending: bool = False, by_range: bool = False) -> DataFrame:
    """Add one column per ``Agg`` holding its running value along ``order``.

    ``keys`` partition the scan (empty for one scan over all rows); ``order``
    must be a total order within each key (end it with a unique column such
    as ``seq``).  Chunks are cut on the first ``order`` column, whose values
    must be numeric.  ``width="auto"`` sizes them from the data (see
    ``chunk_width``); ``None`` forces a single chunk.  ``descending=True`` scans every order
    column from large to small (a suffix scan).
    """
    keys = list(keys)
    order = list(order)
    if width == "auto":
        width = chunk_width(df, order[0], max_chunks, min_rows_per_chunk)
    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order]

    def frame(inclusive: bool, part: list[str]):
        w = Window.partitionBy(*part).orderBy(*ordering) if part else Window.orderBy(*ordering)
        return w.rowsBetween(Window.unboundedPreceding,
                             Window.currentRow if inclusive else -1)

    if width is None:
        out = df
        for a in aggs:
            out = out.withColumn(a.name, a._frame_agg().over(frame(a.inclusive, keys)))
        return out

    if by_range:
        return _range_scan(df, keys, order, aggs, width, descending, max_chunks, min_rows_per_chunk)
    step, low, high = width[:3]
    sign = -1.0 if descending else 1.0
    # floor() of a double saturates instead of overflowing, so any BIGINT order value is safe.
    chunk = F.floor(F.col(order[0]).cast("double") * F.lit(sign / step))
    if not keys:
        # Values beyond the percentile range share one chunk at each end, so a
        # scan over all rows has at most max_chunks + 4 chunks: the carry table
        # broadcast below has a proven size bound.
        ends = sorted((math.floor(sign * low / step), math.floor(sign * high / step)))
        chunk = F.least(F.greatest(chunk, F.lit(ends[0] - 1)), F.lit(ends[1] + 1))
    chunked = df.withColumn(_CHUNK, chunk)
    return _chunked_scan(chunked, df, keys, ordering, aggs, order, broadcast_carry=not keys)


def _range_scan(df: DataFrame, keys: list[str], order: list[str], aggs, width, descending: bool,
                max_chunks, min_rows_per_chunk) -> DataFrame:
    """Prefix scan over chunks that are contiguous ranges of ``(keys, order)``."""
    conf = df.sparkSession.conf
    if min_rows_per_chunk is None:
        min_rows_per_chunk = int(conf.get(MIN_ROWS_CONF, str(MIN_ROWS_PER_CHUNK)))
    if max_chunks is None:
        max_chunks = int(conf.get(MAX_CHUNKS_CONF, str(MAX_CHUNKS)))
    n = width[3] if len(width) > 3 else df.count()
    parts = max(2, min(max_chunks, n // max(1, min_rows_per_chunk)))
    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranged = df.repartitionByRange(parts, *[F.col(k).asc() for k in keys], *ordering)
    # The partition index of a range partitioning is monotone along (keys, order).
    # Its sampled bounds depend on row order, so the chunk ids are written once
    # (shared checkpoint folder) and both the windows and the carry read them.
    from sensorflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    chunked = ranged.withColumn(_CHUNK, F.spark_partition_id().cast("bigint")).checkpoint(eager=True)
    return _chunked_scan(chunked, df, keys, ordering, aggs, order, broadcast_carry=not keys)


def _chunked_scan(chunked: DataFrame, df: DataFrame, keys: list[str], ordering, aggs, order,
                  broadcast_carry: bool) -> DataFrame:
    """Window per (keys, chunk) plus the carry of earlier chunks of the same keys."""
    def frame(inclusive: bool, part: list[str]):
        w = Window.partitionBy(*part).orderBy(*ordering)
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    # Keys enter the window and the carry join as the same plain columns (a null
    # flag plus a null-free value), so the join reuses the window's shuffle of
    # the large side and only the small carry table moves.
    key_cols, key_exprs = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = _NULL_FREE.get(dtype.typeName())
        if default is None:
            key_cols.append(k)
            continue
        flag, value = f"_kn{i}", f"_kv{i}"
        key_exprs += [F.col(k).isNull().alias(flag), F.coalesce(F.col(k), F.lit(default).cast(dtype)).alias(value)]
        key_cols += [flag, value]
    if key_exprs:
        chunked = chunked.select("*", *key_exprs)
    part = key_cols + [_CHUNK]
    local = chunked
    for a in aggs:
        local = local.withColumn(f"_local_{a.name}", a._frame_agg().over(frame(a.inclusive, part)))

    summary = chunked.groupBy(*part).agg(*[a._summary_agg(order).alias(f"_tot_{a.name}") for a in aggs])
    carry_w = (Window.partitionBy(*key_cols) if key_cols else Window.partitionBy()).orderBy(_CHUNK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[a._carry_agg(f"_tot_{a.name}").over(carry_w).alias(f"_carry_{a.name}") for a in aggs],
    )
    if broadcast_carry:
        # One row per chunk, at most max_chunks + 4 chunks.
        carry = F.broadcast(carry)
    plain = all(c.startswith("_k") or c == _CHUNK for c in part)
    if plain:
        joined = local.join(carry, on=part, how="left")
    else:
        renamed = carry.select(*[F.col(c).alias(f"_ck_{c}") for c in part],
                               *[f"_carry_{a.name}" for a in aggs])
        joined = local.join(renamed, on=[F.col(c).eqNullSafe(F.col(f"_ck_{c}")) for c in part], how="left")
        joined = joined.drop(*[f"_ck_{c}" for c in part])
    out = joined
    for a in aggs:
        out = out.withColumn(a.name, a._combine(F.col(f"_carry_{a.name}"), F.col(f"_local_{a.name}")))
    drop = [c for c in part if c not in keys]
    drop += [f"_local_{a.name}" for a in aggs] + [f"_carry_{a.name}" for a in aggs]
    return out.drop(*drop)


def running_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "n",
                 **kw) -> DataFrame:
    """1-based position of each row within its key along ``order``."""
    return prefix_scan(df, keys, order, [Agg(name, "count")], **kw)


def halo_frames(df: DataFrame, keys: Sequence[str], rank_col: str, lookback: int,
                block: int = 1 << 16) -> tuple[DataFrame, Window]:
    """Prepare a bounded look-back row frame that does not group a whole key.

    Rows are numbered per key (``rank_col``, 1-based).  They are cut into
    blocks of ``block`` consecutive numbers; the last ``lookback`` rows of each
    block are copied into the next block as *halo* rows, so that a frame of
    ``rowsBetween(-lookback, 0)`` over ``(keys, block)`` sees exactly the same
    rows as over the whole key.  Returns the expanded frame, with a boolean
    ``_halo`` column (drop those rows after the window), and the window spec.
    """
    if lookback >= block:
        raise ValueError("block must be larger than the look-back")
    keys = list(keys)
    pos = F.col(rank_col) - 1
    own = F.floor(pos / block)
    in_tail = (pos % block) >= (block - lookback)
    copies = F.when(in_tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    expanded = (df.withColumn("_halo", F.explode(copies))
                  .withColumn("_block", F.when(F.col("_halo"), own + 1).otherwise(own)))
    window = Window.partitionBy(*keys, "_block").orderBy(rank_col)
    return expanded, window
