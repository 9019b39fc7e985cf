"""Prefix scans: chunked results equal a single in-order pass, including heavy ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorflow.operators.scan import Agg, prefix_scan


def test_range_chunks_split_tied_order_values(spark, chunked):
    # Made-up rows: one hot key whose readings all carry the same timestamp.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("k"),
        F.lit(0).cast("bigint").alias("ts"),
        (F.lit(4000) - F.col("id")).alias("seq"),
        (F.col("id") % 7).cast("double").alias("v"))
    aggs = [Agg("n", "count"), Agg("s", "sum", F.col("v")), Agg("prev", "last", F.col("v"), inclusive=False)]
    for by_range in (False, True):
        out = prefix_scan(df, ["k"], ["ts", "seq"], aggs, by_range=by_range).collect()
        by_key = {}
        for r in sorted(out, key=lambda r: (r.k, r.ts, r.seq)):
            by_key.setdefault(r.k, []).append(r)
        for rows in by_key.values():
            total, prev = 0.0, None
            for i, r in enumerate(rows, start=1):
                total += r.v
                assert (r.n, r.s, r.prev) == (i, total, prev)
                prev = r.v


def test_descending_global_scan(spark, chunked):
    df = spark.range(0, 3000).select(F.col("id").alias("seq"), (F.col("id") % 13).alias("v"))
    out = {r.seq: r.m for r in prefix_scan(df, [], ["seq"], [Agg("m", "max", F.col("v"))],
                                           descending=True).collect()}
    best = None
    for seq in range(2999, -1, -1):
        best = seq % 13 if best is None else max(best, seq % 13)
        assert out[seq] == best
