"""As-of joins: each row with the latest event of its key at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Agg, prefix_scan


def with_latest_event(rows: DataFrame, events: DataFrame, key: str = "id", time: str = "timestamp",
                      order: str = "seq", name: str = "event") -> DataFrame:
    """Add the struct ``name``: the event with the same ``key`` and the largest ``time`` not above the row's.

    Among events of that time the one with the largest ``order`` counts; the struct is
    null if there is none.  Both inputs are merged in time order and the last event
    is carried forward by a prefix scan, so a key with most of the rows is split over
    many tasks and no row meets more than one event.
    """
    def merged(df: DataFrame, kind: int, event, row) -> DataFrame:
        return df.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(kind).alias("_kind"),
                         F.col(order).alias("_order"), event.alias("_event"), row.alias("_row"))

    event = F.struct(F.col(time), F.col(order), *[F.col(c) for c in events.columns if c not in (key, time, order)])
    event_type = events.select(event.alias("e")).schema["e"].dataType
    row = F.struct(*[F.col(c) for c in rows.columns])
    row_type = rows.select(row.alias("r")).schema["r"].dataType
    # Events come before rows of the same time, which they match.
    both = merged(events, 0, event, F.lit(None).cast(row_type)).unionByName(
        merged(rows, 1, F.lit(None).cast(event_type), row))
    scanned = prefix_scan(both, ["_key"], ["_time", "_kind", "_order"], [Agg("_latest", "max", F.col("_event"))], by_range=True)
    return scanned.filter(F.col("_kind") == 1).select("_row.*", F.col("_latest").alias(name))
