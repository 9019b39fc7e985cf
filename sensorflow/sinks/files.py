"""File outputs: labelled routes written in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_routes(labelled: DataFrame, path: str, label_col: str = "output", mode: str = "append") -> None:
    """Write every route of a labelled frame in one job, one folder per label.

    One scan feeds all outputs: ``<path>/<label_col>=<label>/`` holds each route.
    """
    labelled.write.mode(mode).partitionBy(label_col).parquet(path)
