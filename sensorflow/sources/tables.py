"""Read the input tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``; filters and projections
    applied afterwards are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
