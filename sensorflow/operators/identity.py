"""One identity for each sensor, and one table of readings over all feeds.

Feeds spell the id of a sensor in several ways: in capitals, padded, quoted, or in
full-width digits.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sensorflow.session import new_run_dir

#: What may surround an id: control characters and the space, the quotation mark, and the byte order mark.
PADDING = "".join(map(chr, range(0x21))) + '"\ufeff'


def folded_id(text: str) -> str:
    """The form that all spellings of an id share: case and compatible characters folded, padding removed."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold()).strip(PADDING)


@F.pandas_udf(StringType())
def folded_ids(ids: pd.Series) -> pd.Series:
    return ids.map(folded_id)


def aliases(readings: DataFrame) -> DataFrame:
    """Every distinct ``id`` with the ``canonical_id`` of its sensor and its number of ``readings``.

    The canonical id is the spelling with the most readings, and the first in code-point
    order among equals.  Only distinct ids are folded, not readings.
    """
    return canonical_ids(readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings")))


def canonical_ids(counts: DataFrame) -> DataFrame:
    """``aliases`` from distinct ids with their number of ``readings``."""
    ids = counts.withColumn("_folded", folded_ids("id"))
    first = F.min(F.struct((-F.col("readings")).alias("n"), "id"))["id"]
    canonical = ids.groupBy("_folded").agg(first.alias("canonical_id"))
    return ids.join(canonical, "_folded").select("id", "canonical_id", "readings")


def curated(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Each distinct reading once, under its sensor's canonical id, with outliers marked.

    Returns ``id, timestamp, temperature, copies, median, outlier``.  The median is the lower
    one of the sensor's readings in the same hour; its state holds one count for each
    distinct temperature of that hour.  An outlier is at least ``threshold`` away from it.
    """
    # The ids and the rows both come from these, so the feeds are read once.
    folder = new_run_dir(readings.sparkSession, "canonical_ids")
    distinct = readings.groupBy("id", "timestamp", "temperature").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    # Spark knows the size of a written table, and sends one below its broadcast limit to the readings instead of moving them.
    canonical_ids(distinct.groupBy("id").agg(F.sum("copies").alias("readings"))).write.parquet(folder)
    names = readings.sparkSession.read.parquet(folder).select("id", "canonical_id")
    before_hour = (F.col("timestamp") < 0) & (F.col("timestamp") % 3600 != 0)
    named = distinct.join(names, "id").filter("timestamp is not null").select(
        F.col("canonical_id").alias("id"), (F.expr("timestamp div 3600") - before_hour.cast("bigint")).alias("_hour"),
        "timestamp", "temperature", "copies")
    # Spellings are merged and medians taken where a sensor's hour is, so rows move once for both.
    # Partitions of a given number aren't joined into larger ones, which would hold more rows in memory.
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = named.repartition(tasks, "id", "_hour").groupBy("id", "_hour", "timestamp", "temperature").agg(F.sum("copies").alias("copies"))
    median = F.expr("percentile_disc(0.5) within group (order by temperature) over (partition by id, _hour)")
    return rows.withColumn("median", median).select(
        "id", "timestamp", "temperature", "copies", "median", (F.abs(F.col("temperature") - F.col("median")) >= threshold).alias("outlier"))
