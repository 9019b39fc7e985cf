"""Text files read line by line, with the number of each line in its file.

A line ends at a line feed and nowhere else.  Files are read in splits by many tasks.
The lines of each split are counted, and the counts of the splits before, one small
row each, give the number of a split's first line; the lines themselves are not
gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def text_lines(spark: SparkSession, path: str, group: str | None = None) -> DataFrame:
    """The lines of text files, numbered from 1 through all files of ``path``, in the order of their names.

    Returns ``line_id, path, line``.  With ``group``, a column that folder names give
    (``<group>=<value>``), numbers start anew in each group, and it is returned too.
    A file that is empty but for a byte-order mark has no lines.
    """
    # Spark leaves out a byte-order mark at the start of a file; the file's size tells that there was one.
    groups = [group] if group else []
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_size").alias("_size"),
                   # Increasing within a task, and a split is read by one task.
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line"), *groups))
    splits = raw.groupBy("path", "_block", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"), F.max("_size").alias("_size"),
                                                        F.sum(F.octet_length("line") + 1).alias("_read"))
    before = Window.partitionBy(*groups).orderBy("path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    marked = (F.col("_size") - F.sum("_read").over(Window.partitionBy("path")) >= 2) & (F.col("_block") == 0)
    offsets = splits.select("path", "_block", "_first", marked.alias("_marked"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    at = F.col("_pos") - F.col("_first") + 1
    line = F.when(F.col("_marked") & (at == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    # One row for each split: sent to all tasks, so that no line moves and no split is gathered in one task.
    return raw.join(F.broadcast(offsets), ["path", "_block"]).select((F.col("_offset") + at).alias("line_id"), "path", line.alias("line"), *groups)
