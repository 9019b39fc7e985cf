"""Running counts over a stream, of all rows or of each key, that survive restarts.

The count of a reading is its rank by seq among all readings so far.  Each
micro-batch is numbered with a parallel prefix scan, offset by the total
committed by earlier micro-batches.  Next to the output, a hidden folder
(``_totals``) keeps one row per micro-batch with the total after it, written
only after the micro-batch's rows.  After a restart the query continues from
the last committed total; a replayed micro-batch recomputes the same offset
and overwrites its own folders, never adding a restored count twice.
Requires micro-batches to arrive in seq order (files landed in order), as a
single-threaded counter would.  Works on any file system Spark can read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.scan import running_rank

TOTALS = "_totals"


def _committed_total(spark: SparkSession, output: str, before: int) -> int:
    try:
        totals = spark.read.parquet(f"{output}/{TOTALS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    row = (totals.filter(F.col("batch_id") < before)
           .agg(F.max_by("total", "batch_id").alias("t")).first())
    return int(row["t"]) if row and row["t"] is not None else 0


def numbering_batch(output: str):
    """``foreachBatch`` function numbering rows 1..n across all micro-batches by seq."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        offset = _committed_total(spark, output, batch_id)
        ranked = running_rank(batch.select("seq"), [], ["seq"], name="_n")
        out = ranked.select("seq", (F.col("_n") + F.lit(offset)).alias("count"))
        out.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        written = spark.read.parquet(f"{output}/batch_id={batch_id}").count()
        (spark.createDataFrame([(offset + written,)], "total long")
         .write.mode("overwrite").parquet(f"{output}/{TOTALS}/batch_id={batch_id}"))

    return run


def key_numbering_batch(output: str, key: str, order: list[str]):
    """``foreachBatch`` function numbering the rows of each ``key`` 1..n across all micro-batches.

    Rows of a micro-batch are numbered along ``order`` by a prefix scan, on from the
    key's count after the micro-batch before. The counts of all keys so far are
    written to ``_totals`` after the rows, so a replayed micro-batch starts from the
    same counts. Neither rows nor counts of a key are held in Python.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        count = F.col("_n")
        rows = running_rank(batch, [key], order, name="_n")
        if batch_id > 0:
            totals = spark.read.parquet(f"{output}/{TOTALS}/batch_id={batch_id - 1}")
            rows = rows.join(totals, key, "left")
            count = count + F.coalesce("_total", F.lit(0))
        rows.select(*batch.columns, count.alias("count")).write.mode("overwrite").parquet(f"{output}/{part}")
        now = spark.read.schema(f"`{key}` string, count long").parquet(f"{output}/{part}").select(key, F.col("count").alias("_total"))
        (now if batch_id == 0 else now.unionByName(totals)).groupBy(key).agg(F.max("_total").alias("_total")).write.mode(
            "overwrite").parquet(f"{output}/{TOTALS}/{part}")

    return run
