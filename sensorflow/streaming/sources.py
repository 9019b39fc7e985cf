"""Streaming sources: landed Parquet files of a table, and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir``: one file ``<name>.parquet`` or a folder of part files.

    New files are picked up incrementally. Each micro-batch takes all files that
    are there, or at most ``max_files_per_trigger``, oldest first.  The schema is
    taken from the files present when the stream is defined.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    stream = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream can't start from the path of a single file, but from a pattern that fits it or a folder.
    return stream.parquet(f"{data_dir}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream Parquet files landing in ``folder``, in modification-time order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def topic_stream(spark: SparkSession, servers: str, topic: str = "sensor",
                 group_id: str = "consumer-group", starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic; with no committed offsets start at ``starting_offsets``.

    Offsets are tracked in the query checkpoint, so a restarted query resumes
    where it stopped.  Needs the Kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("kafka.group.id", group_id)
            .option("startingOffsets", starting_offsets).load())
