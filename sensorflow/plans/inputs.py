"""The readings every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import configure
from sensorflow.sources.lines import line_readings
from sensorflow.sources.records import valid_records
from sensorflow.sources.tables import read_table


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sensor-line table ``reading_lines``."""
    configure(spark)
    return read_table(spark, data_dir, "reading_lines")


def accepted_line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings parsed from ``reading_lines``, rejected lines left out."""
    return line_readings(lines_table(spark, data_dir))


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed reading table ``readings``, all rows."""
    configure(spark)
    return read_table(spark, data_dir, "readings")


def valid_record_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``readings`` with id and timestamp set and a finite temperature."""
    return valid_records(records_table(spark, data_dir))


def topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message-topic table ``topic_records``."""
    configure(spark)
    return read_table(spark, data_dir, "topic_records")


def text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text table ``text_lines`` for word counts."""
    configure(spark)
    return read_table(spark, data_dir, "text_lines")
