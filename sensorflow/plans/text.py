"""Word-count jobs over ``text_lines`` and sensor statistics sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import words
from sensorflow.operators.quality import temperature_quantiles
from sensorflow.plans.inputs import text_table, valid_record_readings


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each single-space-separated token occurs over all text lines."""
    return words.word_count(text_table(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token occurrence, in line order, how often its word has occurred so far."""
    return words.running_word_count(text_table(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and text file: count, first line, number of files with the word, and its search weight."""
    return words.word_index(text_table(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file: lines, tokens and an estimate of distinct tokens."""
    return words.distinct_words_per_file(text_table(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: reading count and approximate median and 95th percentile temperature."""
    return temperature_quantiles(valid_record_readings(spark, data_dir))


# DuckDB statement of the batch word count (single-space tokens, Java split rules).
WORD_COUNT_BATCH_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""

# DuckDB statement of the word index.
WORD_INDEX_SQL = """
WITH t AS (
  SELECT path, line_id, CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), f AS (
  SELECT word, path, count(*) AS count, min(line_id) AS first_line
  FROM (SELECT path, line_id, unnest(toks) AS word FROM t) GROUP BY word, path
)
SELECT *, count(*) OVER (PARTITION BY word) AS files,
       count * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM f
"""
