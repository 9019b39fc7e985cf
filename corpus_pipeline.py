"""Training corpus from the table ``documents``: filtered, de-duplicated, decontaminated, mixed and tokenized.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm import decontamination, language_id, near_duplicates, queries, source_mix
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language_id.in_known_language(docs, queries.profiles_for(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the table ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return source_mix.mixed(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and describe them by document."""
    return queries.tokenized(spark, docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("mix", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their tables go to a new folder in shared storage."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
