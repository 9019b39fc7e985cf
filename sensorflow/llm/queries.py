"""The operators applied to the tables of a data folder, each returning one row per document, page or pair."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import decontamination, filter_audit, language_id, licenses, merkle_manifest, near_duplicates, page_templates, quality_lines, source_mix, token_files, toxicity, url_trust
from sensorflow.llm.common import fold_of
from sensorflow.session import configure, new_run_dir
from sensorflow.sources.tables import read_table
from sensorflow.streaming.sources import table_stream

#: Rules for web pages: host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: File of the tokenizer in the folder named by TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def profiles_for(documents: DataFrame) -> language_id.Profiles:
    """Language profiles from four fifths of the labelled documents; the other fifth stays for evaluation."""
    return language_id.learn_profiles(documents.where(fold_of(F.col("doc_id"), 5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    documents = read_table(spark, data_dir, "documents")
    found = language_id.language("text", profiles_for(documents))
    return documents.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), found.alias("p")).select("doc_id", "held_out", "p.*")


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from every document, copies counted."""
    drawn = source_mix.draw_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return drawn.select(
        "doc_id", source_mix.word_count().alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        F.size("_draws").alias("copies")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used: ``page_id, host, path, rule, verdict`` and its host's trust."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_trust.judged(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id, item_id, edits``."""
    return decontamination.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenized(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write ``documents`` in their order as token files to a new folder in shared storage and describe what they hold."""
    folder = new_run_dir(spark, "tokens")
    files = token_files.write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_token_files(files, folder)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files written."""
    return tokenized(spark, token_files.by_doc_id(read_table(spark, data_dir, "documents")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and signatures in every document."""
    return licenses.license_scan(read_table(spark, data_dir, "documents")).drop("detections")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_lines.learn_lines(documents, read_table(spark, data_dir, "labels"))
    return documents.select("doc_id", quality_lines.quality("text", model).alias("q")).select("doc_id", "q.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``; learned from three quarters of the labels."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(documents, labels.where(fold_of(F.col("doc_id"), 4) != 2))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Merkle manifest of ``documents`` and check every row's proof against a copy without line feeds.

    Half of the rows, chosen by the checksum of their doc_id, lose their line feeds in the
    copy. Their proofs must fail if they had any, and all others must hold.
    """
    documents, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "manifest")
    columns = [F.col(c) for c in merkle_manifest.COLUMNS]
    altered = merkle_manifest.row_digest(*columns[:-1], F.translate("text", "\n", ""))
    leaf = merkle_manifest.row_digest(*columns)
    merkle_manifest.write_manifest(documents.select(
        "doc_id", "source", leaf.alias("leaf"),
        F.when((fold_of(F.col("doc_id"), 2) == 0) & F.col("text").contains("\n"), altered).alias("altered")), folder)
    found = merkle_manifest.proofs(spark, folder)
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle_manifest.folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_effects(spark: SparkSession, data_dir: str, files_per_batch: int = 20_000) -> DataFrame:
    """What five text filters remove from each source, in every order: one row per source, order and step."""
    configure(spark)
    stream = table_stream(spark, data_dir, "documents", files_per_batch)
    return filter_audit.audit(filter_audit.count_failures(stream, read_table(spark, data_dir, "labels"), new_run_dir(spark, "filters")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page: ``page_id, url, text, n_chars``."""
    return page_templates.page_texts(read_table(spark, data_dir, "pages"))
