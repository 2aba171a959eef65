"""Runnable jobs over the text tables: ``job(spark, source_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (
    decontamination, host_trust, importance_sampling, jaccard_join, language_id, length_packing, page_text, personal_data,
    quality_classifier, quality_rules, suffix_dedup, token_lengths, web_archive,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and the weakly supervised verdict for every document."""
    return quality_rules.score_quality(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def _held_out() -> Column:
    """The third of the documents from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", _held_out())
    languages, slots = language_id.train_filters(docs.filter(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), languages, slots)


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of good quality for every document, learned from labels of those not held out."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").filter(~_held_out())
    vectors, net = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs.select("doc_id", _held_out().alias("held_out"), "text"), vectors, net)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(_table(spark, source_dir, "pages"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for the url of every web page."""
    return host_trust.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def page_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every web page and reads the archives back."""
    index, folder = web_archive.archive_pages(_table(spark, source_dir, "pages"))
    return web_archive.read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training batches of all documents by token length."""
    return length_packing.pack(token_lengths.token_lengths(_table(spark, source_dir, "documents")))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    return decontamination.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the long strings that occur earlier in the corpus."""
    return suffix_dedup.remove_repeats(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return jaccard_join.link_documents(_table(spark, source_dir, "documents"), n=4, percent=85)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of e-mail addresses, network addresses, cards and phones in every document, and all places with personal data."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    counts = [F.size(F.array_remove(F.transform("base", lambda span: span.kind != kind), True)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, "base_sha256", "spans")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts; the drawn tenth has a rank."""
    return importance_sampling.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
