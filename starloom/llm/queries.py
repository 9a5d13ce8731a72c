"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from starloom.llm import pieces
from starloom.llm.boilerplate import strip_boilerplate
from starloom.llm.decontamination import contamination_report
from starloom.llm.jaccard import cluster_near_duplicates
from starloom.llm.language_model import score_documents
from starloom.llm.licenses import Signature, load_bundled_signatures, scan_licenses
from starloom.llm.pii import find_personal_data
from starloom.llm.quality import classify_quality
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.url_filter import classify_urls, build_rule_table
from starloom.sources.inputs import read_table, read_tables

# Phrases that ``license_labels`` reports wherever they occur, even inside a longer statement.
BASE_PHRASES = (
    Signature("cc-by", 70, "cc", "cc by"),
    Signature("gpl", 70, "general", "general public license"),
    Signature("reserved", 80, "reserved", "all rights reserved"),
)


def get_tokenizer_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the rule matching its URL, falling back to its aliases."""
    rules = build_rule_table(
        spark, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"]
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent model trained on six sevenths of the corpus."""
    is_holdout = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), is_holdout)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    return contamination_report(*read_tables(spark, data_dir, "documents", "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its declared licenses and locate ``BASE_PHRASES`` matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = scan_licenses(docs, [*BASE_PHRASES, *load_bundled_signatures()])
    base_patterns = [phrase.pattern for phrase in BASE_PHRASES]
    base_detections = F.filter(
        "detections", lambda detection: detection.pattern.isin(base_patterns)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.start).cast("long").alias("first_word"),
        array_max(base_detections.start).cast("long").alias("last_word"),
        format_labels(base_detections.label).alias("base_labels"),
        format_labels(concat(base_detections.label, "labels")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from its text, with priors per source and per language within it."""
    return classify_quality(*read_tables(spark, data_dir, "documents", "labels"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on repetition and on the text left after per-source boilerplate removal."""
    return strip_boilerplate(read_table(spark, data_dir, "documents")).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those flagged ``certain``."""
    certain_spans = F.filter("spans", lambda span: span.certain)

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_certain_spans(kind: str) -> Column:
        kind_spans = F.filter(certain_spans, lambda span: span.kind == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs."""
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), get_tokenizer_model_path()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for substring deduplication against earlier documents."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 75% of their five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
