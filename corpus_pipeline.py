"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from starloom.llm import pieces
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.pii import mask_personal_data
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import get_tokenizer_model_path
from starloom.sources.folders import staged
from starloom.sources.inputs import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts without words never match."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` per row. Null text has no ids."""
    return pieces.encode(docs, get_tokenizer_model_path()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_near_duplicates", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
