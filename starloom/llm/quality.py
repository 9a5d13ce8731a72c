"""Source-aware document quality classification using hierarchical empirical Bayes.

Logistic regression on text statistics gives each document a probability of being high quality.
These are summed per path and per host. Each host's quality rate is shrunk towards the corpus rate,
and each path's towards its host's, by an amount estimated from the variance between sites. A site
with three documents therefore carries little weight, and one with a million carries a lot. A
document's score is the leave-one-out prior of its path, updated with its own log-odds.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    pmod,
    tanh,
    xxhash64,
)

from starloom.llm import corpus
from starloom.llm.batches import Batches, compress, rebatch_by_text_size
from starloom.llm.logistic import fit_logistic
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged, staging

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&@^~+=_`",
    b"|<>[]{}/\\",
)

# Clip site priors so that a document's own evidence can still override them.
_MAX_PRIOR = 0.99
_MAX_SHRINKAGE = 1e9


@dataclass(frozen=True)
class QualityModel:
    """Configures the ``host`` and ``path`` columns and the minimum score (``threshold``) to keep.

    The document classifier is fitted on at most ``max_labelled`` labelled rows, sampled by hash.
    Site statistics are computed over all documents.
    """

    host: str = "source"
    path: str = "lang"
    threshold: float = 0.5
    max_labelled: int = 20_000


def classify_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Score the quality of each document.

    Returns ``doc_id``, ``document_score``, ``host_prior``, ``path_prior``, ``score`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and
    multiple labels for one id are averaged. With no labels, every score is 0.5. A null host or path
    forms its own group, null text is treated as empty, and duplicate rows are counted separately.
    """
    return _score_quality(docs, labels, model).drop("row_key")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Return the rows that ``classify_quality`` marks as ``kept``."""
    rejected_df = _score_quality(docs, labels, model).filter(~col("kept"))
    return corpus.exclude_documents(docs, staged(rejected_df.select("row_key")))


def text_features(text: bytes) -> list[float]:
    """Compute language-agnostic features separating prose from lists, symbol noise and repetition."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    num_bytes = max(len(text), 1)
    num_words = max(len(words), 1)
    word_counts = Counter(words)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(
            histogram[np.frombuffer(byte_class, np.uint8)].sum() / num_bytes
            for byte_class in _BYTE_CLASSES
        ),
        math.log(num_words),
        num_words**-0.5,
        math.log(num_bytes / num_words),
        len(word_counts) / num_words,
        max(word_counts.values(), default=1) / num_words,
        len(set(lines)) / max(len(lines), 1),
        min(len(compress(text)) / num_bytes, 1),
    ]


def _featurize(batches: Batches) -> Batches:
    for block in rebatch_by_text_size(batches):
        features = [
            text_features(text) for text in block["text"].cast(pa.binary()).to_pylist()
        ]
        yield block.drop_columns("text").append_column("features", pa.array(features))


def _score_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel
) -> DataFrame:
    host, path = (col(name).cast("string") for name in (model.host, model.path))
    site_keys = xxhash64(host).alias("host"), xxhash64(xxhash64(host), path).alias(
        "path"
    )
    texts = docs.select(corpus.doc_id(), corpus.row_key(), *site_keys, corpus.text())
    features_df = staged(
        corpus.repartition_if_small(texts).mapInArrow(
            _featurize,
            "doc_id long, row_key binary, host long, path long, features array<double>",
        )
    )
    doc_log_odds = _fit_document_log_odds(features_df, labels, model.max_labelled)
    scored_df = features_df.withColumn("evidence", doc_log_odds).drop("features")
    scored_df, global_rate = with_site_priors(
        scored_df.withColumn("good", _probability(col("evidence")))
    )
    prior_shift = _log_odds(col("path_prior")) - _log_odds(lit(global_rate))
    score = F.round(_probability(col("evidence") + prior_shift), 12)
    return scored_df.select(
        "doc_id",
        "row_key",
        col("good").alias("document_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= model.threshold).alias("kept"),
    )


def _fit_document_log_odds(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> Column:
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    examples = join_on_hot_key(
        features_df, mean_labels.dropna().toDF("id", "label"), {"doc_id": "id"}
    )
    # Downsample by hash first, so that each task does not send ``max_rows`` rows to a single node.
    downsampled_df = examples.filter(
        pmod(xxhash64("row_key"), max(examples.count() // max_rows, 1)) == 0
    )
    sample = (
        downsampled_df.orderBy("row_key")
        .limit(max_rows)
        .select("features", "label")
        .toArrow()
    )
    if not sample.num_rows:
        return lit(0.0)
    features = np.stack(sample["features"].to_numpy())
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = fit_logistic(
        design_matrix,
        sample["label"].to_numpy(),
        np.ones(len(design_matrix)),
        ridge=1.0,
    )
    coefficients = weights[:-1] / scale
    terms = (col("features")[i] * coef for i, coef in enumerate(coefficients.tolist()))
    return sum(terms, lit(float(weights[-1] - coefficients @ mean)))


def with_site_priors(df: DataFrame) -> tuple[DataFrame, float]:
    """Add ``host_prior`` and ``path_prior``, given ``host``, ``path`` and the probability ``good``.

    Each prior is the site's leave-one-out posterior mean rate. Every path must belong to exactly
    one host. Also returns the corpus-wide rate.
    """
    prob = col("good")
    aggs = (
        F.count("*").alias("n"),
        F.sum(prob).alias("total"),
        F.sum(prob * prob).alias("squares"),
    )
    with staging(df.groupBy("host", "path").agg(*aggs)) as path_stats:
        by_host = path_stats.groupBy(col("host").alias("summed_host"))
        host_stats = staged(
            by_host.agg(*(F.sum(name).alias(name) for name in path_stats.columns[2:]))
        )
        (global_rate,) = host_stats.agg(
            coalesce(F.sum("total") / F.sum("n"), lit(0.5))
        ).first()
        host_weight = _estimate_prior_weight(host_stats, lit(global_rate))
        host_stats = host_stats.drop("squares").toDF(
            "summed_host", "host_n", "host_total"
        )
        site_stats = staged(
            join_on_hot_key(path_stats, host_stats, {"host": "summed_host"})
        )
    host_total = col("host_total")
    host_n = col("host_n")
    path_weight = _estimate_prior_weight(
        site_stats, _shrink_to_prior(host_total, host_n, lit(global_rate), host_weight)
    )
    host_prior = _shrink_to_prior(
        host_total - prob, host_n - 1, lit(global_rate), host_weight
    )
    path_prior = _shrink_to_prior(
        col("total") - prob, col("n") - 1, host_prior, path_weight
    )
    site_stats = site_stats.drop("host").withColumnRenamed("path", "summed_path")
    joined_df = join_on_hot_key(df, site_stats, {"path": "summed_path"})
    priors = host_prior.alias("host_prior"), path_prior.alias("path_prior")
    return joined_df.select(*df.columns, *priors), global_rate


def _shrink_to_prior(
    total: Column, count: Column, prior: Column, weight: float
) -> Column:
    return (total + prior * weight) / (count + weight)


def _estimate_prior_weight(site_stats: DataFrame, prior_mean: Column) -> float:
    """Estimate the parent level's pseudo-count as within-site over between-site variance.

    Both variances are method-of-moments estimates. Sites are pooled completely if they differ no
    more than expected by chance, or if each has only one document.
    """
    count, total = col("n"), col("total")
    num_groups, num_rows, ss_within, ss_between = site_stats.agg(
        F.count("*"),
        F.sum(count),
        F.sum(col("squares") - total * total / count),
        F.sum(count * (total / count - prior_mean) ** 2),
    ).first()
    if not num_groups or num_rows == num_groups:
        return _MAX_SHRINKAGE
    var_within = max(ss_within, 0) / (num_rows - num_groups)
    var_between = (ss_between - num_groups * var_within) / num_rows
    return (
        min(max(var_within / var_between, 1), _MAX_SHRINKAGE)
        if var_between > 0
        else _MAX_SHRINKAGE
    )


def _probability(log_odds: Column) -> Column:
    return 0.5 * (1 + tanh(0.5 * log_odds))


def _log_odds(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    return log(clipped / (1 - clipped))
