"""Predict a categorical code from metrics using linear discriminant analysis (LDA)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, lit

from starloom.models.moments import Moments, moment_aggregates
from starloom.models.scores import argmax_linear_score

# Scaled by the mean variance; keeps the covariance invertible when a metric is constant.
_RIDGE = 1e-3
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class CodeModel:
    """Linear classifier that scores each code from the metrics and predicts the highest."""

    metrics: Sequence[str]
    codes: Sequence[str]
    weights: np.ndarray
    offsets: np.ndarray

    def prediction(self) -> Column:
        """Return each row's predicted code, or null if the training set was empty."""
        if not self.codes:
            return lit(None).cast("string")
        return get(
            lit(list(self.codes)),
            argmax_linear_score(self.metrics, self.weights, self.offsets),
        )


def fit_code_model(
    train_df: DataFrame, code_col: str, metrics: Sequence[str], min_share: float = 0.01
) -> CodeModel:
    """Fit an LDA model of ``code_col`` on ``metrics``, ignoring rows with a null in any of them.

    Each code has its own mean and all use a pooled covariance, so correlated metrics are not
    double-counted. Codes in less than ``min_share`` of the rows are mostly misspellings and
    are never predicted, which also bounds the size of the model. If every code is that rare,
    the most frequent one is always predicted.
    """
    train_df = train_df.select(code_col, *metrics).dropna()
    codes = _find_frequent_codes(train_df, code_col, min_share)
    if not codes:
        return CodeModel(metrics, [], np.empty((0, len(metrics))), np.empty(0))
    frequent_df = train_df.filter(col(code_col).isin(codes))
    moments_df = frequent_df.groupBy(code_col).agg(
        *moment_aggregates(frequent_df, metrics)
    )
    moments = {row[code_col]: Moments.from_row(row) for row in moments_df.collect()}
    counts = np.array([moments[code].size for code in codes])
    means = np.array([moments[code].mean for code in codes])
    pooled_cov = np.average(
        [moments[code].covariance for code in codes], axis=0, weights=counts
    )
    pooled_cov += (
        np.eye(len(metrics)) * _RIDGE * max(np.diag(pooled_cov).mean(), _MIN_VARIANCE)
    )
    weights = np.linalg.solve(pooled_cov, means.T).T
    offsets = np.log(counts / counts.sum()) - (weights * means).sum(axis=1) / 2
    return CodeModel(metrics, codes, weights, offsets)


def _find_frequent_codes(
    train_df: DataFrame, code_col: str, min_share: float
) -> list[str]:
    counts = train_df.groupBy(code_col).agg(count("*").alias("size"))
    shares = counts.select(
        code_col, (col("size") / counts.agg(F.sum("size")).scalar()).alias("share")
    )
    # At most 1 / min_share codes can meet the threshold.
    top_rows = shares.orderBy(desc("share"), code_col).take(int(1 / min_share) + 1)
    return [
        row[code_col]
        for row in top_rows[:1] + [r for r in top_rows[1:] if r.share >= min_share]
    ]
