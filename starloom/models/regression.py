"""Single-pass ordinary least squares (OLS) regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starloom.functions.columns import all_of
from starloom.models.moments import Moments, moment_aggregates
from starloom.operators.totals import key_name


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Fit an OLS model with an intercept and return one row per term.

    The moments are sufficient statistics for the fit and its ``rmse``, so the input, including
    any upstream join, is computed once and never cached. Rows with a null feature or target are
    ignored. Collinear features yield the minimum-norm solution, and empty input yields null
    coefficients.
    """
    columns = [*features, target]
    train_df = df.filter(all_of(map(isnotnull, columns)))
    moments = Moments.from_row(
        train_df.agg(*moment_aggregates(train_df, columns)).first()
    )
    terms = ["intercept", *map(key_name, features)]
    coefficients, rmse = (
        _solve(moments) if moments.size else ([None] * len(terms), None)
    )
    summary = pa.table(
        {
            "term": terms,
            "coefficient": pa.array(coefficients, pa.float64()),
            "training_rows": [moments.size] * len(terms),
            "rmse": pa.array([rmse] * len(terms), pa.float64()),
        }
    )
    return df.sparkSession.createDataFrame(summary)


def _solve(moments: Moments) -> tuple[list[float], float]:
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    slopes = np.linalg.lstsq(cov_xx, cov_xy, rcond=1e-12)[0]
    intercept = moments.mean[-1] - slopes @ moments.mean[:-1]
    residual_variance = moments.covariance[-1, -1] - slopes @ cov_xy
    return [intercept, *slopes], float(np.sqrt(max(residual_variance, 0.0)))
