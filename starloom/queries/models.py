"""Modeling queries: outlier limits, adjusted means, regression, classification and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from starloom.functions.columns import all_in_range, key_columns, metric_columns
from starloom.functions.hours import HOUR
from starloom.models.codes import fit_code_model
from starloom.models.effects import adjusted_means
from starloom.models.limits import compute_sigma_clipped_limits
from starloom.models.regression import fit_least_squares
from starloom.models.segments import build_member_profiles, segment
from starloom.queries.common import FACT, read_weighted
from starloom.sources.inputs import read_table


def clipped_metric_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier limits per metric and ``code2`` using iterative sigma clipping."""
    facts = read_table(spark, data_dir, FACT)
    return compute_sigma_clipped_limits(
        facts, "code2", metric_columns(facts), deviations=3, max_passes=10
    )


_CLIPPING_PASSES_SQL = "".join(f""", kept_{iteration + 1} AS MATERIALIZED (
        SELECT * FROM kept_{iteration}
        WINDOW peers AS (PARTITION BY code2, metric)
        QUALIFY abs(value - avg(value) OVER peers) <= 3 * stddev_pop(value) OVER peers + 0.000001
    )""" for iteration in range(10))

CLIPPED_METRIC_LIMITS_SQL = f"""
WITH kept_0 AS MATERIALIZED (
    SELECT code2, metric, value, count(*) OVER (PARTITION BY code2, metric) AS total
    FROM (UNPIVOT fact_table ON COLUMNS('metric_.*') INTO NAME metric VALUE value)
    WHERE isfinite(value)
){_CLIPPING_PASSES_SQL}
SELECT code2, metric, count(*) AS kept_count, total - count(*) AS removed_count,
    avg(value) AS mean_value,
    avg(value) - 3 * stddev_pop(value) AS lower_limit,
    avg(value) + 3 * stddev_pop(value) AS upper_limit
FROM kept_10
GROUP BY code2, metric, total
"""


def dimension_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's mean ``metric_1``, adjusted for the effects of other dimensions."""
    facts = read_table(spark, data_dir, FACT).filter(all_in_range(["metric_1"]))
    return adjusted_means(facts, key_columns(facts), "metric_1", sweeps=5)


_BACKFITTING_STEPS_SQL = "".join(f""", fit_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (
            avg(metric_1 - overall - e1 - e2 - e3 + e{n}) OVER (PARTITION BY id_{n}) AS e{n}
        )
        FROM fit_{step}
    )""" for step, n in enumerate([1, 2, 3] * 5))

DIMENSION_ADJUSTED_MEANS_SQL = f"""
WITH fit_0 AS MATERIALIZED (
    SELECT id_1, id_2, id_3, metric_1, avg(metric_1) OVER () AS overall, 0 AS e1, 0 AS e2, 0 AS e3
    FROM fact_table
    WHERE COLUMNS('id_.*') IS NOT NULL AND metric_1 BETWEEN 1 AND 100
){_BACKFITTING_STEPS_SQL}
SELECT dimension, member_id, count(*) AS fact_rows, min(overall + effect) AS adjusted_mean
FROM (
    SELECT overall, unnest([1, 2, 3]) AS dimension, unnest([id_1, id_2, id_3]) AS member_id,
        unnest([e1, e2, e3]) AS effect
    FROM fit_15
)
GROUP BY ALL
"""


def wide_metric_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ``metric_5`` on the other four fact metrics and each dimension's ``metric_1``.

    Only wide rows with all eight values in the declared range are used.
    """
    features = [f"metric_{n}" for n in (1, 2, 3, 4)] + [
        f"dim_{n}.metric_1" for n in (1, 2, 3)
    ]
    valid_df = read_weighted(spark, data_dir, *features).filter(
        all_in_range([*features, "metric_5"])
    )
    return fit_least_squares(valid_df, "metric_5", features)


def predict_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the metrics and predict ``code2`` for rows excluded from training.

    These are rows with a null ``code2``, plus every fifth id, which is held out so that accuracy
    can be evaluated from the result. Rows with an out-of-range metric are dropped.
    """
    facts = read_table(spark, data_dir, FACT)
    metrics = metric_columns(facts)
    valid_df = facts.filter(all_in_range(metrics))
    is_held_out = isnull("code2") | (col("id") % 5 == 0)
    model = fit_code_model(valid_df.filter(~is_held_out), "code2", metrics)
    prediction = model.prediction().alias("predicted_code2")
    return valid_df.filter(is_held_out).select(HOUR, "id", "code2", prediction)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the first dimension's members into five segments by their mean fact metrics."""
    facts = read_table(spark, data_dir, FACT)
    metrics = metric_columns(facts)
    profiles = build_member_profiles(
        facts.filter(all_in_range(metrics)), "id_1", metrics
    )
    features = [f"mean_{metric}" for metric in metrics]
    return segment(profiles, features, segments=5, start_along="mean_metric_3")
