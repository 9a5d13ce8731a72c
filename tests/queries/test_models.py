"""Compare fitted models with reference fits and simple baselines computed locally with NumPy."""

import numpy as np
import pytest

from starloom.queries import models
from starloom.queries.common import WIDE_SQL
from tests.compare import assert_rows_equal, connect_duckdb

METRICS = [f"metric_{n}" for n in range(1, 6)]
VALID_FACTS_SQL = (
    "(SELECT * FROM fact_table WHERE COLUMNS('metric_') BETWEEN 1 AND 100)"
)


@pytest.fixture(params=["sample_tables", "larger_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, reference_sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(reference_sql).df()


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_regression_matches_numpy_least_squares(spark, data_dir):
    feature_cols = [*METRICS[:4], "dim_1_metric_1", "dim_2_metric_1", "dim_3_metric_1"]
    training_sql = (
        f"SELECT 1 AS intercept, {', '.join(feature_cols)}, metric_5 FROM {WIDE_SQL}"
    )
    training_pdf = run_reference_query(
        data_dir, f"FROM ({training_sql}) WHERE COLUMNS(*) BETWEEN 1 AND 100"
    )
    target = training_pdf.pop("metric_5")
    coefficients, [sum_squared_error], *_ = np.linalg.lstsq(training_pdf, target)
    rmse = np.sqrt(sum_squared_error / len(training_pdf))
    assert_rows_equal(
        models.wide_metric_regression(spark, data_dir),
        [
            (term, value, len(training_pdf), rmse)
            for term, value in zip(training_pdf.columns, coefficients)
        ],
    )


def test_predicts_codes_for_exactly_the_held_out_rows(spark, data_dir):
    facts_pdf = run_reference_query(
        data_dir,
        f"SELECT *, code2 IS NULL OR id % 5 = 0 AS held_out FROM {VALID_FACTS_SQL}",
    )
    predictions = models.predict_missing_codes(spark, data_dir).collect()
    held_out_pdf = facts_pdf[facts_pdf.held_out][
        ["partition_time", "id", "code2"]
    ].astype(object)
    assert_rows_equal(
        [row[:3] for row in predictions], held_out_pdf.itertuples(index=False)
    )
    assert {row.predicted_code2 for row in predictions} <= set(
        facts_pdf[~facts_pdf.held_out].code2
    )


@pytest.mark.parametrize("tables", ["sample_tables", "larger_tables"])
def test_held_out_accuracy_meets_nearest_centroid_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts_pdf = run_reference_query(
        data_dir, f"FROM {VALID_FACTS_SQL} WHERE code2 IS NOT NULL"
    )
    training_pdf = facts_pdf[facts_pdf.id % 5 != 0]
    held_out_pdf = facts_pdf[facts_pdf.id % 5 == 0]
    class_priors = training_pdf.code2.value_counts(normalize=True)
    centroids = (
        training_pdf.groupby("code2")[METRICS]
        .mean()
        .loc[class_priors[class_priors >= 0.01].index]
    )
    nearest = squared_distances(
        held_out_pdf[METRICS].to_numpy(), centroids.to_numpy()
    ).argmin(axis=1)
    baseline = (centroids.index[nearest] == held_out_pdf.code2).mean()

    predictions = models.predict_missing_codes(spark, data_dir).dropna().collect()
    assert (
        np.mean([row.code2 == row.predicted_code2 for row in predictions])
        >= baseline - 0.01
    )


def test_clustering_converges_and_beats_single_metric_baseline(spark, data_dir):
    segments_df = models.member_segments(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        profiles_sql = f"SELECT id_1, count(*), avg(COLUMNS('metric_')) FROM {VALID_FACTS_SQL} GROUP BY id_1"
        expected = connection.sql(f"{profiles_sql} HAVING id_1 NOT NULL").fetchall()
    assert_rows_equal(segments_df.drop("segment"), expected)
    members_pdf = segments_df.toArrow().to_pandas().sort_values("mean_metric_3")
    points = members_pdf.filter(like="mean_").to_numpy()
    labels = members_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances(
        points, np.array([points[labels == k].mean(0) for k in range(5)])
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= sum(((p - p.mean(0)) ** 2).sum() for p in np.array_split(points, 5)) + 1e-9
    )
    assert_rows_equal(models.member_segments(spark, data_dir), segments_df)
