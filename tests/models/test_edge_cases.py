"""Tests for models on empty, undersized and degenerate inputs."""

import math

import pytest

from starloom.models.codes import fit_code_model
from starloom.models.effects import adjusted_means
from starloom.models.limits import compute_sigma_clipped_limits
from starloom.models.regression import fit_least_squares
from starloom.models.segments import segment
from tests.compare import assert_rows_equal
from tests.helpers import create_df


@pytest.mark.parametrize(("passes", "removed"), [(0, 0), (1, 1), (2, 2), (10, 3)])
def test_each_sigma_clipping_pass_removes_next_outlier(spark, passes, removed):
    values = [4.0, 6.0] * 15 + [1e2, 1e5, -1e9, math.nan, math.inf, None]
    df = create_df(
        spark, "code string, m double", *((None, v) for v in values), ("none", None)
    )
    [limits] = compute_sigma_clipped_limits(
        df, "code", ["m"], max_passes=passes
    ).collect()
    assert limits[:4] == (None, "m", 33 - removed, removed)
    if removed == 3:
        assert limits[4:] == pytest.approx((5.0, 2.0, 8.0))


def test_constant_values_are_not_outliers(spark):
    df = create_df(spark, "code string, m double", *[("a", 0.1)] * 50, ("single", 7.0))
    assert_rows_equal(
        compute_sigma_clipped_limits(df, "code", ["m"]),
        [("a", "m", 50, 0, 0.1, 0.1, 0.1), ("single", "m", 1, 0, 7.0, 7.0, 7.0)],
    )


def test_backfitting_adjusts_for_confounding(spark):
    """The metric depends only on ``b``, but ``a`` is correlated with ``b``."""
    pairs = [(1, 1)] * 3 + [(1, 2), (2, 1)] + [(2, 2)] * 3
    rows = [(a, b, 10.0 * b) for a, b in pairs]
    df = create_df(spark, "a int, b int, m double", *rows, (None, 1, 9.0))
    means = {
        row[:2]: row[3]
        for row in adjusted_means(df, ["a", "b"], "m", sweeps=6).collect()
    }
    assert means == pytest.approx(
        {(1, 1): 15, (1, 2): 15, (2, 1): 10, (2, 2): 20}, abs=0.01
    )


def test_least_squares_recovers_exact_coefficients(spark):
    df = create_df(
        spark, "x double, y double", (0.0, 1.0), (1.0, 3.0), (5.0, 11.0), (None, 2.0)
    )
    fit = fit_least_squares(df, "y", ["x"])
    assert_rows_equal(fit.drop("rmse"), [("intercept", 1.0, 3), ("x", 2.0, 3)])
    assert fit.first().rmse < 1e-6


def test_least_squares_handles_collinear_features(spark):
    df = create_df(spark, "x double, y double", (0.0, 1.0), (1.0, 3.0)).selectExpr(
        "*", "x AS twin"
    )
    fit = fit_least_squares(df, "y", ["x", "twin"]).select("term", "coefficient")
    assert_rows_equal(fit, [("intercept", 1.0), ("x", 1.0), ("twin", 1.0)])


def test_constant_feature_does_not_affect_predictions(spark):
    df = create_df(
        spark, "code string, m double, flat double", ("lo", 1.0, 5.0), ("hi", 9.0, 5.0)
    )
    model = fit_code_model(df, "code", ["m", "flat"])
    assert_rows_equal(
        df.select("code", model.prediction()), [("lo", "lo"), ("hi", "hi")]
    )


def test_predicts_training_label_when_all_classes_are_rare(spark):
    df = spark.range(300).selectExpr(
        "string(greatest(id, 1)) AS code", "double(id) AS m"
    )
    assert_rows_equal(
        df.select(fit_code_model(df, "code", ["m"]).prediction()).distinct(), [("1",)]
    )


@pytest.mark.parametrize("different", [1, 2, 3])
def test_segment_count_matches_distinct_point_count(spark, different):
    points = [(1.0, 0.0)] * 20 + [(1.0, float(y)) for y in range(different)]
    segmented = segment(
        create_df(spark, "x double, y double", *points), ["x", "y"], 3, "x"
    ).distinct()
    assert sorted(row.segment for row in segmented.collect()) == list(range(different))


@pytest.mark.parametrize("different", [5, 40])
def test_near_identical_points_populate_all_segments(spark, different):
    points = [(50.0, 50 + y * 1e-7) for y in range(different)]
    segmented = segment(
        create_df(spark, "x double, y double", *points), ["x", "y"], 5, "x"
    )
    assert {row.segment for row in segmented.collect()} == set(range(5))


def test_warns_when_segmentation_does_not_converge(spark):
    points = create_df(spark, "x double, y double", *((1.5**n, 0.0) for n in range(30)))
    with pytest.warns(UserWarning, match="not settled"):
        segment(points, ["x", "y"], 3, "x", max_passes=2)


def test_models_handle_empty_input(spark):
    df = create_df(spark, "code string, a int, x double, y double")
    assert compute_sigma_clipped_limits(df, "code", ["x"]).isEmpty()
    assert adjusted_means(df, ["a"], "x", sweeps=1).isEmpty()
    assert segment(df, ["x", "y"], 3, "x").isEmpty()
    fit = fit_least_squares(df, "y", ["x"])
    assert_rows_equal(fit, [("intercept", None, 0, None), ("x", None, 0, None)])
    prediction = fit_code_model(df, "code", ["x"]).prediction()
    assert_rows_equal(
        create_df(spark, "x double", (1.0,)).select(prediction), [(None,)]
    )
