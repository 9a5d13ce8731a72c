"""Approximate queries over all facts: distinct counts, quantiles, hot keys and sampled totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.columns import key_columns
from starloom.operators.estimates import (
    estimate_distinct_by_period,
    find_heavy_hitters,
    build_hourly_sketches,
    sample_rows,
    estimate_totals_from_sample,
    estimate_star_quantiles,
)
from starloom.operators.snapshots import hours_in
from starloom.operators.star import weighted_join
from starloom.queries.common import FACT, read_star
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Warehouse


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct code and member counts per hour, per day and overall.

    One sketch is stored per hour and overwritten when that hour is rerun. Daily and overall
    estimates are derived from the hourly sketches.
    """
    fact_df = read_table(spark, data_dir, FACT)
    columns = ["code1", "id_1"]
    sketch_table = Warehouse.scratch(spark).hourly("fact_sketches")
    sketch_table.load(build_hourly_sketches(fact_df, columns), hours_in(fact_df))
    return estimate_distinct_by_period(sketch_table.read(), columns)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's median and upper percentiles, grouped by ``dim_2.code1``."""
    return estimate_star_quantiles(*read_star(spark, data_dir), "dim_2.code1")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed foreign key and ``code1`` values, using a threshold of 1% of fact rows."""
    fact_df = read_table(spark, data_dir, FACT)
    return find_heavy_hitters(fact_df, [*key_columns(fact_df), "code1"], share=0.01)


def sampled_star_totals(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate totals from a random fact sample (10% by default) joined to the full dimensions."""
    fact_df, dimensions = read_star(spark, data_dir)
    wide_df = weighted_join(
        sample_rows(fact_df, fraction, seed), dimensions, ["dim_3.code1"]
    )
    return estimate_totals_from_sample(wide_df, "dim_3.code1", "metric_1", fraction)
