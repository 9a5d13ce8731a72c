"""Approximate aggregations whose memory use and shuffle size do not grow with the row count."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    kll_sketch_merge_double,
    lit,
    regexp_extract_all,
    spark_partition_id,
    stack,
    substr,
    substring,
    substring_index,
    when,
    xxhash64,
)

from starloom.functions.columns import (
    WEIGHT,
    finite_or_null,
    metric_columns,
    weighted_count,
    weighted_sum,
)
from starloom.functions.draws import random_fraction
from starloom.functions.hours import HOUR
from starloom.operators.star import Dimension, weighted_join
from starloom.operators.totals import ROW_COUNT, key_name

# 2**14 registers: 16 kB per sketch and a standard error of about 0.8%.
_SKETCH_PRECISION = 14

# Maximum number of upstream tasks whose sketches a single task should merge.
_TASKS_PER_MERGE = 1_000


def _merge_salt() -> Column:
    """Return a salt that distributes the first merge of a hot key's sketches across tasks."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def build_hourly_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the hourly row count and a HyperLogLog ``sketch_<column>`` for each column."""

    def build_sketch(name: str) -> Column:
        # Hash the values first: HLL sketches support only a few types and ignore empty strings.
        hashed_value = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed_value, _SKETCH_PRECISION).alias(f"sketch_{name}")

    merged_sketches = (
        hll_union_agg(f"sketch_{name}").alias(f"sketch_{name}") for name in columns
    )
    return (
        df.select(HOUR, *columns, _merge_salt().alias("_tasks"))
        .groupBy(HOUR, "_tasks")
        .agg(count("*").alias(ROW_COUNT), *map(build_sketch, columns))
        .groupBy(HOUR)
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT), *merged_sketches)
    )


def estimate_distinct_by_period(
    sketches_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate ``distinct_<column>`` counts at the ``hour``, ``day`` and ``all`` levels.

    Merges the hourly sketches, so the source data is not rescanned.
    """
    periods = {"hour": col(HOUR), "day": substring(HOUR, 1, 8), "all": lit("all")}
    stack_args = (
        arg for level, period in periods.items() for arg in (lit(level), period)
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(f"sketch_{name}")).alias(f"distinct_{name}")
        for name in columns
    )
    return (
        sketches_df.select(
            "*", stack(lit(len(periods)), *stack_args).alias("level", "period")
        )
        .groupBy("level", "period")
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT), *estimates)
    )


def estimate_star_quantiles(
    facts_df: DataFrame, dimensions: Sequence[Dimension], key: str
) -> DataFrame:
    """Estimate quantiles of all fact metrics over a star join without materializing wide rows."""
    return estimate_metric_quantiles(
        weighted_join(facts_df, dimensions, [key]), key, metric_columns(facts_df)
    )


def estimate_metric_quantiles(
    wide_df: DataFrame,
    key: str,
    metrics: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    sketch_size: int = 8_000,
) -> DataFrame:
    """Count finite values and estimate their ``p<percentile>`` for each group and metric.

    Each estimate is an actual input value taken from a KLL sketch. At the default size, the rank
    error is below 0.04% with 99% confidence. All metrics are sketched in one pass, and only the
    sketches are shuffled and unpivoted. Partial sketches are built per ``WEIGHT``, if present,
    and per group of tasks, then merged in a second shuffle.
    """
    key_alias = key_name(key)
    weight = col(WEIGHT) if WEIGHT in wide_df.columns else lit(1)
    group_keys = {key_alias: col(key), WEIGHT: weight, "_tasks": _merge_salt()}

    def build_sketch(metric: str) -> Column:
        value = finite_or_null(col(metric).cast("double"))
        return kll_sketch_agg_double(value, sketch_size).alias(metric)

    sketches_df = (
        wide_df.select(
            *metrics, *(column.alias(alias) for alias, column in group_keys.items())
        )
        .groupBy(*group_keys)
        .agg(*map(build_sketch, metrics))
        .unpivot(list(group_keys), list(metrics), "metric", "sketch")
    )
    merged_sketch = kll_merge_agg_double(
        _apply_sketch_weight(col("sketch")), sketch_size
    )
    sketches_df = sketches_df.groupBy(key_alias, "metric").agg(
        merged_sketch.alias("sketch")
    )
    value_count = kll_sketch_get_n_double("sketch")
    fractions = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_double("sketch", fractions)
    return (
        sketches_df.filter(value_count > 0)
        .select(
            key_alias,
            "metric",
            value_count.alias("value_count"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {f"p{p}": col("estimates")[index] for index, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def _apply_sketch_weight(sketch: Column) -> Column:
    """Count each sketch value ``WEIGHT`` times, using double-and-add over the weight's bits."""

    def double_and_add(acc: Column, bit: Column) -> Column:
        doubled = kll_sketch_merge_double(acc, acc)
        return when(bit == "1", kll_sketch_merge_double(doubled, sketch)).otherwise(
            doubled
        )

    remaining_bits = regexp_extract_all(substr(F.bin(WEIGHT), lit(2)), lit("(.)"))
    return aggregate(remaining_bits, sketch, double_and_add)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``share`` of rows, as strings.

    The first pass finds candidates with ``2 / share`` counters per column, which guarantees no
    false negatives. The second counts the candidates exactly and collapses all other values into
    one group, so the long tail of rare values is never shuffled.
    """
    candidates = df.stat.freqItems(list(columns), share / 2).first()

    def build_stack_args(name: str, values: list) -> list[Column]:
        is_candidate = col(name).isin([value for value in values if value is not None])
        return [lit(name), when(is_candidate, col(name).cast("string"))]

    stack_args = (
        arg
        for name, values in zip(columns, candidates)
        for arg in build_stack_args(name, values)
    )
    unpivoted_df = df.select(
        stack(lit(len(columns)), *stack_args).alias("column_name", "key_value")
    )
    counts_df = unpivoted_df.groupBy("column_name", "key_value").agg(
        count("*").alias("estimated_rows")
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    is_hot = col("estimated_rows") / col("total_rows") >= share
    return counts_df.withColumn("total_rows", total_rows).filter(
        col("key_value").isNotNull() & is_hot
    )


def sample_rows(stored_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample an hourly table read from files, keeping each row with probability ``fraction``.

    Sampling is based on the row's position in its file, so duplicates are sampled independently.
    Unlike ``DataFrame.sample``, the result does not depend on the number of tasks.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    metadata = stored_df.metadataColumn("_metadata")
    # File names repeat across partitions, so include the partition directories in the hash.
    paths = [row[0] for row in stored_df.select(metadata["file_path"]).take(1)]
    path_depths = [
        re.search("(/[^/=]*=[^/]*)*/[^/]*$", path)[0].count("/") for path in paths
    ]
    relative_path = substring_index(
        metadata["file_path"], "/", -max(path_depths, default=1)
    )
    position_hash = xxhash64(HOUR, relative_path, metadata["row_index"])
    return stored_df.filter(random_fraction(position_hash, f"{seed}/sample") < fraction)


def estimate_totals_from_sample(
    sample_df: DataFrame, key: str, metric: str, fraction: float
) -> DataFrame:
    """Extrapolate ``estimated_rows`` and ``estimated_total`` for each group from a sample."""
    total = coalesce(weighted_sum(sample_df, col(metric)), lit(0.0))
    return sample_df.groupBy(col(key).alias(key_name(key))).agg(
        F.round(weighted_count(sample_df) / fraction)
        .cast("bigint")
        .alias("estimated_rows"),
        (total / fraction).alias("estimated_total"),
    )
