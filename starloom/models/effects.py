"""Estimate each dimension member's effect on a metric, controlling for the other dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.operators.frames import union_with_label
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged, staging


def adjusted_means(
    facts: DataFrame, keys: Sequence[str], metric: str, sweeps: int = 5
) -> DataFrame:
    """Fit ``metric`` as its overall mean plus one effect per key, by backfitting.

    Each sweep iterates over the keys in order and sets each member's effect to the mean partial
    residual of its rows. The result has one row per ``dimension``, numbered from 1, and
    ``member_id``; ``adjusted_mean`` is the overall mean plus the member's effect. Rows with a
    null key or metric are ignored.

    Facts are pre-aggregated to a count and a sum per combination of keys. Effects are kept in
    staged tables, which Spark broadcasts only if their stored size allows it; otherwise hot keys
    are split. Each table is deleted as soon as a sweep replaces it.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    row_count = F.sum("cell_rows")
    effects = {}
    hot_keys = {}
    grouped = facts.dropna(subset=[*keys, metric]).groupBy(*keys)
    cell_aggs = count("*").alias("cell_rows"), F.sum(metric).alias("cell_sum")
    with staging(grouped.agg(*cell_aggs)) as cells, ExitStack() as stack:
        overall_mean = cells.agg(F.sum("cell_sum") / row_count).first()[0] or 0.0
        key_stacks = {key: stack.enter_context(ExitStack()) for key in keys}
        for sweep, key in product(range(1, sweeps + 1), keys):
            key_stacks[key].close()
            joined, prediction = cells, lit(overall_mean)
            for other_key, effect_df in effects.items():
                if other_key != key:
                    lookup = effect_df.drop("fact_rows").withColumnRenamed(
                        other_key, "member"
                    )
                    join_keys = {other_key: "member"}
                    joined = join_on_hot_key(
                        joined, lookup, join_keys, like=cells, found=hot_keys
                    )
                    prediction += col(f"effect_{other_key}")
            residual = F.sum(col("cell_sum") - col("cell_rows") * prediction)
            measures = row_count.alias("fact_rows"), (residual / row_count).alias(
                f"effect_{key}"
            )
            fitted = joined.groupBy(key).agg(*measures)
            is_final = sweep == sweeps
            effects[key] = (
                staged(fitted)
                if is_final
                else key_stacks[key].enter_context(staging(fitted))
            )

    def select_adjusted_means(key: str) -> DataFrame:
        adjusted_mean = (col(f"effect_{key}") + overall_mean).alias("adjusted_mean")
        return effects[key].select(
            col(key).alias("member_id"), "fact_rows", adjusted_mean
        )

    return union_with_label(
        dict(enumerate(map(select_adjusted_means, keys), start=1)), "dimension"
    )
