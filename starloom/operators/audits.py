"""Star schema audits: missing or anomalous batches, join row loss and fan-out, stale totals.

Dimensions are numbered from 1 in the order given. Where possible, facts are pre-aggregated to one
row per key before joining a dimension, which avoids join skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lit,
    nullif,
    percentile,
    sequence,
    struct,
    timestamp_add,
    when,
)

from starloom.functions.columns import WEIGHT, all_of, any_of, quoted
from starloom.functions.hours import HOUR, hour_key, parse_hour_key
from starloom.operators.frames import union_with_label
from starloom.operators.star import Dimension, weighted_join
from starloom.operators.totals import ROW_COUNT
from starloom.sources.folders import staged


def audit_readiness(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Count each table's rows for every hour from the earliest to the latest in any table.

    ``status`` is ``ready`` if all tables have rows, ``no_run`` if none has, else ``incomplete``.
    """
    tables = {"fact_rows": facts} | {
        f"{dim.alias}_rows": dim.rows for dim in dimensions
    }
    labelled = union_with_label(
        {name: df.select(HOUR) for name, df in tables.items()}, "source"
    )
    counts = staged(
        labelled.groupBy(HOUR).agg(
            *(count_if(col("source") == name).alias(name) for name in tables)
        )
    )
    has_rows = [col(name) > 0 for name in tables]
    status = when(all_of(has_rows), "ready").when(any_of(has_rows), "incomplete")
    filled_counts = _build_hour_spine(counts).join(counts, HOUR, "left").fillna(0)
    return filled_counts.withColumn("status", status.otherwise("no_run"))


def _build_hour_spine(hours: DataFrame) -> DataFrame:
    """Generate every hour from the earliest to the latest, day by day to keep arrays small."""
    first, last = col("first"), col("last")
    bounds = hours.agg(F.min(HOUR).alias("first"), F.max(HOUR).alias("last")).select(
        parse_hour_key(first).alias("first"), parse_hour_key(last).alias("last")
    )
    days = bounds.select(
        "*", explode(sequence(lit(0), datediff(last, first))).alias("day")
    )
    offsets = days.select("*", explode(sequence(lit(0), lit(23))).alias("step"))
    timestamp = timestamp_add("HOUR", col("day") * 24 + col("step"), first)
    return offsets.filter(timestamp <= last).select(hour_key(timestamp).alias(HOUR))


def audit_batch_sizes(
    tables: Mapping[str, DataFrame], history: int = 24, factor: float = 1.5
) -> DataFrame:
    """Compare each table's hourly row count with its previous ``history`` runs.

    Every hour present in any table is a run. ``usual_rows`` is the median of the non-empty runs in
    the window. ``alert`` is ``missing`` for an empty batch. Given at least three non-empty runs,
    it is ``short`` below their 10th percentile divided by ``factor`` and ``swollen`` above their
    90th percentile times ``factor``, so volatile tables get wider thresholds than stable ones.
    The window holds one row per hour regardless of table size.
    """
    hours = union_with_label(
        {name: df.select(HOUR) for name, df in tables.items()}, "table_name"
    )
    count_aggs = (count_if(col("table_name") == name).alias(name) for name in tables)
    counts = hours.groupBy(HOUR).agg(*count_aggs)
    lookback = Window.partitionBy("table_name").orderBy(HOUR).rowsBetween(-history, -1)
    size = col(ROW_COUNT)
    nonzero_size = nullif(size, lit(0))
    p10, median, p90 = (
        percentile(nonzero_size, q).over(lookback) for q in (0.1, 0.5, 0.9)
    )
    anomaly = when(size * factor < p10, "short").when(size > p90 * factor, "swollen")
    alert = when(size == 0, "missing").when(
        count(nonzero_size).over(lookback) >= 3, anomaly
    )
    return counts.unpivot(HOUR, list(tables), "table_name", ROW_COUNT).select(
        "table_name", HOUR, size, median.alias("usual_rows"), alert.alias("alert")
    )


def compare_groups(
    expected: DataFrame, actual: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare two results; return one row of ``group_count``, ``differing_groups`` and ``agrees``.

    Rows are grouped by all non-floating-point columns. Floating-point columns are compared with
    a relative ``tolerance``, since sums depend on summation order. If the column names or types
    differ, ``actual`` is treated as empty.
    """
    if actual.dtypes != expected.dtypes:
        actual = expected.limit(0)
    float_cols = [
        quoted(name) for name, dtype in expected.dtypes if dtype in ("float", "double")
    ]
    keys = [quoted(name) for name in expected.columns if quoted(name) not in float_cols]
    sign = col("_sign")

    def is_close(value: Column) -> Column:
        left, right = (F.sum(when(sign == side, value)) for side in (1, -1))
        max_diff = tolerance * (F.sum(F.abs(value)) + 1)
        return left.eqNullSafe(right) | coalesce(
            F.abs(left - right) < max_diff, lit(False)
        )

    is_match = all_of([F.sum(sign) == 0, *(is_close(col(name)) for name in float_cols)])
    groups = (
        union_with_label({1: expected, -1: actual}, "_sign")
        .groupBy(*keys)
        .agg(is_match.alias("_same"))
    )
    mismatch_count = count_if(~col("_same"))
    return groups.agg(
        count("*").alias("group_count"),
        mismatch_count.alias("differing_groups"),
        (mismatch_count == 0).alias("agrees"),
    )


def reconcile_join(
    facts: DataFrame, dimensions: Sequence[Dimension], metric: str
) -> DataFrame:
    """Reconcile hourly row counts and ``metric`` totals before and after the star join.

    A fact row's fan-out is the product of its match counts across the dimensions.
    """
    weighted_facts = weighted_join(facts, dimensions, [], keep_unmatched=True)
    fanout, value = col(WEIGHT), col(metric)

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0.0))

    return weighted_facts.groupBy(HOUR).agg(
        count("*").alias("fact_rows"),
        count_if(fanout == 0).alias("dropped_rows"),
        count_if(fanout > 1).alias("multiplied_rows"),
        F.sum(fanout).alias("wide_rows"),
        sum_or_zero(value).alias("fact_total"),
        sum_or_zero(when(fanout == 0, value)).alias("dropped_total"),
        sum_or_zero(when(fanout > 0, value * fanout)).alias("wide_total"),
    )


def _aggregate_key_usage(
    facts: DataFrame, dimensions: Sequence[Dimension], *measures: Column
) -> DataFrame:
    """Aggregate ``fact_rows`` and ``measures`` by dimension, hour and foreign key in one scan."""
    keys = [
        struct(lit(index).alias("dimension"), col(dim.foreign_key).alias("key_value"))
        for index, dim in enumerate(dimensions, start=1)
    ]
    return (
        facts.select("*", inline(array(*keys)))
        .groupBy("dimension", HOUR, "key_value")
        .agg(count("*").alias("fact_rows"), *measures)
    )


def find_orphan_keys(
    facts: DataFrame, dimensions: Sequence[Dimension], metric: str
) -> DataFrame:
    """Find foreign keys missing from their hour's snapshot, with row counts and ``metric`` totals.

    ``reason`` is the first that applies of ``null_key``, ``no_snapshot`` (the dimension has no
    rows for the hour), ``other_hours_only`` (the member exists only in other snapshots) and
    ``unknown_id``.
    """
    total_col = f"total_{metric}"
    members = union_with_label(
        {
            index: dim.rows.select(HOUR, col(dim.key).alias("key_value"))
            for index, dim in enumerate(dimensions, start=1)
        },
        "dimension",
    )
    snapshots = members.select(
        "dimension", HOUR, lit(True).alias("has_snapshot")
    ).distinct()
    known_keys = members.select(
        "dimension", "key_value", lit(True).alias("is_known")
    ).distinct()
    reason = (
        when(isnull("key_value"), "null_key")
        .when(isnull("has_snapshot"), "no_snapshot")
        .when(col("is_known"), "other_hours_only")
        .otherwise("unknown_id")
    )
    return (
        _aggregate_key_usage(facts, dimensions, F.sum(metric).alias(total_col))
        .join(members, ["dimension", HOUR, "key_value"], "left_anti")
        .join(broadcast(snapshots), ["dimension", HOUR], "left")
        .join(known_keys, ["dimension", "key_value"], "left")
        .select(
            "dimension",
            HOUR,
            "key_value",
            reason.alias("reason"),
            "fact_rows",
            total_col,
        )
    )


def find_duplicate_members(
    facts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Find ids duplicated within a snapshot, with the number of fact rows each would fan out.

    ``distinct_rows`` is 1 for exact duplicates and greater for conflicting rows.
    """

    def find_duplicates(dim: Dimension) -> DataFrame:
        grouped = dim.rows.groupBy(*map(quoted, dim.rows.columns))
        return (
            grouped.agg(count("*").alias("_copies"))
            .groupBy(HOUR, col(dim.key).alias("key_value"))
            .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
            .filter(col("row_count") > 1)
        )

    duplicates = union_with_label(
        dict(enumerate(map(find_duplicates, dimensions), start=1)), "dimension"
    )
    return (
        duplicates.join(
            _aggregate_key_usage(facts, dimensions),
            ["dimension", HOUR, "key_value"],
            "left",
        )
        .fillna(0, "fact_rows")
        .withColumnRenamed("key_value", "id")
    )
