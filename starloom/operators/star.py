"""Star joins: facts with the matching row of each dimension nested as a struct.

Dimensions grow with the data, so each is broadcast only if it fits the session's broadcast
threshold. Larger ones use a shuffle join, with hot keys split by ``starloom.operators.skew``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import repeat

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from starloom.execution import run_concurrently
from starloom.functions.columns import WEIGHT, any_of, quoted
from starloom.functions.hours import HOUR
from starloom.operators.frames import union_with_label
from starloom.operators.sizing import prepare_lookup
from starloom.operators.skew import join_on_hot_key
from starloom.operators.snapshots import filter_by_hours, hours_in, build_hour_lookup
from starloom.sources.folders import staged

_MEMBER_KEY = "_member_key"
_MEMBER_HOUR = "_member_hour"


@dataclass(frozen=True)
class Dimension:
    """A dimension's rows, join keys and output struct alias.

    An ``optional`` dimension is left-joined, so unmatched facts get a null struct. With
    ``earlier_snapshot``, ``configured_join`` uses the previous snapshot when one is missing.
    ``broadcast`` indicates that the rows are known to fit the session's broadcast threshold.
    """

    rows: DataFrame
    foreign_key: str
    alias: str
    key: str = "id"
    optional: bool = False
    earlier_snapshot: bool = False
    broadcast: bool = False

    def with_rows(self, df: DataFrame) -> Dimension:
        """Return a copy of this dimension with its rows replaced by ``df``."""
        return replace(self, rows=df)


def build_numbered_dimensions(*tables: DataFrame) -> list[Dimension]:
    """Build dimensions with default names: foreign key ``id_<n>`` and alias ``dim_<n>``."""
    return [
        Dimension(df, f"id_{n}", f"dim_{n}") for n, df in enumerate(tables, start=1)
    ]


def _join_as_structs(
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    hour_columns: Iterable[str | None],
    how: str = "inner",
) -> DataFrame:
    """Join each dimension as a struct on its key and, if given, its snapshot hour column."""
    wide_df = facts
    for dimension, hour_column in zip(dimensions, hour_columns):
        fields = [quoted(name) for name in dimension.rows.columns if name != HOUR]
        columns = {dimension.alias: F.struct(*fields), _MEMBER_KEY: col(dimension.key)}
        join_keys = {dimension.foreign_key: _MEMBER_KEY}
        if hour_column:
            columns[_MEMBER_HOUR] = col(HOUR)
            join_keys[hour_column] = _MEMBER_HOUR
        dim_df = dimension.rows.select(
            *(column.alias(name) for name, column in columns.items())
        )
        join_type = "left" if dimension.optional else how
        wide_df = join_on_hot_key(
            wide_df,
            dim_df,
            join_keys,
            join_type,
            like=facts,
            broadcast=dimension.broadcast,
        )
    return wide_df


def star_join(
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    hours: Sequence[str] | None = None,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join facts to same-hour dimension snapshots, optionally filtered to ``hours``.

    The result has the fact columns followed by one struct per dimension. Duplicate dimension keys
    fan out the fact row. Facts with a null or unmatched key are dropped unless ``keep_unmatched``
    is set, in which case that struct is null.
    """
    if hours is not None:
        facts = filter_by_hours(facts, hours)
        dimensions = [
            dim.with_rows(filter_by_hours(dim.rows, hours)) for dim in dimensions
        ]
    return _join_as_structs(
        facts, dimensions, repeat(HOUR), "left" if keep_unmatched else "inner"
    )


def _pre_aggregate_dimension(
    dimension: Dimension, paths: Sequence[str], hours: Sequence[str] | None
) -> Dimension:
    """Prune attributes not referenced by ``paths`` and collapse duplicates into weighted rows."""
    normalized_paths = [f"{path.replace('`', '')}.".lower() for path in paths]

    def is_referenced(name: str) -> bool:
        column_path = f"{dimension.alias}.{name}.".lower()
        return any(
            path.startswith(column_path) or column_path.startswith(path)
            for path in normalized_paths
        )

    dim_df = dimension.rows if hours is None else filter_by_hours(dimension.rows, hours)
    attributes = filter(is_referenced, dim_df.drop(dimension.key, HOUR).columns)
    group_keys = [dimension.key, *map(quoted, attributes), HOUR]
    weight = count("*").alias(WEIGHT)
    weighted_df = prepare_lookup(
        dim_df.select(group_keys), lambda df: df.groupBy(group_keys).agg(weight)
    )
    return dimension.with_rows(weighted_df)


def weighted_join(
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    paths: Sequence[str],
    hours: Sequence[str] | None = None,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Run a ``star_join`` for aggregation, avoiding fan-out from duplicate dimension rows.

    The structs hold only the key and the fields named in ``paths``, such as ``dim_1.code1``.
    Dimensions are pre-aggregated on those columns, and ``WEIGHT`` is the number of wide rows each
    result row represents: 0 for an unmatched fact retained only by ``keep_unmatched``.
    """
    aggregated_dims = [
        _pre_aggregate_dimension(dimension, paths, hours) for dimension in dimensions
    ]
    structs = {dim.alias: col(dim.alias) for dim in dimensions}
    match_counts = (coalesce(struct[WEIGHT], lit(0)) for struct in structs.values())
    return (
        star_join(facts, aggregated_dims, hours, keep_unmatched=keep_unmatched)
        .withColumn(WEIGHT, math.prod(match_counts, start=lit(1)))
        .withColumns(
            {alias: struct.dropFields(WEIGHT) for alias, struct in structs.items()}
        )
    )


def whole_table_join(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Join facts to dimensions on their keys only, across all hours."""
    return _join_as_structs(facts, dimensions, repeat(None))


def snapshot_join(
    facts: DataFrame, dimensions: Sequence[Dimension], hour: str
) -> DataFrame:
    """Return one hour's wide rows without the run key; empty if a required snapshot is missing."""
    return configured_join(facts, dimensions, [hour]).drop(HOUR)


def fallback_join(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Like ``star_join``, but fall back to the latest earlier snapshot when one is missing.

    ``<alias>_hour`` records the snapshot used. It is resolved once per hour rather than per row,
    so the joins remain equi-joins.
    """
    spark = facts.sparkSession
    tables = [facts, *(dimension.rows for dimension in dimensions)]
    fact_hours, *snapshot_hours = run_concurrently(spark, hours_in, tables)
    hour_columns = [f"{dimension.alias}_hour" for dimension in dimensions]
    for hour_column, available_hours in zip(hour_columns, snapshot_hours):
        snapshots_by_hour = resolve_latest_snapshots(available_hours, fact_hours)
        facts = facts.join(
            build_hour_lookup(spark, snapshots_by_hour, **{hour_column: "string"}), HOUR
        )
    return _join_as_structs(facts, dimensions, hour_columns)


def resolve_latest_snapshots(
    available_hours: Sequence[str], hours: Iterable[str]
) -> dict[str, list[str]]:
    """Map each hour to its as-of snapshot, if any. ``available_hours`` must be sorted."""
    indices = {hour: bisect_right(available_hours, hour) for hour in hours}
    return {
        hour: [available_hours[index - 1]] for hour, index in indices.items() if index
    }


def configured_join(
    facts: DataFrame, dimensions: Sequence[Dimension], hours: Sequence[str]
) -> DataFrame:
    """Run a star join for the given hours, applying each dimension's join options."""
    columns = [*map(quoted, facts.columns), *(dim.alias for dim in dimensions)]
    facts = filter_by_hours(facts, hours)
    filtered_dims = []
    hour_columns = []
    for dim in dimensions:
        # A single-hour run selects its snapshot by filter, so the hour is not needed as a join key.
        snapshot_hours = hours
        hour_column = HOUR if len(hours) > 1 else None
        if dim.earlier_snapshot:
            snapshots_by_hour = resolve_latest_snapshots(hours_in(dim.rows), hours)
            snapshot_hours = sorted({hour for (hour,) in snapshots_by_hour.values()})
            if hour_column:
                hour_column = f"_{dim.alias}_hour"
                lookup_df = build_hour_lookup(
                    facts.sparkSession, snapshots_by_hour, **{hour_column: "string"}
                )
                facts = facts.join(lookup_df, HOUR, "left")
        filtered_dims.append(dim.with_rows(filter_by_hours(dim.rows, snapshot_hours)))
        hour_columns.append(hour_column)
    return _join_as_structs(facts, filtered_dims, hour_columns).select(*columns)


def filter_matching_facts(
    facts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the facts that match at least one dimension's snapshot for the same hour."""
    flagged_df = facts
    for dim in dimensions:
        keys_df = dim.rows.select(
            col(dim.key).alias(_MEMBER_KEY), col(HOUR).alias(_MEMBER_HOUR)
        )
        lookup_df = prepare_lookup(keys_df, lambda df: df.distinct()).withColumn(
            dim.alias, lit(True)
        )
        join_keys = {dim.foreign_key: _MEMBER_KEY, HOUR: _MEMBER_HOUR}
        flagged_df = join_on_hot_key(
            flagged_df,
            lookup_df,
            join_keys,
            "left",
            like=facts,
            broadcast=dim.broadcast,
        )
    flag_columns = [dim.alias for dim in dimensions]
    return flagged_df.filter(any_of(map(col, flag_columns))).drop(*flag_columns)


def _forward_fill_dimension(dimension: Dimension, facts: DataFrame) -> Dimension:
    """Forward-fill the dimension's rows for each hour and key referenced by the facts."""
    key, side = dimension.key, col("side")
    keys_by_side = {
        "used": facts.select(HOUR, col(dimension.foreign_key).alias(key)).dropna(),
        "seen": dimension.rows.select(HOUR, key),
    }
    key_window = Window.partitionBy(key).orderBy(HOUR)
    last_seen_df = (
        union_with_label(keys_by_side, "side")
        .groupBy(key, HOUR)
        .agg(*(bool_or(side == name).alias(name) for name in keys_by_side))
        .withColumn("last_seen", F.max(when(col("seen"), col(HOUR))).over(key_window))
        .filter(col("used"))
        .select(key, "last_seen", HOUR)
    )
    dim_df = dimension.rows.withColumnRenamed(HOUR, "last_seen")
    return dimension.with_rows(dim_df.join(last_seen_df, [key, "last_seen"]))


def last_known_join(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Like ``star_join``, but forward-fill dimension keys that are missing from a snapshot.

    This retains facts that a truncated snapshot would drop. Each struct gains ``last_seen``, the
    snapshot hour used, which is never later than the fact's. It is resolved once per key and hour,
    avoiding both a window over fact rows and a range join against the dimension's history.
    """
    foreign_keys = list(dict.fromkeys(dim.foreign_key for dim in dimensions))
    fact_keys_df = staged(
        facts.groupingSets(
            [[HOUR], *([HOUR, key] for key in foreign_keys)], HOUR, *foreign_keys
        ).count()
    )
    return star_join(
        facts, [_forward_fill_dimension(dim, fact_keys_df) for dim in dimensions]
    )


def _deduplicate_dimension(dimension: Dimension) -> Dimension:
    keys = [HOUR, dimension.key]
    min_exprs = [
        F.min(quoted(name)).alias(name)
        for name in dimension.rows.columns
        if name not in keys
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*min_exprs) if min_exprs else df.distinct()

    return dimension.with_rows(prepare_lookup(dimension.rows, deduplicate))


def deduplicated_join(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Run a ``star_join`` on deduplicated facts and dimensions.

    Facts are deduplicated on all columns. Dimension rows that share a key within a snapshot are
    merged by taking the minimum non-null value of each column.
    """
    return star_join(
        facts.distinct(), [_deduplicate_dimension(dim) for dim in dimensions]
    )


def flatten(wide_df: DataFrame) -> DataFrame:
    """Flatten each top-level struct into columns named ``<struct>_<field>``."""
    columns = []
    for field in wide_df.schema:
        if isinstance(field.dataType, StructType):
            columns += [
                f"{quoted(field.name)}.{quoted(name)} AS {quoted(f'{field.name}_{name}')}"
                for name in field.dataType.names
            ]
        else:
            columns.append(quoted(field.name))
    return wide_df.selectExpr(*columns)
