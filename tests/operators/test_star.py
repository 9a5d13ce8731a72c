"""Tests for star joins and aggregations, using a star schema small enough to verify by hand."""

import pytest

from starloom.operators.audits import (
    audit_batch_sizes,
    compare_groups,
    find_orphan_keys,
    audit_readiness,
    reconcile_join,
    find_duplicate_members,
)
from starloom.operators.star import (
    Dimension,
    deduplicated_join,
    fallback_join,
    flatten,
    last_known_join,
    build_numbered_dimensions,
    snapshot_join,
    star_join,
    weighted_join,
    whole_table_join,
)
from starloom.operators.totals import (
    counts,
    compute_cube_totals,
    compute_top_n_totals,
    totals,
    compute_totals_trend,
)
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, SECOND, THIRD, create_df

DIMENSION_SCHEMA = "id bigint, code1 string, metric_1 double, partition_time string"


@pytest.fixture(scope="module")
def facts(spark):
    return create_df(
        spark,
        "id bigint, id_1 bigint, id_2 bigint, code1 string, metric_1 double, partition_time string",
        (1, 1, 1, "A", 10.0, FIRST),
        (1, 1, 1, "A", 10.0, FIRST),
        (2, 2, 1, "a", 30.0, FIRST),
        (3, 9, 1, "B", 40.0, FIRST),
        (4, None, 1, "B", 50.0, FIRST),
        (5, 2, 2, None, 60.0, FIRST),
        (6, 2, 1, "C", None, FIRST),
        (7, 1, 1, "A", 1000.0, SECOND),
        (8, 2, 1, "A", 2000.0, SECOND),
    )


@pytest.fixture(scope="module")
def dimensions(spark):
    """``dim_1`` loses a member in the second hour; ``dim_2`` lacks that hour and duplicates an id."""
    dim_1_rows = [(1, "x", 0.5, FIRST), (2, "y", 0.5, FIRST), (1, "z", 0.5, SECOND)]
    dim_2_rows = [
        (1, "m", 0.5, FIRST),
        (2, "u", 0.5, FIRST),
        (2, "t", 0.5, FIRST),
        (1, "w", 0.5, THIRD),
    ]
    return build_numbered_dimensions(
        create_df(spark, DIMENSION_SCHEMA, *dim_1_rows),
        create_df(spark, DIMENSION_SCHEMA, *dim_2_rows),
    )


@pytest.fixture(scope="module")
def wide(facts, dimensions):
    return snapshot_join(facts, dimensions, FIRST)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_join_drops_unmatched_facts_and_fans_out_on_duplicate_keys(wide):
    assert ids(wide) == [1, 1, 2, 5, 5, 6]


def test_fact_columns_come_first_and_partition_column_is_dropped(wide):
    assert wide.columns == ["id", "id_1", "id_2", "code1", "metric_1", "dim_1", "dim_2"]
    assert flatten(wide).columns[5:8] == ["dim_1_id", "dim_1_code1", "dim_1_metric_1"]


def test_snapshot_join_is_empty_when_dimension_snapshot_is_missing(facts, dimensions):
    assert ids(snapshot_join(facts, dimensions, SECOND)) == []


def test_snapshot_join_without_dimensions_returns_fact_snapshot(facts):
    assert ids(snapshot_join(facts, [], SECOND)) == [7, 8]


def test_star_join_matches_hourly_snapshot_joins(facts, dimensions, wide):
    assert_rows_equal(star_join(facts, dimensions).drop("partition_time"), wide)


def test_supports_role_playing_dimensions(facts, dimensions):
    dim_df = dimensions[0].rows
    joined = star_join(
        facts, [Dimension(dim_df, "id_1", "to"), Dimension(dim_df, "id_2", "via")]
    )
    codes = joined.filter("id IN (2, 7)").select("to.code1", "via.code1")
    assert_rows_equal(codes, [("y", "x"), ("z", "z")])


def test_whole_table_join_uses_custom_names_and_ignores_partition_time(spark, facts):
    shops = create_df(spark, "shop bigint, `town.name` string", (1, "Alby"))
    joined = flatten(
        whole_table_join(facts, [Dimension(shops, "id_1", "place", key="shop")])
    )
    assert joined.columns[-2:] == ["place_shop", "place_town.name"]
    assert ids(joined) == [1, 1, 7]


def test_keep_unmatched_leaves_dimension_struct_null(facts, dimensions):
    joined = star_join(facts, dimensions, keep_unmatched=True)
    assert ids(joined) == [1, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    assert ids(joined.filter("dim_1 IS NULL")) == [3, 4, 8]


def test_fallback_join_uses_whole_earlier_snapshot_never_later(facts, dimensions):
    second_hour_df = fallback_join(facts, dimensions).filter(
        f"partition_time = '{SECOND}'"
    )
    assert_rows_equal(
        second_hour_df.select(
            "id", "dim_1_hour", "dim_1.code1", "dim_2_hour", "dim_2.code1"
        ),
        [(7, SECOND, "z", FIRST, "m")],
    )


def test_missing_member_uses_last_known_version(facts, dimensions):
    wide = last_known_join(facts, dimensions)
    assert ids(wide) == [1, 1, 2, 5, 5, 6, 7, 8]
    assert_rows_equal(
        wide.filter("id > 6").select(
            "id", "dim_1.last_seen", "dim_1.code1", "dim_2.code1"
        ),
        [(7, SECOND, "z", "m"), (8, FIRST, "y", "m")],
    )


@pytest.mark.parametrize(
    "keys", [[], ["code1"], ["DIM_2.Code1"], ["dim_1.code1", "dim_2"]]
)
def test_weighted_join_totals_match_star_join(facts, dimensions, keys):
    metrics = ["metric_1", "dim_1.metric_1"]
    weighted = weighted_join(facts, dimensions, keys + metrics)
    unweighted = star_join(facts, dimensions)
    assert_rows_equal(
        *(totals(wide, keys, metrics, count=True) for wide in (weighted, unweighted))
    )


def test_weighted_join_counts_duplicate_members_without_fan_out(spark):
    num_rows = 1_000_000
    duplicates = spark.range(num_rows).selectExpr(
        "7 AS id",
        "7 AS id_1",
        "'hot' AS code1",
        "0.5d AS metric_1",
        f"'{FIRST}' partition_time",
    )
    wide = weighted_join(
        duplicates, build_numbered_dimensions(duplicates), ["dim_1.code1"]
    )
    assert_rows_equal(
        totals(wide, ["dim_1.code1"], count=True),
        [("hot", num_rows**2, num_rows**2 / 2)],
    )


def test_deduplicated_join_counts_each_fact_once(facts, dimensions):
    assert_rows_equal(
        deduplicated_join(facts, dimensions).select("id", "dim_2.code1"),
        [(1, "m"), (2, "m"), (5, "t"), (6, "m")],
    )


def test_totals_are_case_sensitive_keep_null_keys_and_sum_only_fact_metrics(wide):
    assert_rows_equal(
        totals(wide, ["code1"]), [("A", 20.0), ("a", 30.0), ("C", None), (None, 120.0)]
    )
    assert_rows_equal(totals(wide, ["dim_1.code1"]), [("x", 20.0), ("y", 150.0)])
    assert_rows_equal(counts(wide, ["dim_2.code1"]), [("m", 4), ("t", 1), ("u", 1)])


def test_detects_metric_columns_in_numeric_order(spark):
    df = create_df(
        spark, "code1 string, metric_10 double, metric_2 double, metric_x double"
    )
    assert totals(df, ["code1"]).columns == [
        "code1",
        "total_metric_2",
        "total_metric_10",
    ]


def test_cube_distinguishes_subtotals_from_null_keys(wide):
    cube = compute_cube_totals(wide, ["code1", "dim_1.code1"])
    assert_rows_equal(
        cube.filter("code1 IS NULL AND dim_1_code1 IS NULL"),
        [(1, None, None, 2, 120.0), (3, None, None, 6, 170.0)],
    )
    assert compute_cube_totals(wide.filter("id < 0"), ["code1"]).isEmpty()


def test_top_n_totals_break_near_ties_by_code_with_nulls_last(spark):
    df = create_df(
        spark,
        "shop string, code1 string, metric_1 double",
        *[
            ("s", None, 0.3),
            ("s", "b", 0.1),
            ("s", "b", 0.2),
            ("s", "a", 0.3),
            ("s", "low", 0.1),
        ],
        *[(None, "only", -1.0), (None, "valueless", None)],
    )
    assert_rows_equal(
        compute_top_n_totals(df, "shop", "code1", "metric_1", 3).select(
            "shop", "position", "code1"
        ),
        [("s", 1, "a"), ("s", 2, "b"), ("s", 3, None), (None, 1, "only")],
    )


def test_trend_skips_gaps_and_returns_null_share_for_zero_hourly_total(spark):
    df = create_df(
        spark,
        "partition_time string, code1 string, metric_1 double",
        *[
            (FIRST, "a", 2.0),
            (FIRST, "b", -2.0),
            (SECOND, "b", None),
            (THIRD, "a", 5.0),
        ],
    )
    assert_rows_equal(
        compute_totals_trend(df, "code1", "metric_1"),
        [
            (FIRST, "a", 2.0, None, None, 2.0, None),
            (FIRST, "b", -2.0, None, None, -2.0, None),
            (SECOND, "b", None, FIRST, -2.0, -2.0, None),
            (THIRD, "a", 5.0, FIRST, 2.0, 7.0, 1.0),
        ],
    )


def test_reconciliation_predicts_joined_row_counts_and_totals(facts, dimensions):
    assert_rows_equal(
        reconcile_join(facts, dimensions, "metric_1"),
        [
            (FIRST, 7, 2, 1, 6, 200.0, 90.0, 170.0),
            (SECOND, 2, 2, 0, 0, 3000.0, 3000.0, 0.0),
        ],
    )


def test_orphan_keys_are_classified_by_reason(facts, dimensions):
    assert_rows_equal(
        find_orphan_keys(facts, dimensions, "metric_1"),
        [
            (1, FIRST, None, "null_key", 1, 50.0),
            (1, FIRST, 9, "unknown_id", 1, 40.0),
            (1, SECOND, 2, "other_hours_only", 1, 2000.0),
            (2, SECOND, 1, "no_snapshot", 2, 3000.0),
        ],
    )


def test_same_id_across_snapshots_is_not_a_duplicate(facts, dimensions):
    assert_rows_equal(
        find_duplicate_members(facts, dimensions), [(2, FIRST, 2, 2, 2, 1)]
    )


def test_readiness_includes_hours_missing_from_all_tables(facts, dimensions):
    statuses = dict(
        audit_readiness(facts, dimensions).select("partition_time", "status").collect()
    )
    assert len(statuses) == 2 * 24 + 8
    assert {
        hour: status for hour, status in statuses.items() if status != "no_run"
    } == {
        FIRST: "ready",
        SECOND: "incomplete",
        THIRD: "incomplete",
    }


def test_flags_anomalous_and_missing_batches_without_affecting_baseline(spark):
    def create_batches_df(*sizes):
        rows = [
            (f"202403010{hour}",)
            for hour, size in enumerate(sizes)
            for _ in range(size)
        ]
        return create_df(spark, "partition_time string", *rows)

    tables = {
        "sales": create_batches_df(2, 20, 9, 3, 18, 5, 22, 4),
        "shops": create_batches_df(6, 6, 6, 1, 6, 0, 9, 12),
    }
    audit_rows = sorted(audit_batch_sizes(tables).collect())
    assert [row.alert for row in audit_rows[:8]] == [None] * 8
    assert [row.usual_rows for row in audit_rows[8:]] == [None] + [6] * 7
    assert [row.alert for row in audit_rows[11:]] == [
        "short",
        None,
        "missing",
        None,
        "swollen",
    ]


def test_compare_groups_detects_mismatched_totals(wide):
    expected = totals(wide, ["code1"])
    tables = [
        expected.withColumn("total_metric_1", expected.total_metric_1 * (1 + 1e-13)),
        totals(wide.filter("id > 1"), ["code1"]),
        totals(wide.limit(0), ["code1"]),
        counts(wide, ["code1"]),
    ]
    matches = [compare_groups(expected, actual).first().agrees for actual in tables]
    assert matches == [True, False, False, False]
