"""Tests for change detection across fact reruns and dimension snapshots."""

from itertools import permutations

import pytest

from starloom.operators.dimensions import (
    upsert_latest_members,
    diff_snapshots,
    build_scd2_history,
)
from starloom.operators.reruns import (
    select_last_rerun,
    diff_rerun_rows,
    diff_rerun_totals,
    get_latest_completed_reruns,
)
from starloom.operators.snapshots import filter_by_hours
from starloom.operators.star import build_numbered_dimensions
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, SECOND, THIRD, create_df
from tests.shop import SALES_SCHEMA, make_shop_tables


@pytest.fixture(scope="module")
def snapshots(spark):
    """Member 1 only gains a duplicate, 2 changes and reverts, 3 skips an hour, 4 is removed."""
    return create_df(
        spark,
        "id bigint, code1 string, partition_time string",
        *[(1, None, FIRST), (1, None, SECOND), (1, None, SECOND), (1, None, THIRD)],
        *[(2, "a", FIRST), (2, "A", SECOND), (2, "a", THIRD), (2, None, THIRD)],
        *[(3, "c", FIRST), (3, "c", THIRD)],
        (4, "d", FIRST),
    )


def test_snapshot_changes(snapshots):
    assert_rows_equal(
        diff_snapshots(snapshots),
        [
            (SECOND, 2, FIRST, "changed"),
            (SECOND, 3, FIRST, "removed"),
            (SECOND, 4, FIRST, "removed"),
            (THIRD, 2, SECOND, "changed"),
            (THIRD, 3, SECOND, "added"),
        ],
    )


def test_scd2_history(snapshots):
    assert_rows_equal(
        build_scd2_history(snapshots, ["code1"]),
        [
            (1, 1, None, FIRST, None),
            (2, 1, "a", FIRST, SECOND),
            (2, 2, "A", SECOND, THIRD),
            (2, 3, "a", THIRD, None),
            (3, 1, "c", FIRST, SECOND),
            (3, 2, "c", THIRD, None),
            (4, 1, "d", FIRST, SECOND),
        ],
    )


@pytest.mark.parametrize("hours", [[], [FIRST]])
def test_fewer_than_two_snapshots_have_no_changes(snapshots, hours):
    assert diff_snapshots(filter_by_hours(snapshots, hours)).isEmpty()


@pytest.mark.parametrize("parts", list(permutations([[FIRST, THIRD], [SECOND, FIRST]])))
def test_upsert_is_independent_of_batch_order(snapshots, parts):
    existing_members = upsert_latest_members(filter_by_hours(snapshots, parts[0]))
    assert_rows_equal(
        upsert_latest_members(filter_by_hours(snapshots, parts[1]), existing_members),
        [
            (1, None, FIRST, THIRD, True),
            (2, "a", FIRST, THIRD, True),
            (3, "c", FIRST, THIRD, True),
            (4, "d", FIRST, FIRST, False),
        ],
    )


def test_ignores_failed_reruns(spark):
    rerun_log = create_df(
        spark,
        "rerun_id bigint, partition_time string, completed boolean",
        *[(1, SECOND, True), (2, FIRST, True), (3, FIRST, False), (4, THIRD, False)],
    )
    assert get_latest_completed_reruns(rerun_log) == {FIRST: 2, SECOND: 1}
    assert select_last_rerun(get_latest_completed_reruns(rerun_log)) == {FIRST: 2}
    assert select_last_rerun({}) == {}


def test_rerun_row_diff_counts_duplicates(spark):
    schema = "id bigint, code1 string, partition_time string"
    before = [(1, None), (2, "a"), (2, "a"), (2, "b"), (3, "gone")]
    after = [(1, None), (2, "a"), (2, "b"), (2, "b"), (4, "new")]
    other_hours = [(1, "x", SECOND), (1, "x", THIRD)]
    initial_load = create_df(
        spark, schema, *((*row, FIRST) for row in before), *other_hours
    )
    reruns = create_df(
        spark, f"{schema}, rerun_id bigint", *((*row, FIRST, 7) for row in after)
    )
    assert_rows_equal(
        diff_rerun_rows(initial_load, reruns, {FIRST: 7, SECOND: 8}),
        [
            (FIRST, 2, 7, "changed", 3, 3),
            (FIRST, 3, 7, "removed", 1, 0),
            (FIRST, 4, 7, "added", 0, 1),
            (SECOND, 1, 8, "removed", 1, 0),
        ],
    )
    assert diff_rerun_rows(initial_load, reruns, {}).isEmpty()


def test_rerun_totals_diff_reports_updates_deletes_and_empty_reruns(spark):
    sales, shops = make_shop_tables(spark).values()
    rerun_rows = [(1, 1, 9.0, FIRST, 6), (1, 1, 5.0, FIRST, 7), (2, 1, None, FIRST, 7)]
    reruns = create_df(spark, f"{SALES_SCHEMA}, rerun_id bigint", *rerun_rows)
    latest_rerun_ids = {FIRST: 7, SECOND: 8}
    assert_rows_equal(
        diff_rerun_totals(
            sales,
            reruns,
            latest_rerun_ids,
            build_numbered_dimensions(shops),
            "dim_1.code1",
            "metric_1",
        ),
        [
            (FIRST, 7, "old", 1, 2, 1.0, 5.0),
            (FIRST, 7, "two", 1, 0, 2.0, 0.0),
            (SECOND, 8, "new", 1, 0, 40.0, 0.0),
        ],
    )
