import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from starloom.plans.history import (
    backfill_semantic,
    backfill_wide,
    get_history_table,
    refresh_hourly_totals,
    store_hourly_totals,
)
from starloom.plans.star_run import build_dimensions
from tests.compare import assert_rows_equal
from tests.helpers import (
    FIRST,
    SECOND,
    list_data_files,
    with_failing_partition,
    create_df,
)
from tests.shop import CONFIG, SALES_SCHEMA, make_shop_tables

BOTH_HOURS = [FIRST, SECOND]


@pytest.fixture
def tables(spark):
    return make_shop_tables(spark)


def test_failed_backfill_resumes_from_missing_hours(spark, warehouse, tables):
    failing_df = with_failing_partition(create_df(spark, SALES_SCHEMA)).withColumn(
        "partition_time", lit(SECOND)
    )
    failing_tables = {
        **tables,
        "sales": tables["sales"].unionByName(failing_df.fillna(1, "id_1")),
    }
    with pytest.raises(PySparkException, match="made-up fault"):
        backfill_wide(warehouse, CONFIG, failing_tables, BOTH_HOURS, hours_per_step=1)
    history = get_history_table(warehouse, "wide_table")
    completed_files = list_data_files(history.folder)
    assert history.hours() == [FIRST]

    backfill_wide(warehouse, CONFIG, tables, BOTH_HOURS, only_missing=True)
    assert completed_files < list_data_files(history.folder)
    assert_rows_equal(
        history.read().select("partition_time", "shop.code1"),
        [(FIRST, "old"), (FIRST, "two"), (SECOND, "new")],
    )


def test_rebuilding_hour_overwrites_only_its_partition(spark, warehouse, tables):
    backfill_semantic(warehouse, CONFIG, tables, BOTH_HOURS)
    by_shop = get_history_table(warehouse, "by_shop")
    large = get_history_table(warehouse, "large")
    assert_rows_equal(
        by_shop.read(),
        [("old", 1, 1.0, FIRST), ("two", 1, 2.0, FIRST), ("new", 1, 40.0, SECOND)],
    )
    assert_rows_equal(large.read(), [(1, FIRST), (1, SECOND)])

    backfill_semantic(
        warehouse, CONFIG, {**tables, "sales": create_df(spark, SALES_SCHEMA)}, [FIRST]
    )
    assert_rows_equal(by_shop.read(), [("new", 1, 40.0, SECOND)])
    assert_rows_equal(large.read(), [(0, FIRST), (1, SECOND)])


def test_refresh_rewrites_only_hours_with_new_rerun(spark, warehouse, tables):
    table = warehouse.hourly("totals")
    keys = ["shop.code1"]
    dimensions = build_dimensions(CONFIG, tables)
    store_hourly_totals(table, tables["sales"], dimensions, keys, BOTH_HOURS)
    second_hour_files = list_data_files(table.files.folder(SECOND))
    reruns_df = create_df(
        spark,
        f"{SALES_SCHEMA}, rerun_id bigint",
        (1, 1, 7.0, FIRST, 1),
        (1, 2, 8.0, FIRST, 2),
    )

    def read_totals():
        return table.read().select(
            "partition_time", "shop_code1", "total_metric_1", "rerun_id"
        )

    assert refresh_hourly_totals(table, reruns_df, dimensions, keys, {FIRST: 2}) == [
        FIRST
    ]
    assert refresh_hourly_totals(table, reruns_df, dimensions, keys, {FIRST: 2}) == []
    assert_rows_equal(
        read_totals(), [(FIRST, "two", 8.0, 2), (SECOND, "new", 40.0, None)]
    )
    assert list_data_files(table.files.folder(SECOND)) == second_hour_files

    refresh_hourly_totals(table, reruns_df, dimensions, keys, {FIRST: 2, SECOND: 3})
    assert_rows_equal(read_totals(), [(FIRST, "two", 8.0, 2)])
    assert table.hours() == [FIRST]
    files = list_data_files(table.folder)
    assert (
        refresh_hourly_totals(table, reruns_df, dimensions, keys, {FIRST: 2, SECOND: 3})
        == []
    )
    assert list_data_files(table.folder) == files
