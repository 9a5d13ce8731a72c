"""Tests for configured joins and semantic tables in single runs and backfills."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from starloom.plans.config import SemanticTable
from starloom.plans.history import backfill_runs, get_history_table
from starloom.plans.ingest import ingest_all_hours
from starloom.plans.star_run import (
    check_semantic_tables,
    rebuild_derived,
    rebuild_semantic_tables,
    rebuild_wide_table,
)
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, SECOND, THIRD, create_df
from tests.shop import CONFIG, SALES_SCHEMA, SHOPS_SCHEMA, make_shop_tables

CUSTOM_JOIN_SQL = """
SELECT f.id, f.metric_1, struct(s.code1) AS shop
FROM IDENTIFIER(:fact_table) f JOIN IDENTIFIER(:shops) s ON f.id_1 = s.id
WHERE f.partition_time = :run_hour
"""

EARLIER_SALES_SQL = """
SELECT :run_hour AS run, sum(_weight) AS sales,
    (SELECT count(*) FROM IDENTIFIER(:fact_table) WHERE partition_time < :run_hour) AS earlier
FROM IDENTIFIER(:wide_table)
"""


def make_config_with_shop_options(**options):
    return replace(CONFIG, dimensions=[replace(CONFIG.dimensions[0], **options)])


@pytest.mark.parametrize(
    "config, expected",
    [
        (CONFIG, [(SECOND, "a", 2.0)]),
        (
            make_config_with_shop_options(earlier_snapshot=True),
            [(SECOND, "a", 2.0), (THIRD, "a", 4.0)],
        ),
        (
            make_config_with_shop_options(optional=True),
            [(FIRST, None, 1.0), (SECOND, "a", 2.0), (THIRD, None, 12.0)],
        ),
        (
            make_config_with_shop_options(optional=True, earlier_snapshot=True),
            [
                (FIRST, None, 1.0),
                (SECOND, "a", 2.0),
                (THIRD, "a", 4.0),
                (THIRD, None, 8.0),
            ],
        ),
        (
            replace(CONFIG, wide_query=CUSTOM_JOIN_SQL),
            [(FIRST, "a", 1.0), (SECOND, "a", 2.0), (THIRD, "a", 4.0)],
        ),
    ],
    ids=["default", "earlier", "optional", "both", "own statement"],
)
def test_single_run_and_backfill_use_configured_join(
    spark, warehouse, config, expected
):
    sales = [
        (1, 1, 1.0, FIRST),
        (1, 1, 2.0, SECOND),
        (1, 1, 4.0, THIRD),
        (2, None, 8.0, THIRD),
    ]
    tables = {
        "sales": create_df(spark, SALES_SCHEMA, *sales),
        "shops": create_df(spark, SHOPS_SCHEMA, (1, "a", SECOND)),
    }
    config = replace(config, semantic_tables=config.semantic_tables[:1])
    backfill_runs(warehouse, config, tables, [FIRST, SECOND, THIRD])
    history_df = get_history_table(warehouse, "by_shop").read()
    assert_rows_equal(
        history_df.select("partition_time", "shop_code1", "total_metric_1"), expected
    )
    rebuild_wide_table(warehouse, config, THIRD, tables)
    rebuild_semantic_tables(warehouse, config)
    assert_rows_equal(
        warehouse.replaced("by_shop").read(),
        [row[1:] for row in expected if THIRD in row],
    )


def test_custom_query_receives_run_hour_and_fact_table_in_single_run_and_backfill(
    spark, warehouse
):
    table = SemanticTable(name="own", query=EARLIER_SALES_SQL, weighted_fields=[])
    config = replace(CONFIG, semantic_tables=[table])
    tables = make_shop_tables(spark)
    ingest_all_hours(warehouse, tables)
    rebuild_derived(warehouse, config, SECOND)
    assert_rows_equal(warehouse.replaced("own").read(), [(SECOND, 1, 2)])
    assert_rows_equal(check_semantic_tables(warehouse, config), [("own", 1, 0, True)])

    backfill_runs(warehouse, config, tables, [FIRST, SECOND])
    failing_table = replace(
        table, query=EARLIER_SALES_SQL + "WHERE isnull(assert_true(id < 0, 'made up'))"
    )
    with pytest.raises(PySparkException, match="made up"):
        backfill_runs(
            warehouse, replace(config, semantic_tables=[failing_table]), tables, [FIRST]
        )
    history_df = get_history_table(warehouse, "own").read()
    assert_rows_equal(history_df, [(FIRST, 2, 0, FIRST), (SECOND, 1, 2, SECOND)])


def test_check_detects_stale_tables_of_every_type_after_dimension_correction(
    spark, warehouse
):
    count_table = SemanticTable(
        name="counted", group_by=["shop.code1"], metrics=[], count=True
    )
    codes_table = SemanticTable(
        name="codes", query="SELECT shop.code1 FROM IDENTIFIER(:wide_table)"
    )
    config = replace(
        CONFIG, semantic_tables=[*CONFIG.semantic_tables, count_table, codes_table]
    )
    tables = make_shop_tables(spark)
    rebuild_wide_table(warehouse, config, FIRST, tables)
    rebuild_semantic_tables(warehouse, config)
    corrected_df = create_df(
        spark, SHOPS_SCHEMA, (1, "mended", FIRST), (2, "two", FIRST)
    )
    rebuild_wide_table(warehouse, config, FIRST, {**tables, "shops": corrected_df})
    expected_stale = [(name, 3, 2, False) for name in ("by_shop", "counted", "codes")]
    assert_rows_equal(
        check_semantic_tables(warehouse, config),
        [*expected_stale, ("large", 1, 0, True)],
    )
