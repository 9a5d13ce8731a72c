from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from starloom import SchemaConflict, Warehouse, resume_hour, run_hour, run_star_job
from starloom.operators.star import configured_join
from starloom.plans import star_run
from starloom.plans.config import BUNDLED_CONFIG_DIR
from starloom.plans.transforms import transform_to_table
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, SECOND, THIRD, with_failing_partition, create_df
from tests.shop import CONFIG, SALES_SCHEMA, make_shop_tables

FIRST_HOUR_TOTALS = [("old", 1.0), ("two", 2.0)]


@pytest.fixture
def tables(spark):
    return make_shop_tables(spark)


@pytest.fixture
def by_shop(warehouse, tables):
    """Run the first hour and return the per-shop totals table."""
    run_hour(warehouse, CONFIG, FIRST, tables)
    return warehouse.replaced("by_shop")


def test_run_hour_is_idempotent(warehouse, tables, by_shop):
    run_hour(warehouse, CONFIG, FIRST, tables)
    assert_rows_equal(by_shop.read(), FIRST_HOUR_TOTALS)
    assert_rows_equal(warehouse.replaced("large").read(), [(1,)])
    assert warehouse.hourly("sales").read().count() == 2
    assert warehouse.landing.table("sales").read().count() == 2


def test_correcting_earlier_hour_overwrites_totals_and_adds_new_metric(
    spark, warehouse, tables, by_shop
):
    run_hour(warehouse, CONFIG, SECOND, tables)
    assert_rows_equal(by_shop.read(), [("new", 40.0)])
    corrected_df = create_df(
        spark, "id bigint, id_1 bigint, metric_2 double", (1, 1, 5.0)
    )
    run_hour(warehouse, CONFIG, FIRST, {"sales": corrected_df})
    assert_rows_equal(by_shop.read(), [("old", None, 5.0)])
    assert warehouse.hourly("sales").read().count() == 2


def test_missing_dimension_snapshot_produces_empty_totals(
    spark, warehouse, tables, by_shop
):
    run_hour(
        warehouse,
        CONFIG,
        THIRD,
        {**tables, "sales": create_df(spark, SALES_SCHEMA, (1, 1, 9.0, THIRD))},
    )
    assert by_shop.read().isEmpty()


def test_whole_table_join_includes_all_loaded_hours(warehouse, tables, by_shop):
    run_hour(warehouse, replace(CONFIG, join_whole_tables=True), SECOND, tables)
    assert_rows_equal(by_shop.read(), [("old", 41.0), ("new", 41.0), ("two", 2.0)])


def test_schema_conflict_aborts_run_before_join(spark, warehouse, tables, by_shop):
    incompatible_df = create_df(spark, "id string", ("one",))
    with pytest.raises(SchemaConflict):
        run_hour(warehouse, CONFIG, SECOND, {**tables, "shops": incompatible_df})
    assert_rows_equal(by_shop.read(), FIRST_HOUR_TOTALS)


def test_failed_run_resumes_from_stored_files(
    spark, warehouse, tables, by_shop, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up fault"
    ):
        patch.setattr(
            star_run,
            "configured_join",
            lambda *args: with_failing_partition(configured_join(*args)),
        )
        run_hour(warehouse, CONFIG, SECOND, tables)
    spark.sql(f"DROP DATABASE {warehouse.dataset} CASCADE")

    restarted = Warehouse(spark, warehouse.root.path, warehouse.dataset)
    assert_rows_equal(restarted.replaced("by_shop").read(), FIRST_HOUR_TOTALS)
    assert restarted.replaced("wide_table").read().count() == 2
    resume_hour(restarted, CONFIG, SECOND)
    assert_rows_equal(restarted.replaced("by_shop").read(), [("new", 40.0)])
    assert_rows_equal(restarted.hourly("sales").read(), tables["sales"])


def test_resume_fails_when_hour_has_not_landed(warehouse):
    with pytest.raises(FileNotFoundError, match=f"sales has not landed for {FIRST}"):
        resume_hour(warehouse, CONFIG, FIRST)


def test_invalid_run_key_is_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="not a real hour"):
        run_star_job(
            spark,
            BUNDLED_CONFIG_DIR / "generated_star.toml",
            "2023022900",
            root=str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_generated_run_grand_totals_match_across_tables(spark):
    warehouse = run_star_job(spark, BUNDLED_CONFIG_DIR / "generated_star.toml", FIRST)
    expected = (
        warehouse.hourly("fact_table").read().selectExpr("sum(metric_5)").collect()
    )
    assert warehouse.replaced("wide_table").read().count() == 50
    for name in ("code_1", "dim_1_code_1_2", "dim_2_code_1"):
        totals_df = warehouse.replaced(f"semantic_{name}_totals").read()
        assert_rows_equal(totals_df.selectExpr("sum(total_metric_5)"), expected)


class TestTransforms:
    def test_query_runs_without_input_table(self, warehouse):
        query = "SELECT 1 AS id, 'A' AS code"
        assert_rows_equal(
            transform_to_table(warehouse.replaced("probe"), query=query), [(1, "A")]
        )

    def test_query_file_takes_precedence_and_params_are_bound(
        self, warehouse, tables, tmp_path
    ):
        warehouse.hourly("sales").load(tables["sales"])
        path = tmp_path / "own.sql"
        path.write_text(
            "SELECT :label AS label FROM IDENTIFIER(:source) WHERE metric_1 >= :floor"
        )
        params = {
            "source": warehouse.hourly("sales").name,
            "floor": 40,
            "label": "' OR '1",
        }
        result_df = transform_to_table(
            warehouse.replaced("own"), query_file=path, query="SELECT 1", params=params
        )
        assert_rows_equal(result_df, [("' OR '1",)])

    def test_missing_query_is_rejected(self, warehouse):
        with pytest.raises(ValueError, match="query_file or as query"):
            transform_to_table(warehouse.replaced("own"))

    @pytest.mark.parametrize(
        "query", ["SELEC", "SELECT int(raise_error('made up')) AS id"]
    )
    def test_failed_query_preserves_previous_result(self, warehouse, query):
        table = warehouse.replaced("own")
        transform_to_table(table, query="SELECT 1 AS id")
        with pytest.raises(PySparkException):
            transform_to_table(table, query=query)
        assert_rows_equal(table.read(), [(1,)])
