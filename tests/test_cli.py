"""CLI tests. Each command starts with an empty catalog, as it would in a new process."""

import uuid

import pytest

from starloom import Warehouse
from starloom.cli import main
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, SECOND, create_df
from tests.shop import SALES_SCHEMA, make_shop_tables


@pytest.fixture
def shop(spark, tmp_path):
    """Return a CLI runner and the warehouse for a small star schema."""
    dataset = f"shop_{uuid.uuid4().hex}"
    config = tmp_path / "shop.toml"
    root = tmp_path / "root"
    config.write_text(f"""
        dataset = "{dataset}"
        fact.name = "sales"
        dimensions = [{{ name = "shops" }}]
        semantic_tables = [{{ name = "by_shop", group_by = ["dim_1.code1"] }}]
        """)
    log_schema = "rerun_id bigint, partition_time string, completed boolean"
    tables = make_shop_tables(spark) | {
        "fact_reruns": create_df(
            spark, f"{SALES_SCHEMA}, rerun_id bigint", (1, 1, 5.0, FIRST, 1)
        ),
        "rerun_log": create_df(spark, log_schema, (1, FIRST, True)),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def run_cli(command, *options):
        spark.sql(f"DROP DATABASE IF EXISTS {dataset} CASCADE")
        return main(
            [command, "--config", str(config), "--root", str(root), *map(str, options)]
        )

    return run_cli, Warehouse(spark, str(root), dataset)


def test_run_reruns_resume_and_sql(shop, tmp_path):
    run_cli, warehouse = shop
    assert run_cli("run", "--hour", FIRST, "--data", tmp_path) == 0
    assert_rows_equal(
        warehouse.replaced("by_shop").read(), [("old", 1.0), ("two", 2.0)]
    )
    assert run_cli("reruns", "--data", tmp_path) == 0
    assert run_cli("resume", "--hour", FIRST) == 0
    query = "SELECT total_metric_1 * :factor AS scaled FROM IDENTIFIER(:source)"
    params = ["--param", "factor=2", "--param", f"source={warehouse.dataset}.by_shop"]
    assert run_cli("sql", "--table", "scaled", "--query", query, *params) == 0
    assert_rows_equal(warehouse.replaced("scaled").read(), [(10.0,)])


def test_supports_external_landing_zone(shop, tmp_path):
    run_cli, warehouse = shop
    landing_args = ["--landing", tmp_path / "bucket"]
    assert run_cli("run", "--hour", FIRST, "--data", tmp_path, *landing_args) == 0
    assert (tmp_path / "bucket" / "sales" / f"partition_time={FIRST}").is_dir()
    assert not warehouse.landing.root.exists()


def test_check_detects_stale_totals_after_interrupted_run(shop, tmp_path, capsys):
    run_cli, warehouse = shop
    assert run_cli("run", "--hour", FIRST, "--data", tmp_path) == run_cli("check") == 0
    wide_table = warehouse.replaced("wide_table")
    wide_table.replace(wide_table.read().filter("id = 1"))
    assert run_cli("check") == 1
    assert "by_shop" in capsys.readouterr().err


def test_ingest_backfill_watch_and_expire(shop, tmp_path, capsys):
    run_cli, warehouse = shop
    assert run_cli("ingest", "--data", tmp_path) == 0
    assert run_cli("backfill", "--last", FIRST, "--only-missing") == 0
    assert warehouse.hourly("wide_table_history").hours() == [FIRST]
    assert run_cli("watch", "--once") == 0
    assert warehouse.hourly("by_shop_history").hours() == [FIRST, SECOND]
    assert run_cli("expire", "--keep-hours", 0) == 0
    assert capsys.readouterr().out.count(f"partition_time={FIRST}\n") == 4
    assert warehouse.hourly("sales").hours() == [SECOND]


def test_user_errors_are_reported_without_traceback(shop, capsys):
    run_cli, _ = shop
    assert run_cli("resume", "--hour", FIRST) == 1
    assert "sales has not landed" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run_cli("run", "--hour", "2024030124")
    assert "not a real hour" in capsys.readouterr().err


def test_generate(spark, tmp_path):
    assert (
        main(
            [
                "generate",
                "--rows",
                "7",
                "--keys",
                "1",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).toArrow().shape == (7, 7)


def test_orders(spark, sample_tables, tmp_path, capsys):
    assert main(["orders", "--root", str(tmp_path), "--data", sample_tables]) == 0
    assert capsys.readouterr().out.startswith("Total order value is: ")


def test_list_and_query(spark, sample_tables, capsys):
    assert main(["list"]) == 0
    assert "run_hour_keys: Turn each run's logical date" in capsys.readouterr().out
    assert main(["query", "run_hour_keys", "--data", sample_tables]) == 0
    assert "run_key" in capsys.readouterr().out
