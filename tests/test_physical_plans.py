"""Physical plan tests for performance at scale: pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.models import effects, limits
from starloom.operators.audits import reconcile_join
from starloom.operators.orders import parse_orders
from starloom.operators.sizing import repartition_for_parallelism
from starloom.operators.skew import join_on_hot_key
from starloom.operators.star import (
    deduplicated_join,
    fallback_join,
    last_known_join,
    build_numbered_dimensions,
    snapshot_join,
    star_join,
    weighted_join,
)
from starloom.operators.totals import totals
from starloom.operators.validation import validate_facts
from starloom.plans.star_run import build_dimensions, read_stored_tables
from starloom.queries.catalogue import discover_queries
from starloom.sources.folders import staged
from starloom.sources.inputs import read_table
from tests.helpers import FIRST, SECOND, list_data_files, get_final_plan, settings
from tests.shop import CONFIG, make_shop_tables

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_snapshot_join_prunes_partitions_of_every_table(spark, warehouse):
    for name, df in make_shop_tables(spark).items():
        warehouse.hourly(name).load(df)
    tables = read_stored_tables(warehouse, CONFIG)
    plan = get_final_plan(
        snapshot_join(tables["sales"], build_dimensions(CONFIG, tables), FIRST)
    )
    assert len(re.findall(rf"PartitionFilters: \[[^]]*= {FIRST}\)", plan)) == 2
    assert count_shuffles(plan) == 0


def test_totals_prune_unused_struct_fields(spark, warehouse):
    tables = make_shop_tables(spark)
    wide_df = snapshot_join(tables["sales"], build_dimensions(CONFIG, tables), FIRST)
    plan = get_final_plan(
        totals(warehouse.replaced("wide").replace(wide_df), ["shop.code1"])
    )
    assert "ReadSchema: struct<metric_1:double,shop:struct<code1:string>>" in plan


def test_nested_dimension_preserves_column_pruning(spark, sample_tables):
    plan = get_final_plan(QUERIES["top_codes_per_group"](spark, sample_tables))
    assert "code2" not in plan and "metric_2" not in plan
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    ("name", "table", "most_shuffles"),
    [
        ("route_runs_by_day", "job_runs", 0),
        ("order_entries", "order_docs", 0),
        ("order_interval_reports", "order_docs", 1),
        ("star_join_keep_unmatched", "fact_table", 0),
        ("star_totals_cube", "fact_table", 2),
        ("star_totals_trend", "fact_table", 3),
        ("fact_column_profile", "fact_table", 2),
        ("approx_metric_quantiles", "fact_table", 2),
        ("rerun_row_changes", "fact_table", 2),
        ("dimension_snapshot_changes", "dimension_1", 2),
        ("dimension_version_history", "dimension_1", 2),
    ],
)
def test_jvm_plan_scans_once_with_bounded_shuffles(
    spark, sample_tables, name, table, most_shuffles
):
    plan = get_final_plan(QUERIES[name](spark, sample_tables))
    assert plan.count(f"/{table}.parquet") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_status_filter_does_not_reparse_documents(spark, sample_tables):
    parsed = parse_orders(read_table(spark, sample_tables, "order_docs"))
    filtered = parsed.where("status = 'good' AND total_order_value > 0")
    assert (
        get_final_plan(filtered).count("RLIKE")
        == get_final_plan(parsed).count("RLIKE")
        == 1
    )


def test_preaggregated_dimension_is_broadcast_only_within_threshold(
    spark, sample_tables
):
    assert (
        get_final_plan(QUERIES["star_totals_cube"](spark, sample_tables)).count(
            "BuildRight"
        )
        == 3
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_final_plan(
            QUERIES["star_totals_cube"](spark, sample_tables)
        )


def test_repartitions_only_medium_sized_inputs(spark):
    medium_df = staged(
        spark.range(400_000, numPartitions=1).select(xxhash64("id").alias("value"))
    )
    plan = get_final_plan(
        repartition_for_parallelism(medium_df).where(f"value < {-9 * 10**18}")
    )
    assert count_shuffles(plan) == 1 and "LessThan(value," in plan
    for df in (spark.range(9), spark.range(10**13)):
        assert repartition_for_parallelism(df) is df


class TestHotKeys:
    """Test skew handling with auto-broadcast disabled and a third of the fact rows on one key."""

    @pytest.fixture(autouse=True)
    def large_tables(self, spark):
        conf_overrides = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
        with settings(spark, conf_overrides):
            yield

    @pytest.fixture
    def star(self, spark):
        skewed_key_expr = "if(id % 3 = 0, 0, id)"
        facts = spark.range(60_000, numPartitions=8).selectExpr(
            *(f"{skewed_key_expr} AS {name}" for name in ("id", "id_1", "id_2")),
            "double(xxhash64(id)) AS metric_1",
            f"'{FIRST}' AS partition_time",
        )
        dimension_df = spark.range(60_000).withColumn("partition_time", lit(FIRST))
        return staged(facts), build_numbered_dimensions(
            staged(dimension_df), staged(dimension_df)
        )

    @pytest.mark.parametrize(
        "join",
        [
            star_join,
            fallback_join,
            last_known_join,
            deduplicated_join,
            lambda *args: weighted_join(*args, []),
            lambda *args: snapshot_join(*args, FIRST),
            lambda *args: star_join(*args, keep_unmatched=True),
        ],
        ids=[
            "plain",
            "fallback",
            "last known",
            "deduplicated",
            "weighted",
            "one hour",
            "outer",
        ],
    )
    def test_aqe_splits_skewed_partitions_in_every_star_join(self, star, join):
        plan = get_final_plan(
            join(*star).agg(F.sum("metric_1"), F.max("dim_1"), F.max("dim_2"))
        )
        assert plan.count("skew=true") == 2

    def test_detects_skew_with_thousands_of_shuffle_partitions(self, spark, star):
        facts, dimensions = star
        with settings(spark, {"spark.sql.shuffle.partitions": "2048"}):
            assert "skew=true" in get_final_plan(
                star_join(facts, dimensions[:1]).groupBy().sum()
            )

    @pytest.mark.parametrize(
        "join",
        [
            star_join,
            fallback_join,
            lambda *args: weighted_join(*args, []),
            lambda facts, dimensions: star_join(
                facts.withColumn("id_2", nullif("id_2", lit(0))),
                dimensions,
                keep_unmatched=True,
            ),
            lambda facts, _: validate_facts(facts),
        ],
        ids=["plain", "fallback", "weighted", "hot null", "validation"],
    )
    def test_hot_keys_are_salted_when_aqe_is_disabled(self, spark, star, join):
        def get_partition_stats(df):
            aggs = count("*").alias("size"), F.sum(F.hash(*df.columns)).alias(
                "checksum"
            )
            stats_df = (
                df.withColumn("task", spark_partition_id()).groupBy("task").agg(*aggs)
            )
            return stats_df.drop("task").toArrow().to_pandas()

        expected = get_partition_stats(join(*star))
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            salted = get_partition_stats(join(*star))
        assert salted.sum().equals(expected.sum())
        assert salted["size"].max() < salted["size"].sum() / 5

    @pytest.mark.parametrize("adaptive", ["true", "false"])
    @pytest.mark.parametrize(
        "model, fit",
        [
            (
                limits,
                lambda facts: limits.compute_sigma_clipped_limits(
                    facts, "id_1", ["metric_1"], 1.0, 1
                ),
            ),
            (
                effects,
                lambda facts: effects.adjusted_means(
                    facts, ["id_1", "own"], "metric_1", 1
                ),
            ),
        ],
        ids=["limits", "effects"],
    )
    def test_iterative_models_split_hot_keys(
        self, spark, star, monkeypatch, model, fit, adaptive
    ):
        max_partition_sizes = []

        def join_spy(*args, **kwargs):
            joined_df = join_on_hot_key(*args, **kwargs)
            arrow_table = joined_df.select(
                "*", spark_partition_id().alias("task")
            ).toArrow()
            max_partition_sizes.append(
                arrow_table["task"].to_pandas().value_counts().max()
            )
            return joined_df

        monkeypatch.setattr(model, "join_on_hot_key", join_spy)
        with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
            fit(star[0].withColumn("own", xxhash64("metric_1")))
        assert max(max_partition_sizes) < 10_000

    def test_load_splits_skewed_partition_and_coalesces_small_one(
        self, star, warehouse
    ):
        hour = when(col("id") % 500 == 1, SECOND).otherwise(FIRST)
        table = warehouse.hourly("facts")
        table.load(star[0].withColumn("partition_time", hour))
        assert len(list_data_files(table.files.folder(FIRST))) > 1
        assert len(list_data_files(table.files.folder(SECOND))) == 1

    def test_reconciliation_uses_skew_join(self, star):
        assert get_final_plan(reconcile_join(*star, "metric_1")).count("skew=true") == 2

    def test_validation_uses_skew_join_for_duplicate_ids(self, star):
        assert "skew=true" in get_final_plan(
            validate_facts(star[0]).groupBy("verdict").count()
        )
