"""Tests for landing folders and stored tables: reruns, schema evolution, failures and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from starloom import SchemaConflict, Warehouse
from tests.compare import assert_rows_equal
from tests.helpers import (
    FIRST,
    SECOND,
    THIRD,
    list_data_files,
    with_failing_partition,
    create_df,
)

TABLE_SCHEMA = "id bigint, code1 string, partition_time string"
ROWS = [(1, "a", FIRST), (1, "a", FIRST), (1, "b", SECOND), (2, None, SECOND)]


@pytest.fixture
def rows(spark):
    return create_df(spark, TABLE_SCHEMA, *ROWS)


@pytest.fixture
def table(warehouse, rows):
    fact_table = warehouse.hourly("facts")
    fact_table.load(rows)
    return fact_table


class TestLanding:
    def test_partition_column_is_stored_in_path_only(self, warehouse, rows):
        warehouse.landing.land("facts", rows, [FIRST])
        files = list_data_files(warehouse.landing.root)
        assert {path.parts[-3:-1] for path in files} == {
            ("facts", f"partition_time={FIRST}")
        }
        assert all(pq.read_schema(path).names == ["id", "code1"] for path in files)

    def test_missing_folder_has_no_partitions(self, warehouse):
        assert not warehouse.landing.table("facts").has(FIRST)
        assert warehouse.landing.table("facts").hours() == []

    def test_empty_batch_creates_partitions_and_clears_stale_rows(
        self, warehouse, rows
    ):
        warehouse.landing.land("facts", rows, [FIRST, SECOND])
        warehouse.landing.land("facts", rows.filter("id < 0"), [SECOND, THIRD])
        landing_table = warehouse.landing.table("facts")
        assert landing_table.hours() == [FIRST, SECOND, THIRD]
        assert landing_table.read([THIRD]).dtypes == rows.dtypes
        assert_rows_equal(landing_table.read(), ROWS[:2])

    def test_read_merges_schemas_across_files(self, spark, warehouse, rows):
        warehouse.landing.land("facts", rows, [FIRST])
        landing_table = warehouse.landing.table("facts")
        extra_df = create_df(spark, "id bigint, metric_1 double", (9, 0.5))
        extra_df.write.mode("append").parquet(landing_table.folder(FIRST).path)
        assert_rows_equal(
            landing_table.read([FIRST]).select("id", "code1", "metric_1"),
            [(1, "a", None), (1, "a", None), (9, None, 0.5)],
        )

    @pytest.mark.parametrize(
        ("name", "hour"), [("../facts", FIRST), ("facts", "../2024030")]
    )
    def test_rejects_path_traversal(self, warehouse, rows, name, hour):
        with pytest.raises(ValueError):
            warehouse.landing.land(name, rows, [hour])
        assert not warehouse.root.exists()


class TestHourlyTable:
    def test_load_overwrites_only_partitions_in_batch(self, spark, table):
        files_before = list_data_files(table.files.folder(FIRST))
        table.load(create_df(spark, TABLE_SCHEMA, (5, "new", SECOND)))
        assert_rows_equal(table.read(), [*ROWS[:2], (5, "new", SECOND)])
        assert list_data_files(table.files.folder(FIRST)) == files_before

    def test_empty_batch_permanently_clears_partition(self, spark, table):
        table.load(create_df(spark, TABLE_SCHEMA), [SECOND])
        assert_rows_equal(table.read(), ROWS[:2])
        table.detach()
        assert_rows_equal(table.read(), ROWS[:2])

    def test_load_ignores_rows_outside_requested_partitions(self, spark, table):
        table.load(
            create_df(spark, TABLE_SCHEMA, (5, "in", THIRD), (6, "out", FIRST)), [THIRD]
        )
        assert_rows_equal(table.read(), [*ROWS, (5, "in", THIRD)])

    @pytest.mark.parametrize("key", [None, "2024030124"])
    def test_rejects_invalid_partition_value_before_writing(self, spark, table, key):
        files_before = list_data_files(table.folder)
        with pytest.raises(ValueError, match="not a real hour"):
            table.load(
                create_df(spark, TABLE_SCHEMA, (5, "new", FIRST), (6, "new", key))
            )
        assert list_data_files(table.folder) == files_before

    def test_each_load_is_visible_to_spark_sql(self, spark, table):
        assert_rows_equal(spark.sql(f"SELECT * FROM {table.name}"), ROWS)
        table.load(create_df(spark, TABLE_SCHEMA, (5, "new", SECOND)), [FIRST, SECOND])
        assert_rows_equal(
            spark.sql(f"SELECT * FROM {table.name}"), [(5, "new", SECOND)]
        )

    def test_schema_evolution_matches_columns_by_name(self, spark, table):
        table.load(
            create_df(
                spark,
                "partition_time string, `a.b` double, ID bigint",
                (SECOND, 0.5, 7),
            )
        )
        assert table.read().columns == ["id", "code1", "a.b", "partition_time"]
        assert_rows_equal(
            table.read(), [(1, "a", None, FIRST)] * 2 + [(7, None, 0.5, SECOND)]
        )

    def test_initially_non_nullable_column_accepts_nulls(self, spark, warehouse):
        table = warehouse.hourly("required")
        table.load(spark.range(1).withColumn("partition_time", lit(FIRST)))
        table.load(create_df(spark, "id bigint, partition_time string", (None, SECOND)))
        assert_rows_equal(table.read().filter("id IS NULL"), [(None, SECOND)])

    def test_rejects_type_change_before_modifying_table(self, spark, table):
        files_before = list_data_files(table.folder)
        batch_df = create_df(
            spark, "id double, added int, partition_time string", (1.0, 1, THIRD)
        )
        with pytest.raises(
            SchemaConflict, match="id is stored as bigint but delivered as double"
        ):
            table.load(batch_df, [SECOND, THIRD])
        assert list_data_files(table.folder) == files_before
        assert_rows_equal(table.read(), ROWS)

    def test_failed_load_leaves_table_unchanged(self, spark, table):
        batch_df = with_failing_partition(
            create_df(spark, "id bigint, added int", (5, 5))
        )
        with pytest.raises(PySparkException, match="made-up fault"):
            table.load(batch_df.withColumn("partition_time", lit(SECOND)), [SECOND])
        assert_rows_equal(table.read(), ROWS)

    @pytest.mark.parametrize("write", ["load", "extend"])
    def test_task_retries_do_not_duplicate_rows(self, spark, table, write):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of an executor")

        batch_df = spark.range(6, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )
        getattr(table, write)(
            batch_df.withColumn("partition_time", lit(THIRD)), [THIRD]
        )
        assert_rows_equal(
            table.read(), ROWS + [(row_id, None, THIRD) for row_id in range(6)]
        )

    def test_reattach_restores_all_partitions_and_columns(
        self, spark, warehouse, table
    ):
        table.load(
            create_df(spark, "added int, partition_time string", (3, "0999010100"))
        )
        schema = table.read().schema
        stored_rows = table.read().collect()
        files_before = list_data_files(table.folder)
        spark.sql(f"DROP DATABASE {warehouse.dataset} CASCADE")

        assert Warehouse(spark, warehouse.root.path, warehouse.dataset).attach() == [
            table.name
        ]
        assert spark.table(table.name).schema == schema
        assert_rows_equal(spark.table(table.name), stored_rows)
        assert list_data_files(table.folder) == files_before
        table.load(create_df(spark, TABLE_SCHEMA, (5, "new", THIRD)))
        assert_rows_equal(table.read(), [*stored_rows, (5, "new", None, THIRD)])

    def test_rejects_type_change_after_catalog_loss(self, spark, table):
        table.detach()
        with pytest.raises(SchemaConflict):
            table.load(create_df(spark, "code1 int, partition_time string", (1, THIRD)))

    def test_read_before_first_load_raises(self, warehouse):
        with pytest.raises(FileNotFoundError, match="nothing has been stored"):
            warehouse.hourly("facts").read()


class TestReplacedTable:
    def test_rows_and_schema_are_replaced(self, spark, warehouse, rows):
        table = warehouse.replaced("result")
        table.replace(spark.range(3))
        table.replace(rows)
        assert_rows_equal(spark.table(table.name), ROWS)

    def test_replace_can_read_from_target_table(self, spark, warehouse):
        table = warehouse.replaced("result")
        table.replace(spark.range(1, numPartitions=1))
        for _ in range(3):
            table.replace(table.read().selectExpr("id + 1 AS id"))
        assert_rows_equal(table.read(), [(3,)])
        assert len(list_data_files(table.folder)) == 2

    def test_failed_replace_preserves_last_version_across_restart(
        self, spark, warehouse
    ):
        table = warehouse.replaced("result")
        table.replace(spark.range(5))
        table.replace(spark.range(1))
        for _ in range(2):
            with pytest.raises(PySparkException, match="made-up fault"):
                table.replace(with_failing_partition(spark.range(9)))
            assert_rows_equal(spark.table(table.name), [(0,)])
        table.detach()
        assert_rows_equal(table.read(), [(0,)])


class TestBatchedTable:
    def test_micro_batch_replay_is_idempotent(self, warehouse, rows):
        table = warehouse.batched("events")
        for batch_id in (0, 1, 1):
            table.add(rows, batch_id)
        expected = [
            (*row[:-1], batch_id, row[-1]) for row in ROWS for batch_id in (0, 1)
        ]
        assert_rows_equal(table.read(), expected)
        schema = table.read().schema
        table.detach()
        assert table.read().schema == schema
        assert_rows_equal(table.read(), expected)


def test_index_ignores_uncommitted_files_from_crashed_append(spark, warehouse):
    index = warehouse.index("ids")
    index.define(spark.range(1).schema, buckets=2)
    for start in (0, 1):
        # Simulate a file left by a writer that crashed before committing.
        orphan_dir = index.folder.below(
            f"_temporary/0/task_202403010000_000{start}_m_000000"
        )
        orphan_dir.write_text("part-00000-crashed_00000.c000.parquet")
        index.append(spark.range(start, start + 1))
        assert_rows_equal(index.read(), spark.range(start + 1))
    assert not index.folder.find("*crashed*")


class TestSessionsTakingTurns:
    """Simulate two sessions with two catalog entries that share a storage location."""

    @pytest.fixture
    def other(self, spark, warehouse):
        return Warehouse(spark, warehouse.root, f"{warehouse.dataset}_other")

    def test_failed_write_preserves_result_from_other_session(
        self, spark, warehouse, other
    ):
        warehouse.replaced("result").replace(spark.range(1, 2))
        other.replaced("result").replace(spark.range(2, 3))
        with pytest.raises(PySparkException, match="made-up fault"):
            warehouse.replaced("result").replace(with_failing_partition(spark.range(9)))
        for reader in (
            warehouse,
            other,
            Warehouse(spark, warehouse.root, f"{other.dataset}_new"),
        ):
            assert_rows_equal(reader.replaced("result").read(), [(2,)])

    def test_detects_schema_change_at_same_location(self, spark, warehouse, other):
        warehouse.replaced("result").replace(spark.range(1))
        for _ in range(2):
            other.replaced("result").replace(create_df(spark, "name string", ("new",)))
        assert_rows_equal(warehouse.replaced("result").read(), [("new",)])

    def test_detects_partition_and_column_changes_from_other_session(
        self, spark, warehouse, other
    ):
        schema = "id bigint, partition_time string"
        warehouse.hourly("sales").load(
            create_df(spark, schema, (1, FIRST), (2, SECOND))
        )
        other.hourly("sales").load(
            create_df(spark, f"note string, {schema}", ("new", 3, THIRD))
        )
        other.hourly("sales").expire(FIRST)
        assert warehouse.hourly("sales").hours() == [SECOND, THIRD]
        assert_rows_equal(
            warehouse.hourly("sales").read(), [(2, None, SECOND), (3, "new", THIRD)]
        )


class TestWarehouse:
    def test_root_path_supports_special_characters(
        self, spark, tmp_path, warehouse, rows
    ):
        custom_warehouse = Warehouse(
            spark, str(tmp_path / "it's 100% odd"), warehouse.dataset
        )
        for _ in range(2):
            custom_warehouse.hourly("facts").load(rows)
            custom_warehouse.replaced("result").replace(
                custom_warehouse.hourly("facts").read()
            )
        assert_rows_equal(custom_warehouse.replaced("result").read(), ROWS)

    def test_rejects_table_name_registered_elsewhere(
        self, spark, tmp_path, warehouse, table, rows
    ):
        other_warehouse = Warehouse(
            spark, str(tmp_path / "elsewhere"), warehouse.dataset
        )
        with pytest.raises(ValueError, match="belongs to"):
            other_warehouse.hourly("facts").load(rows)
        with pytest.raises(ValueError, match="belongs to"):
            warehouse.replaced("facts").replace(spark.range(1))
        assert_rows_equal(table.read(), ROWS)
