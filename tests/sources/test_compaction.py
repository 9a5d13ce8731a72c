"""Tests for compacting the partitions and files of a streaming sink table."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from starloom.plans.retention import expire_hours, list_obsolete_folders
from starloom.sources import batched
from starloom.sources.batched import BatchedTable
from starloom.sources.folders import Folder
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, SECOND, list_data_files, create_df, settings
from tests.shop import SALES_SCHEMA

ROWS = [(1, None, 1.0, FIRST), (1, None, 1.0, FIRST), (2, 2, None, SECOND)]


def streamed(num_batches):
    return [(*row, batch_id) for batch_id in range(num_batches) for row in ROWS]


def stored(table):
    return table.read().select("id", "id_1", "metric_1", "partition_time", "batch_id")


@pytest.fixture
def table(spark, warehouse):
    sales = warehouse.batched("sales")
    for batch_id in range(2):
        sales.add(create_df(spark, SALES_SCHEMA, *ROWS), batch_id)
    return sales


def test_stream_resumes_from_last_batch_after_compaction(spark, warehouse, table):
    assert table.compact() == [FIRST, SECOND]
    assert list(map(len, table.file_sizes().values())) == [1, 1]
    files = list_data_files(table.folder)
    assert table.compact() == [] and list_data_files(table.folder) == files
    assert len(list_obsolete_folders(warehouse, "sales")) == 4
    for batch_id in (1, 2):
        table.add(create_df(spark, SALES_SCHEMA, *ROWS), batch_id)
    assert spark.table(table.name).count() == len(streamed(3))
    assert_rows_equal(stored(table), streamed(3))


@pytest.mark.parametrize("step", [(Folder, "write_text"), (BatchedTable, "_switch")])
def test_failed_compaction_leaves_rows_unchanged(table, monkeypatch, step):
    def fail(*_):
        raise OSError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(*step, fail)
        table.compact()
    assert_rows_equal(stored(table), streamed(2))
    table.compact()
    assert_rows_equal(stored(table), streamed(2))


def test_hour_exceeding_target_size_compacts_to_multiple_files(spark, warehouse):
    table = warehouse.batched("large")
    target_bytes = 200_000
    for batch_id, row_count in enumerate([60_000] + [1] * 6):
        ids_df = spark.range(row_count).select(xxhash64("id").alias("id"))
        batch_df = ids_df.withColumn("partition_time", lit(FIRST))
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "5000"}):
            table.add(batch_df, batch_id)
    assert table.compact(target_bytes=target_bytes) == [FIRST]
    assert [
        target_bytes / 2 < size < target_bytes for size in table.file_sizes()[FIRST]
    ] == [True] * 3
    assert table.read().count() == 60_006


def test_partition_count_per_hour_stays_bounded_across_batches(spark, table):
    for batch_id in range(2, 20):
        table.add(create_df(spark, SALES_SCHEMA, *ROWS), batch_id)
        assert spark.sql(f"SHOW PARTITIONS {table.name}").count() <= 2 * 8
    assert_rows_equal(stored(table), streamed(20))


def test_late_data_does_not_restore_expired_hour(spark, warehouse, table):
    assert expire_hours(warehouse, "sales", SECOND, keep_hours=0) == [FIRST]
    table.add(create_df(spark, SALES_SCHEMA, *ROWS), 2)
    for _ in range(2):
        assert table.hours() == [SECOND]
        assert_rows_equal(stored(table), [row for row in streamed(3) if SECOND in row])
        table.detach()


def test_large_hours_are_compacted_without_sorting(spark, table, monkeypatch):
    written_dfs = []
    original_write = batched.overwrite_partitions

    def write_spy(df, *args):
        written_dfs.append(df)
        original_write(df, *args)

    monkeypatch.setattr(batched, "_SMALL_HOUR_BYTES", 0, raising=False)
    monkeypatch.setattr(batched, "overwrite_partitions", write_spy)
    assert table.compact() == [FIRST, SECOND]
    statement = f"EXPLAIN INSERT INTO {table.name} BY NAME SELECT * FROM {{rows}}"
    plans = [spark.sql(statement, rows=df).first()[0] for df in written_dfs]
    assert plans and all("WriteFiles" in plan and "Sort" not in plan for plan in plans)
    assert_rows_equal(stored(table), streamed(2))
