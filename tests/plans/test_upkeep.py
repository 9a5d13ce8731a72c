"""Tests for quarantine tables, retention, upserts and reports."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starloom import SchemaConflict, Warehouse
from starloom.plans.ingest import ingest, load_repaired, load_validated, try_load_hours
from starloom.plans.reports import report_orders, split_by_days
from starloom.plans.retention import expire_hours, list_obsolete_folders
from starloom.plans.upserts import upsert_members, upsert_orders, assign_partitions
from starloom.sources.folders import Folder
from tests.compare import assert_rows_equal
from tests.helpers import (
    FIRST,
    SECOND,
    list_data_files,
    with_failing_partition,
    get_final_plan,
    create_df,
    settings,
)
from tests.shop import SALES_SCHEMA, make_shop_tables

DOCUMENT_SCHEMA = "doc_id bigint, received_at timestamp_ntz, payload string"


class TestQuarantine:
    def test_valid_rerun_clears_its_quarantine_partition(self, spark, warehouse):
        dirty_rows = [(1, None, 5.0, FIRST), (2, 1, 0.5, FIRST), (3, 1, 5.0, FIRST)]
        duplicate_rows = [(1, 1, 5.0, SECOND)] * 2
        load_validated(
            warehouse,
            "sales",
            create_df(spark, SALES_SCHEMA, *dirty_rows, *duplicate_rows),
            [FIRST, SECOND],
        )
        quarantine = warehouse.hourly("sales_quarantine")
        assert sorted(row.verdict for row in quarantine.read().collect()) == [
            "bad_metric",
            "null_key",
            "repeated_id",
            "repeated_id",
        ]
        load_validated(
            warehouse,
            "sales",
            create_df(spark, SALES_SCHEMA, (1, 1, None, FIRST)),
            [FIRST],
        )
        assert_rows_equal(warehouse.hourly("sales").read(), [(1, 1, None, FIRST)])
        assert_rows_equal(quarantine.read().drop("verdict"), duplicate_rows)

    def test_unparseable_numbers_are_quarantined_as_raw_strings(self, spark, warehouse):
        warehouse.hourly("sales").load(make_shop_tables(spark)["sales"])
        # Simulate a faulty export that writes metrics as strings.
        raw_rows = [(1, 1, " -1.5 ", FIRST), (2, 1, None, FIRST), (3, 1, "1,5", SECOND)]
        batch_df = create_df(spark, SALES_SCHEMA.replace("double", "string"), *raw_rows)
        load_repaired(warehouse, "sales", batch_df, [FIRST, SECOND])
        assert_rows_equal(
            warehouse.hourly("sales").read(), [(1, 1, -1.5, FIRST), (2, 1, None, FIRST)]
        )
        assert_rows_equal(warehouse.hourly("sales_quarantine").read(), raw_rows[2:])

    def test_repair_rejects_other_type_changes(self, spark, warehouse):
        warehouse.hourly("sales").load(make_shop_tables(spark)["sales"])
        batch_df = create_df(
            spark,
            "id double, metric_1 string, partition_time string",
            (1.5, "?", FIRST),
        )
        with pytest.raises(SchemaConflict):
            load_repaired(warehouse, "sales", batch_df, [FIRST])
        assert not warehouse.hourly("sales_quarantine").attach()

    def test_try_load_hours_reports_loaded_or_rejected(self, spark, warehouse):
        table = warehouse.hourly("sales")
        sales_df = make_shop_tables(spark)["sales"]
        assert_rows_equal(
            try_load_hours(table, sales_df, [FIRST]), [(FIRST, "loaded", None)]
        )
        incompatible_df = sales_df.withColumn("id_1", col("id_1").cast("int"))
        assert_rows_equal(
            try_load_hours(table, incompatible_df, [SECOND]),
            [(SECOND, "rejected", "id_1")],
        )
        assert table.hours() == [FIRST]


class TestRetention:
    NEWEST = "2024030301"

    def test_deletes_expired_scratch_files_and_retains_cutoff_hour(self, spark):
        warehouse = Warehouse.scratch(spark)
        ingest(warehouse, "sales", make_shop_tables(spark)["sales"], [FIRST, SECOND])
        retained_files = {
            path
            for path in list_data_files(warehouse.root)
            if SECOND in path.parent.name
        }
        assert expire_hours(warehouse, "sales", self.NEWEST, 48) == [FIRST]
        assert expire_hours(warehouse, "sales", self.NEWEST, 48) == []
        assert list_data_files(warehouse.root) == retained_files
        assert list_obsolete_folders(warehouse, "sales") == []

    def test_expired_caller_owned_files_are_listed_as_obsolete_and_not_read(
        self, spark, warehouse
    ):
        sales_df = make_shop_tables(spark)["sales"]
        table = warehouse.hourly("sales")
        ingest(warehouse, "sales", sales_df, [FIRST, SECOND])
        files = list_data_files(warehouse.root)
        assert expire_hours(warehouse, "sales", self.NEWEST, 48) == [FIRST]
        assert expire_hours(warehouse, "sales", self.NEWEST, 48) == []
        assert list_data_files(warehouse.root) == files
        assert len(list_obsolete_folders(warehouse, "sales")) == 2
        assert (
            warehouse.landing.table("sales").read().count() == table.read().count() == 1
        )
        table.detach()
        assert table.hours() == [SECOND]

        ingest(warehouse, "sales", sales_df, [FIRST])
        assert_rows_equal(table.read(), sales_df)
        assert list_obsolete_folders(warehouse, "sales") == []


class TestMerges:
    DAYS = {
        "2024030100": (1, datetime(2024, 3, 1), '{"a": 1, "b": 1}'),
        "2024030200": (2, datetime(2024, 3, 2), '{"c": 2}'),
        "2024030300": (3, datetime(2024, 3, 3), '{"a": 3, "d": 3}'),
    }
    LATEST = [
        ("a", 3.0, 3, datetime(2024, 3, 3), datetime(2024, 3, 1)),
        ("b", 1.0, 1, datetime(2024, 3, 1), datetime(2024, 3, 1)),
        ("c", 2.0, 2, datetime(2024, 3, 2), datetime(2024, 3, 2)),
        ("d", 3.0, 3, datetime(2024, 3, 3), datetime(2024, 3, 3)),
    ]

    def merge(self, warehouse, *days):
        documents_df = create_df(
            warehouse.spark, DOCUMENT_SCHEMA, *map(self.DAYS.get, days)
        )
        return upsert_orders(warehouse, "amounts", documents_df)

    def test_upsert_does_not_rewrite_unaffected_partitions(self, warehouse):
        first_day, second_day, third_day = self.DAYS
        table = self.merge(warehouse, first_day, second_day)
        second_day_files = list_data_files(table.files.folder(second_day))
        self.merge(warehouse, third_day)
        assert list_data_files(table.files.folder(second_day)) == second_day_files
        assert_rows_equal(table.read().drop("partition_time"), self.LATEST)

    def test_upsert_is_order_independent_and_idempotent(self, warehouse):
        for day in [*reversed(self.DAYS), max(self.DAYS)]:
            table = self.merge(warehouse, day)
        assert_rows_equal(table.read().drop("partition_time"), self.LATEST)
        assert warehouse.index("amounts_homes").read().count() == len(self.LATEST)

    def test_partition_lookup_does_not_shuffle_bucketed_index(self, spark, warehouse):
        self.merge(warehouse, FIRST)
        partition_index = warehouse.index("amounts_homes")
        partition_index.detach()
        daily_df = create_df(spark, "order_id string, day string", ("a", SECOND))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan = get_final_plan(assign_partitions(daily_df, partition_index))
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1

    def test_upsert_failure_after_write_leaves_table_unchanged(
        self, warehouse, monkeypatch
    ):
        def fail(*_):
            raise OSError("made-up fault")

        first_day, second_day, third_day = self.DAYS
        table = self.merge(warehouse, first_day, second_day)
        rows_before = table.read().collect()
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up fault"
        ):
            patch.setattr(Folder, "write_text", fail)
            self.merge(warehouse, third_day)
        assert_rows_equal(table.read(), rows_before)
        assert_rows_equal(
            self.merge(warehouse, third_day).read().drop("partition_time"), self.LATEST
        )

    def test_upsert_failure_during_parsing_leaves_table_unchanged(
        self, spark, warehouse
    ):
        table = self.merge(warehouse, FIRST)
        rows_before = table.read().collect()
        documents_df = with_failing_partition(spark.range(1)).selectExpr(
            "id AS doc_id",
            "timestamp_ntz '2024-03-05' AS received_at",
            """'{"a": 9}' AS payload""",
        )
        with pytest.raises(PySparkException, match="made-up fault"):
            upsert_orders(warehouse, "amounts", documents_df)
        assert_rows_equal(table.read(), rows_before)

    def test_failed_member_upsert_leaves_table_unchanged(self, spark, warehouse):
        table = warehouse.replaced("current")
        shops_df = make_shop_tables(spark)["shops"]
        rows_before = upsert_members(table, shops_df).collect()
        with pytest.raises(PySparkException, match="made-up fault"):
            upsert_members(table, with_failing_partition(shops_df))
        assert_rows_equal(table.read(), rows_before)


class TestReports:
    # The second payload is intentionally truncated.
    ROWS = [
        (1, datetime(2024, 3, 1), '{"a": 1.5}'),
        (2, datetime(2024, 3, 2), '{"a": 1'),
        (3, None, None),
    ]

    def test_prints_total_and_quarantines_invalid_documents(
        self, spark, warehouse, capsys
    ):
        report_orders(
            warehouse, "report", create_df(spark, DOCUMENT_SCHEMA, *self.ROWS)
        )
        assert capsys.readouterr().out == "Total order value is: 1.50\n"
        assert_rows_equal(
            warehouse.replaced("report_quarantine").read(),
            [(*self.ROWS[1], "malformed"), (*self.ROWS[2], "missing")],
        )

    def test_strict_report_writes_nothing_on_invalid_document(self, spark, warehouse):
        with pytest.raises(PySparkException, match="bad order document"):
            report_orders(
                warehouse,
                "report",
                create_df(spark, DOCUMENT_SCHEMA, *self.ROWS),
                strict=True,
            )
        assert not warehouse.replaced("report").attach()

    def test_split_days_are_configurable(self, spark, warehouse):
        documents_df = create_df(spark, DOCUMENT_SCHEMA, *self.ROWS)
        split_by_days(
            warehouse, "docs", documents_df, "received_at", days=["thursday", "friday"]
        )
        assert_rows_equal(warehouse.replaced("docs_weekend").read(), self.ROWS[:1])
        assert_rows_equal(warehouse.replaced("docs_weekday").read(), self.ROWS[1:2])
