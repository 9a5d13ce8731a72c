"""Streaming tests for late data, restarts and micro-batch replay after a crash."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from starloom.operators.snapshots import get_snapshot
from starloom.operators.star import star_join
from starloom.plans.backlog import get_rejections_table, get_run_status_table
from starloom.plans.history import get_history_table
from starloom.plans.retention import expire_hours
from starloom.plans.star_run import build_dimensions, run_hour
from starloom.streaming import files, star
from starloom.streaming.files import (
    FileStreamSource,
    read_parquet_stream,
    run_available_now,
)
from starloom.streaming.loads import append_rows, replace_hours
from starloom.streaming.orders import maintain_window_totals
from starloom.streaming.routing import route_to_branches
from starloom.streaming.star import (
    join_streams,
    run_on_landing,
    maintain_running_totals,
)
from tests.compare import assert_rows_equal
from tests.helpers import (
    FIRST,
    SECOND,
    THIRD,
    list_data_files,
    create_df,
    get_local_path,
)
from tests.shop import CONFIG, SALES_SCHEMA, SHOPS_SCHEMA, make_shop_tables


class StreamInputFolder:
    """An input folder for test Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, path, columns):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.columns = columns
        self.stream = read_parquet_stream(spark, self.path, columns)

    def put(self, *rows):
        create_df(self.spark, self.columns, *rows).write.mode("append").parquet(
            self.path
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda name, columns: StreamInputFolder(spark, tmp_path / name, columns)


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a runner that crashes a stream between a batch's writes and commit, then resumes."""

    @contextmanager
    def crash_before_commit(batch_df):
        yield batch_df
        raise RuntimeError("made-up crash")

    def run(writer):
        with monkeypatch.context() as patch:
            patch.setattr(files, "cached", crash_before_commit)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_available_now(writer)
        run_available_now(writer)

    return run


def test_multi_file_table_streams_in_place_in_multiple_batches(
    spark, warehouse, tmp_path
):
    rows = [(n, 1, 1.0, hour) for n in range(3) for hour in (FIRST, SECOND)]
    writer = create_df(spark, SALES_SCHEMA, *rows).write.option("maxRecordsPerFile", 1)
    writer.partitionBy("partition_time").parquet(str(tmp_path / "sales.parquet"))
    source = FileStreamSource(spark, str(tmp_path))
    batches = []

    def collect_batch(batch_df, _):
        batches.append(batch_df.collect())

    source.run(
        files.for_each_batch(source.stream("sales"), warehouse, "noted", collect_batch)
    )
    assert len(batches) >= 3
    assert_rows_equal(sum(batches, []), rows)


def test_star_job_runs_on_streamed_facts(spark, warehouse, inbox):
    sales = inbox("sales", SALES_SCHEMA)
    sales.put((1, 1, 1.0, FIRST), (2, 1, 2.0, FIRST), (1, 1, 9.0, SECOND))
    run_available_now(append_rows(warehouse, "sales", sales.stream))
    run_hour(warehouse, CONFIG, FIRST, {"shops": make_shop_tables(spark)["shops"]})
    assert_rows_equal(warehouse.replaced("by_shop").read(), [("old", 3.0)])
    assert warehouse.replaced("wide_table").read().columns == [
        "id",
        "id_1",
        "metric_1",
        "shop",
    ]


def test_append_recovers_from_commit_log_and_catalog_loss(warehouse, inbox):
    sales = inbox("sales", SALES_SCHEMA)
    table = warehouse.batched("sales")
    early_row = (1, 1, 1.0, SECOND)
    late_row = (1, None, None, FIRST)
    sales.put(early_row, early_row)
    run_available_now(append_rows(warehouse, "sales", sales.stream))
    for commit in get_local_path(warehouse.progress("sales") / "commits").iterdir():
        commit.unlink()
    sales.put(late_row)
    for _ in range(2):
        run_available_now(append_rows(warehouse, "sales", sales.stream))
    assert_rows_equal(table.read().drop("batch_id"), [early_row, early_row, late_row])
    table.detach()
    assert_rows_equal(table.read([FIRST]).drop("batch_id"), [late_row])


def test_reruns_overwrite_append_or_skip_by_rerun_id(
    spark, warehouse, inbox, crash_and_resume
):
    table = warehouse.hourly("sales")
    reruns = inbox("reruns", f"{SALES_SCHEMA}, rerun_id bigint")
    table.load(make_shop_tables(spark)["sales"])
    second_hour_files = list_data_files(table.files.folder(SECOND))
    writer = replace_hours(warehouse, "sales", reruns.stream)

    def read_sales():
        return table.read().select("id", "partition_time", "rerun_id")

    reruns.put((7, 1, 1.0, FIRST, 2), (8, 1, 1.0, FIRST, 1))
    crash_and_resume(writer)
    assert_rows_equal(read_sales(), [(7, FIRST, 2), (1, SECOND, None)])

    files_before = list_data_files(table.folder)
    reruns.put((7, 1, 1.0, FIRST, 2))
    run_available_now(writer)
    assert files_before < list_data_files(table.folder)
    reruns.put((7, 1, 1.0, FIRST, 2))
    crash_and_resume(writer)
    reruns.put((8, 1, 1.0, FIRST, 1))
    run_available_now(writer)
    assert_rows_equal(read_sales(), [(7, FIRST, 2)] * 3 + [(1, SECOND, None)])

    reruns.put((9, 1, 1.0, FIRST, 3))
    run_available_now(writer)
    assert_rows_equal(read_sales(), [(9, FIRST, 3), (1, SECOND, None)])
    assert list_data_files(table.files.folder(SECOND)) == second_hour_files


def test_totals_include_late_facts_and_new_snapshots(
    spark, warehouse, inbox, crash_and_resume
):
    sales = inbox("sales", SALES_SCHEMA)
    shops = warehouse.hourly("shops")
    shops.load(make_shop_tables(spark)["shops"], [FIRST])

    def load_dims():
        return build_dimensions(CONFIG, {"shops": shops.read()})

    writer = maintain_running_totals(
        warehouse, "totals", sales.stream, load_dims, ["shop.code1"]
    )
    sales.put((1, 1, 1.0, FIRST), (2, 2, None, FIRST))
    run_available_now(writer)
    shops.load(make_shop_tables(spark)["shops"], [SECOND])
    sales.put((1, 1, 40.0, SECOND), (1, 1, 1.0, FIRST))
    crash_and_resume(writer)
    assert_rows_equal(
        warehouse.merged("totals").read(),
        [("old", 2, 2.0, FIRST), ("two", 1, None, FIRST), ("new", 1, 40.0, SECOND)],
    )

    assert expire_hours(warehouse, "totals", SECOND, keep_hours=0) == [FIRST]
    warehouse.merged("totals").detach()
    for _ in range(2):
        sales.put((1, 1, 1.0, SECOND), (1, 1, 1.0, FIRST))
        run_available_now(writer)
    assert_rows_equal(warehouse.merged("totals").read(), [("new", 3, 42.0, SECOND)])
    assert len(warehouse.merged("totals").files.folder(SECOND).find()) == 2


def test_new_dimension_row_rejoins_only_matching_facts(warehouse, inbox, monkeypatch):
    sales = inbox("sales", SALES_SCHEMA)
    shops = inbox("shops", SHOPS_SCHEMA)
    fact_counts = []

    def join_spy(facts, dimensions):
        fact_counts.append(facts.count())
        return star_join(facts, dimensions)

    monkeypatch.setattr(star, "star_join", join_spy)
    writer = join_streams(
        warehouse, CONFIG, {"sales": sales.stream, "shops": shops.stream}
    )
    sales.put(*((n, n % 10, 1.0, FIRST) for n in range(100)))
    for shop_id in (1, 99, 2):
        shops.put((shop_id, "code", FIRST))
        run_available_now(writer)
    assert fact_counts == [100, 0, 10]


def test_stream_join_emits_row_after_both_sides_arrive(
    warehouse, inbox, crash_and_resume
):
    sales = inbox("sales", SALES_SCHEMA)
    shops = inbox("shops", SHOPS_SCHEMA)
    writer = join_streams(
        warehouse, CONFIG, {"sales": sales.stream, "shops": shops.stream}
    )

    def read_joined():
        return warehouse.batched("wide_table").read().select("id", "shop.code1")

    sales.put((1, 1, 1.0, FIRST), (2, None, 1.0, FIRST))
    shops.put((1, "other hour", SECOND))
    run_available_now(writer)
    assert read_joined().isEmpty()
    shops.put((1, "late", FIRST))
    sales.put((3, 1, 1.0, SECOND))
    run_available_now(writer)
    assert_rows_equal(read_joined(), [(1, "late"), (3, "other hour")])
    shops.put((1, "repeat", FIRST))
    sales.put((4, 1, 1.0, FIRST))
    crash_and_resume(writer)
    assert_rows_equal(
        read_joined(),
        [(1, "late"), (1, "repeat"), (3, "other hour"), (4, "late"), (4, "repeat")],
    )


def test_order_totals_deduplicate_redeliveries(warehouse, inbox, crash_and_resume):
    schema = "doc_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, payload string"
    documents = inbox("documents", schema)
    writer = maintain_window_totals(warehouse, "totals", documents.stream)
    night = datetime(2024, 3, 1, 23, 45)
    morning = datetime(2024, 3, 2, 9)
    deadline = night + timedelta(hours=2)

    documents.put(
        (1, night, night, '{"a": 1}'), (2, morning, night, "{}"), (3, None, night, "{}")
    )
    run_available_now(writer)
    documents.put(
        (1, night, deadline, '{"a": 1}'),
        (1, night, deadline, '{"a":  1, "b": 4}'),
        (4, night, deadline + timedelta(microseconds=1), '{"a": 100}'),
        (5, night, deadline, "[]"),
    )
    crash_and_resume(writer)
    assert expire_hours(warehouse, "totals_documents", "2024030200", keep_hours=0) == [
        FIRST
    ]
    documents.put((6, night, night, '{"late": 1}'))
    run_available_now(writer)
    assert_rows_equal(
        warehouse.merged("totals").read().drop("partition_time"),
        [(datetime(2024, 3, 1, 23, 30), 2, 3, 6.0), (morning, 1, 0, 0.0)],
    )
    assert_rows_equal(
        warehouse.batched("totals_quarantine")
        .read()
        .select("doc_id", "payload", "reason"),
        [
            (3, "{}", "no_created_at"),
            (4, '{"a": 100}', "late"),
            (5, "[]", "not_object"),
        ],
    )


def test_routing_partitions_output_by_branch(spark, warehouse, inbox):
    runs = inbox("runs", "run_id bigint, logical_date timestamp_ntz")
    schema = "day_name string, is_weekday boolean, activity string"
    days_df = create_df(spark, schema, ("friday", True, "a b"))
    runs.put((1, datetime(2024, 3, 1)), (2, datetime(2024, 3, 2)), (3, None))
    run_available_now(route_to_branches(warehouse, "routed", runs.stream, days_df))
    table = warehouse.sink("routed")
    assert table.folder.find("branch=*") == ["branch=weekday", "branch=weekend"]
    assert_rows_equal(
        table.read().select("run_id", "branch", "route"),
        [(1, "weekday", "weekday_activities.a_b"), (2, "weekend", None)],
    )


def test_landing_triggers_run_only_when_hour_is_complete(
    spark, warehouse, crash_and_resume
):
    tables = make_shop_tables(spark)
    watcher = run_on_landing(warehouse, CONFIG)
    current = warehouse.replaced("by_shop")
    history = get_history_table(warehouse, "by_shop")
    warehouse.landing.land("sales", tables["sales"], [FIRST, SECOND])
    run_available_now(watcher)
    assert not current.attach()

    warehouse.landing.land("shops", tables["shops"], [FIRST, SECOND])
    crash_and_resume(watcher)
    assert_rows_equal(current.read(), [("new", 40.0)])
    assert history.read().count() == 3

    second_hour_files = list_data_files(history.files.folder(SECOND))
    warehouse.landing.land(
        "sales", create_df(spark, SALES_SCHEMA, (1, 2, 9.0, FIRST)), [FIRST]
    )
    run_available_now(watcher)
    assert_rows_equal(current.read(), [("two", 9.0)])
    assert_rows_equal(
        history.read(), [("two", 1, 9.0, FIRST), ("new", 1, 40.0, SECOND)]
    )
    assert list_data_files(history.files.folder(SECOND)) == second_hour_files


@pytest.mark.parametrize("one_by_one", [False, True])
def test_current_result_uses_last_landed_hour_regardless_of_batching(
    spark, warehouse, one_by_one
):
    tables = make_shop_tables(spark)
    watcher = run_on_landing(warehouse, CONFIG)
    warehouse.landing.land("shops", tables["shops"], [FIRST, SECOND])
    for hour in (SECOND, FIRST):
        warehouse.landing.land("sales", tables["sales"], [hour])
        if one_by_one or hour == FIRST:
            run_available_now(watcher)
    assert_rows_equal(
        warehouse.replaced("by_shop").read(), [("old", 1.0), ("two", 2.0)]
    )
    assert_rows_equal(
        get_history_table(warehouse, "wide_table")
        .read()
        .select("partition_time", "shop.code1"),
        [(FIRST, "old"), (FIRST, "two"), (SECOND, "new")],
    )


def test_schema_conflict_fails_only_affected_hour_until_corrected(spark, warehouse):
    tables = make_shop_tables(spark)
    watcher = run_on_landing(warehouse, CONFIG)
    invalid_df = tables["sales"].withColumns(
        {"metric_1": lit("n/a"), "note": lit("new")}
    )
    warehouse.landing.land("shops", tables["shops"], [FIRST, SECOND])
    warehouse.landing.land("sales", tables["sales"], [FIRST])
    warehouse.landing.land("sales", invalid_df, [SECOND])
    # Simulate a corrupt input file that is not valid Parquet.
    warehouse.landing.table("shops").folder(THIRD).write_text(
        "part.parquet", "cut off in transit"
    )
    warehouse.landing.announce("shops", [THIRD])
    run_available_now(watcher)
    runs = get_run_status_table(warehouse, CONFIG)
    rejects = get_rejections_table(warehouse, CONFIG)
    unreadable = ("shops", THIRD, None, None, None)
    assert_rows_equal(
        runs.read(), [(FIRST, "done"), (SECOND, "failed"), (THIRD, "failed")]
    )
    assert_rows_equal(
        rejects.read(), [("sales", SECOND, "metric_1", "double", "string"), unreadable]
    )
    assert_rows_equal(
        warehouse.hourly("sales").read(), [(1, 1, 1.0, FIRST), (2, 2, 2.0, FIRST)]
    )
    assert get_history_table(warehouse, "by_shop").hours() == [FIRST]

    warehouse.landing.land("sales", tables["sales"], [SECOND])
    run_available_now(watcher)
    assert_rows_equal(
        runs.read(), [(FIRST, "done"), (SECOND, "done"), (THIRD, "failed")]
    )
    assert_rows_equal(rejects.read(), [unreadable])
    assert_rows_equal(warehouse.replaced("by_shop").read(), [("new", 40.0)])


def test_external_files_are_processed_only_after_notification(spark, warehouse):
    tables = make_shop_tables(spark)
    landing = warehouse.landing
    watcher = run_on_landing(warehouse, CONFIG)
    get_snapshot(tables["shops"], SECOND).write.parquet(
        landing.table("shops").folder(SECOND).path
    )
    landing.land("sales", tables["sales"], [SECOND])
    run_available_now(watcher)
    assert not warehouse.replaced("by_shop").attach()
    landing.announce("shops", [SECOND])
    run_available_now(watcher)
    assert_rows_equal(warehouse.replaced("by_shop").read(), [("new", 40.0)])
