"""Streaming ingestion into hour-partitioned tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.hours import HOUR
from starloom.operators.frames import union_all
from starloom.operators.reruns import (
    RERUN_ID_COLUMN,
    get_latest_reruns,
    filter_rerun_rows,
)
from starloom.operators.snapshots import filter_by_hours
from starloom.sources.tables import BATCH_ID, HourlyTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import for_each_batch


def append_rows(
    warehouse: Warehouse, table: str, stream_df: DataFrame
) -> DataStreamWriter:
    """Append each incoming row exactly once to the hour partition given by its run key.

    Micro-batches are repartitioned by hour to limit the files added per partition. The table can
    be a source for the star job, and ``BatchedTable.compact`` compacts completed hours.
    """
    writer = stream_df.writeStream.foreachBatch(warehouse.batched(table).add)
    return writer.option("checkpointLocation", warehouse.progress(table).path)


def replace_hours(
    warehouse: Warehouse, table: str, reruns_df: DataFrame
) -> DataStreamWriter:
    """Maintain a table in which each hour holds exactly the rows of the latest rerun received.

    A rerun may span micro-batches, and rows from different reruns may arrive out of order. The
    columns ``rerun_id`` and ``batch_id`` are added to the table.
    """
    return for_each_batch(
        reruns_df, warehouse, table, partial(merge_reruns, warehouse.hourly(table))
    )


def merge_reruns(table: HourlyTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of rerun rows into the affected hour partitions.

    A newer rerun overwrites its partition. Additional rows from the stored rerun are appended
    without rewriting existing ones, and rows from older reruns are ignored. If the micro-batch
    is replayed, the partition is rewritten without the rows from its previous attempt.
    """
    incoming_reruns = get_latest_reruns(batch)
    if not incoming_reruns:
        return
    batch = batch.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
    existing_df = batch.limit(0)
    if table.attach():
        existing_df = union_all(
            [filter_by_hours(table.read(), incoming_reruns), existing_df]
        )
    is_prior_attempt = col(BATCH_ID).eqNullSafe(batch_id)

    to_overwrite = dict(incoming_reruns)
    to_append = {}
    hour_states_df = (
        existing_df.dropna(subset=RERUN_ID_COLUMN)
        .groupBy(HOUR)
        .agg(F.max(RERUN_ID_COLUMN), bool_or(is_prior_attempt))
    )
    for hour, stored_rerun_id, is_replay in hour_states_df.collect():
        if stored_rerun_id > incoming_reruns[hour]:
            del to_overwrite[hour]
        elif stored_rerun_id == incoming_reruns[hour] and not is_replay:
            to_append[hour] = to_overwrite.pop(hour)

    if to_overwrite:
        candidates_df = union_all(
            [existing_df.filter(~is_prior_attempt), table.conform(batch)]
        )
        table.load(filter_rerun_rows(candidates_df, to_overwrite), sorted(to_overwrite))
    if to_append:
        table.extend(filter_rerun_rows(batch, to_append), sorted(to_append))
