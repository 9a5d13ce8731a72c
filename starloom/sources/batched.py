"""Tables appended to by streaming micro-batches, with small-file compaction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starloom.execution import MAX_CONCURRENT_JOINS, run_concurrently
from starloom.functions.hours import HOUR, is_hour_in
from starloom.operators.snapshots import filter_by_hours, build_hour_lookup
from starloom.sources.hour_folders import rebalance_by_hour, overwrite_partitions
from starloom.sources.schemas import conform
from starloom.sources.tables import BATCH_ID, AccumulatedTable, hour_path

TARGET_FILE_BYTES = 128 * 2**20

_PART = "batches"
_MERGED_MARK = "_MERGED"
_PARTS_PER_LEVEL = 8

# A multi-hour write sorts each task's rows in memory, so only small hours are written together.
_SMALL_HOUR_BYTES = 8 * 2**20


class _BatchSegment(NamedTuple):
    """A folder containing one hour's rows from micro-batches ``first`` through ``last``.

    ``level`` is 0 for a single micro-batch and increases with each compaction.
    """

    hour: str
    first: int
    last: int
    level: int

    @classmethod
    def at(cls, path: str) -> _BatchSegment:
        hour, name = (component.partition("=")[2] for component in path.split("/")[:2])
        return cls(hour, *map(int, name.split("-")))

    @classmethod
    def covering(cls, segments: Sequence[_BatchSegment]) -> _BatchSegment:
        return segments[0]._replace(
            last=segments[-1].last, level=max(segment.level for segment in segments) + 1
        )

    def name(self) -> str:
        return f"{self.first}-{self.last}-{self.level}"

    def path(self) -> str:
        return f"{hour_path(self.hour)}/{_PART}={self.name()}"


class BatchedTable(AccumulatedTable):
    """A table partitioned by hour and micro-batch, with the micro-batch id in ``batch_id``.

    Writes are idempotent: a micro-batch replayed after a crash overwrites its own segments, which
    turns Spark's at-least-once calls into exactly-once output. A compacted segment becomes visible
    only once it is marked complete, and then supersedes the segments it covers. ``read`` therefore
    returns each row once, even if compaction or the stream was interrupted.
    """

    partition_columns = (HOUR, _PART)

    def add(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Write a micro-batch, skipping expired hours, and return the hours that received rows.

        An hour's segments are compacted once eight share a level, so both the segment count and
        write amplification grow only logarithmically with the number of batches.
        """
        return self.add_slices([(rows, None)], batch_id)

    def add_slices(
        self, slices: Sequence[tuple[DataFrame, Sequence[str] | None]], batch_id: int
    ) -> list[str]:
        """Like ``add``, for a micro-batch split into ``(rows, hours)`` slices.

        Slices must have the same columns and disjoint hours. A single slice may omit its hours.
        """
        batch_id_col = lit(batch_id).cast("bigint")
        segment_name = _BatchSegment("", batch_id, batch_id, 0).name()
        schema = self.conform(slices[0][0].withColumn(BATCH_ID, batch_id_col)).schema
        is_unexpired = ~is_hour_in(self.expired_hours())

        def write_slice(rows: DataFrame, hours: Sequence[str] | None) -> None:
            rows = conform(
                rows.withColumn(BATCH_ID, batch_id_col), schema, self.name
            ).filter(is_unexpired)
            if len(slices) == 1:
                rows = rows.hint("rebalance", HOUR)
            else:
                rows = rebalance_by_hour(filter_by_hours(rows, hours), hours)
            overwrite_partitions(
                rows.withColumn(_PART, lit(segment_name)), self.folder, HOUR, _PART
            )

        run_concurrently(
            self.spark,
            lambda batch_slice: write_slice(*batch_slice),
            slices,
            MAX_CONCURRENT_JOINS,
        )
        hours = [
            _BatchSegment.at(path).hour
            for path in self.folder.find(f"{HOUR}=*/{_PART}={segment_name}")
        ]
        live_segments = self._parts(hours).values()
        self._register(
            schema,
            (
                segments[-1].path()
                for segments in live_segments
                if not segments[-1].level
            ),
        )
        while compaction_groups := _find_compaction_groups(live_segments):
            self._merge(compaction_groups, TARGET_FILE_BYTES)
            live_segments = self._parts(hours).values()
        return hours

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows. If ``hours`` is given, list and read only those partitions."""
        if hours is None or not self.attach():
            return super().read()
        return self._rows(
            [
                segment
                for segments in self._parts(hours).values()
                for segment in segments
            ]
        )

    def file_sizes(self, hours: Sequence[str] | None = None) -> dict[str, list[int]]:
        """Return the sizes in bytes of each hour's live data files."""
        return {
            hour: self._sizes(segments) for hour, segments in self._parts(hours).items()
        }

    def compact(
        self, hours: Sequence[str] | None = None, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact hours into files of about ``target_bytes`` and return the hours rewritten.

        An hour is compacted if it has more than ``1 + 4 * total_bytes // target_bytes`` files.
        """

        def is_fragmented(segments: list[_BatchSegment]) -> bool:
            sizes = self._sizes(segments)
            return len(sizes) > 1 + 4 * sum(sizes) // target_bytes

        self.attach()
        compacted_hours = set()
        # Tiny files shrink so much when compacted that another pass may reduce the count further.
        while fragmented_groups := list(
            filter(is_fragmented, self._parts(hours).values())
        ):
            self._merge(fragmented_groups, target_bytes)
            hours = [segments[0].hour for segments in fragmented_groups]
            compacted_hours.update(hours)
        return sorted(compacted_hours)

    def unused_folders(self) -> list[str]:
        """Return the paths of expired hours and of segments superseded by compaction."""
        live_paths = set(self._live_partitions())
        live_hours = set(self.hours())
        paths = self.folder.find(f"{HOUR}=*/{_PART}=*")
        superseded = (
            path
            for path in paths
            if path not in live_paths and _BatchSegment.at(path).hour in live_hours
        )
        return [
            *super().unused_folders(),
            *(self.folder.below(path).path for path in superseded),
        ]

    def _live_partitions(self) -> Iterable[str]:
        return (
            segment.path()
            for segments in self._parts().values()
            for segment in segments
        )

    def _parts(
        self, hours: Sequence[str] | None = None
    ) -> dict[str, list[_BatchSegment]]:
        """Return the segments visible to readers for each hour, in micro-batch order."""
        live_hours = set(self.hours())
        selected_hours = ",".join(
            live_hours if hours is None else live_hours.intersection(hours)
        )
        if not selected_hours:
            return {}
        pattern = f"{HOUR}={{{selected_hours}}}/{_PART}=*"
        live_by_hour = {}
        segments = list(map(_BatchSegment.at, self.folder.find(pattern)))
        if any(segment.level for segment in segments):
            committed = map(
                _BatchSegment.at, self.folder.find(f"{pattern}/{_MERGED_MARK}")
            )
            segments = [
                *committed,
                *(segment for segment in segments if not segment.level),
            ]
        for segment in sorted(
            segments, key=lambda x: (x.hour, x.first, -x.last, -x.level)
        ):
            if (
                segment.hour not in live_by_hour
                or segment.last > live_by_hour[segment.hour][-1].last
            ):
                live_by_hour.setdefault(segment.hour, []).append(segment)
        return live_by_hour

    def _sizes(self, segments: Iterable[_BatchSegment]) -> list[int]:
        return [
            size
            for segment in segments
            for size in self.folder.below(segment.path()).data_file_sizes()
        ]

    def _rows(self, segments: Sequence[_BatchSegment]) -> DataFrame:
        if not segments:
            return self.spark.table(self.name).limit(0).drop(_PART)
        reader = self.spark.read.schema(
            StructType(list(self.schema())).add(_PART, "string")
        )
        paths = (self.folder.below(segment.path()).path for segment in segments)
        return reader.option("basePath", self.folder.path).parquet(*paths).drop(_PART)

    def _merge(
        self, groups: Sequence[Sequence[_BatchSegment]], target_bytes: int
    ) -> None:
        """Compact each group of consecutive same-hour segments, using one task per output file."""
        small_groups, large_writes = [], []
        for segments in groups:
            if sum(self._sizes(segments)) > _SMALL_HOUR_BYTES:
                large_writes.append([segments])
            else:
                small_groups.append(segments)
        write_groups = partial(self._write_merged, target_bytes=target_bytes)
        run_concurrently(
            self.spark, write_groups, filter(None, [*large_writes, small_groups])
        )
        compacted = list(map(_BatchSegment.covering, groups))
        for segment in compacted:
            self.folder.below(segment.path()).write_text(_MERGED_MARK)
        self._switch(
            map(_BatchSegment.path, compacted),
            (segment.path() for segments in groups for segment in segments),
        )

    def _write_merged(
        self, groups: Sequence[Sequence[_BatchSegment]], target_bytes: int
    ) -> None:
        """Write compacted segments. A single group uses literal partition values to avoid a sort."""
        compacted = list(map(_BatchSegment.covering, groups))
        file_counts = [
            math.ceil(sum(self._sizes(segments)) / target_bytes) for segments in groups
        ]
        layout = {
            segment.hour: (segment.name(), count, end - count)
            for segment, count, end in zip(
                compacted, file_counts, accumulate(file_counts)
            )
        }
        source_segments = [segment for segments in groups for segment in segments]
        source_df = self._rows(source_segments)
        metadata = source_df.metadataColumn("_metadata")
        hashed_df = source_df.withColumn(
            "_place", xxhash64(metadata.file_path, metadata.row_index)
        ).join(
            build_hour_lookup(
                self.spark, layout, **{_PART: "string"}, _files="int32", _first="int32"
            ),
            HOUR,
        )
        partition_id = (col("_first") + pmod("_place", "_files")).cast("int")
        repartitioned_df = hashed_df.repartitionById(
            sum(file_counts), partition_id
        ).drop("_place", "_files", "_first")
        if len(compacted) == 1:
            repartitioned_df = repartitioned_df.withColumns(
                {HOUR: lit(compacted[0].hour), _PART: lit(compacted[0].name())}
            )
        overwrite_partitions(repartitioned_df, self.folder, HOUR, _PART)


def _find_compaction_groups(
    hours: Iterable[list[_BatchSegment]],
) -> list[list[_BatchSegment]]:
    candidates = (
        segments[-_PARTS_PER_LEVEL:]
        for segments in hours
        if len(segments) >= _PARTS_PER_LEVEL
    )
    return [
        segments
        for segments in candidates
        if len({segment.level for segment in segments}) == 1
    ]
