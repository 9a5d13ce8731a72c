"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first. That order is partitioned into fragments, which split
each set into segments. Overlaps are computed independently per fragment and then summed per
pair, as in FS-Join (Rong et al., 2017). Three optimizations reduce work without losing matches:

* identical sets are deduplicated, and shingles unique to one set are pruned, along with sets that
  have too many unique shingles to reach the threshold;
* similar sets are grouped into tiles of bounded size, and two tiles are compared only if their
  sets share a prefix shingle, as any two similar sets must (prefix filtering);
* the overlaps of a tile pair form one matrix, which is reduced locally to link counts and a
  spanning forest. A near-duplicate cluster is thus spread across tasks and never materialized as
  one row per pair.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starloom.llm import corpus
from starloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    group_indices_by_value,
    pack_ints,
    expand_ranges,
    hash_shingles,
    sorted_set,
    run_start_mask,
    rebatch_by_text_size,
    unpack_ints,
    unpack_int_column,
)
from starloom.llm.components import connected_components
from starloom.llm.hops import ShuffleStage, multistage_shuffle, plan_first_stage
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged, staging

# A shingle's global rank is log2 of the number of sets containing it, followed by this many
# bits of its hash.
_HASH_BITS = 57

_SHINGLES_PER_RANGE = 2**21
_SHINGLES_PER_TILE = 2**18
_MATRIX_COLUMNS = 4096
_GREATEST = 2**63 - 1

_PARCELS = "range long, set_ids binary, counts binary, shingles binary"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Sets of ``width``-word shingles match when their Jaccard similarity is at least ``percent``.

    ``fragments`` and ``tile_sets`` control partitioning and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    fragments: int = 8
    tile_sets: int = 512

    def __post_init__(self):
        if (
            min(self.width, self.fragments, self.tile_sets) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    one shingle; a text that is null or has no words matches nothing. ``component_id`` is the
    minimum id in the connected component, null only if all its ids are null. ``n_links`` counts
    the other rows that a row matches directly, including exact duplicates.
    """
    return _assign_clusters(docs, join).select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``cluster_near_duplicates`` cluster.

    Ties are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    representatives = _assign_clusters(docs, join).filter(
        col("row_key") == col("leader.row_key")
    )
    retained_docs = corpus.filter_by_row_keys(docs, representatives, "left_semi")
    return retained_docs.dropDuplicates(["row_key"]).select("document.*")


def _assign_clusters(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each row with its link count and its cluster's representative (``leader``)."""
    texts = corpus.repartition_if_small(docs.select(corpus.doc_id(), corpus.text()))
    members = staged(
        texts.select("*", corpus.row_key()).mapInArrow(
            partial(_compute_set_metadata, width=join.width),
            "doc_id long, row_key binary, set_id long, n_shingles long",
        )
    )
    sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", "row_key")
    sets = members.filter(col("n_shingles") > 0).groupBy("set_id", "n_shingles")
    sets = sets.agg(count("*").alias("copies"), F.min(sort_key).alias("leader"))
    with corpus.shuffles_released(docs.sparkSession), ExitStack() as exit_stack:
        sets = exit_stack.enter_context(staging(sets))
        candidates = exit_stack.enter_context(
            staging(_find_candidate_sets(texts, members, sets, join))
        )
        edges = exit_stack.enter_context(
            staging(_find_similarity_edges(candidates, join, exit_stack))
        )
        clusters = staged(_cluster_sets(sets, edges))
    clustered = join_on_hot_key(members, clusters, {"set_id": "grouped_set"}, "left")
    return clustered.withColumn("leader", coalesce("leader", sort_key)).fillna(
        0, "n_links"
    )


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return sets with enough shared ``shingles`` to match, with those shingles sorted by rank.

    Any matching set must contain at least one of the first ``prefix`` shingles.
    """
    hop = plan_first_stage(
        corpus.estimate_partition_count(members, col("n_shingles"), _SHINGLES_PER_RANGE)
    )
    partition_fn = partial(_partition_shingles, width=join.width, hop=hop)
    payloads = texts.select("text").mapInArrow(partition_fn, _PARCELS)
    by_shingle = multistage_shuffle(payloads, "range", hop, _forward_by_shingle)
    shared = by_shingle.applyInArrow(
        lambda table: _rank_shared_shingles(table, hop), _PARCELS
    )
    by_set = multistage_shuffle(shared, "range", hop, _forward_by_set)
    assembled = by_set.applyInArrow(_assemble_sets, "set_id long, shingles array<long>")
    min_overlap = ceil(col("n_shingles") * join.percent / 100)
    prefix = (size("shingles") - min_overlap + 1).cast("int")
    with_prefix = assembled.join(sets.drop("leader"), "set_id").withColumn(
        "prefix", prefix
    )
    return with_prefix.filter(col("prefix") > 0)


def _assign_tiles(
    sets: DataFrame, join: JaccardJoinConfig, exit_stack: ExitStack
) -> DataFrame:
    """Assign each set to a ``tile``, co-locating near duplicates where possible.

    The anchor is the set's first shingle in the same frequency bucket as its median shingle. This
    makes it robust to document-specific edits and to passages shared with unrelated texts.
    """
    median = get("shingles", (size("shingles") / 2).cast("int"))
    min_rank = shiftleft(shiftright(median, _HASH_BITS), _HASH_BITS)
    anchored = sets.withColumn(
        "anchor", F.filter("shingles", lambda rank: rank >= min_rank)[0]
    )
    load = greatest(
        count("*") / join.tile_sets, F.sum(size("shingles")) / _SHINGLES_PER_TILE
    )
    tile_counts = anchored.groupBy(col("anchor").alias("crowded")).agg(
        ceil(load).alias("tiles")
    )
    hot_anchors = exit_stack.enter_context(
        staging(tile_counts.filter(col("tiles") > 1))
    )
    salt = pmod("set_id", coalesce("tiles", lit(1)))
    salted = join_on_hot_key(anchored, hot_anchors, {"anchor": "crowded"}, "left")
    return salted.withColumn("tile", xxhash64("anchor", salt))


def _find_candidate_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return tile pairs that may contain a match, with the smaller tile as ``left``."""
    prefixes = transform(
        "sets", lambda member: F.slice(member.shingles, 1, member.prefix)
    )
    postings = tiles.select(
        explode(array_distinct(flatten(prefixes))).alias("shingle"),
        struct(size("sets").alias("weight"), "tile").alias("left"),
    )
    joined = postings.join(postings.withColumnRenamed("left", "right"), "shingle")
    cross_pairs = joined.filter(col("left") < col("right")).select(
        "left.tile", "right.tile"
    )
    self_pairs = tiles.filter(size("sets") > 1).select("tile", "tile")
    return (
        cross_pairs.toDF("left", "right")
        .distinct()
        .union(self_pairs.toDF("left", "right"))
    )


def _build_segments(tiles: DataFrame, pivots: list[int]) -> DataFrame:
    """Split sets into segments, with one row per tile and non-empty fragment."""
    bounds = [-1, *pivots, _GREATEST]
    limits = array(*(lit(list(pair)).cast("array<long>") for pair in pairwise(bounds)))
    exploded = tiles.select(
        "tile", "sets.shingles", posexplode(limits).alias("fragment", "limits")
    )
    lower = col("limits")[0]
    upper = col("limits")[1]

    def is_in_fragment(rank: Column) -> Column:
        return (rank > lower) & (rank <= upper)

    segments = transform("shingles", lambda ranks: F.filter(ranks, is_in_fragment))
    has_shingles = exists("shingles", lambda ranks: exists(ranks, is_in_fragment))
    return exploded.filter(has_shingles).select(
        "tile", "fragment", segments.alias("segments")
    )


def _compute_pivots(sets: DataFrame, fragments: int) -> list[int]:
    """Return split points in the global order that roughly balance the load across fragments."""
    sampled_rank = get("shingles", pmod("set_id", size("shingles")).cast("int"))
    quantiles = [(i + 1) / fragments for i in range(fragments)]
    return sorted(
        set(
            (sets.agg(percentile_approx(sampled_rank, quantiles)).first()[0] or [])[:-1]
        )
    )


def _find_similarity_edges(
    sets: DataFrame, join: JaccardJoinConfig, exit_stack: ExitStack
) -> DataFrame:
    """Return ``n_links`` and a local component ``root`` for each matched set in each tile pair."""
    member = struct("set_id", "n_shingles", "copies", "prefix", "shingles")
    by_tile = _assign_tiles(sets, join, exit_stack).groupBy("tile")
    tiles = by_tile.agg(sort_array(collect_list(member)).alias("sets"))
    tiles = exit_stack.enter_context(staging(tiles))
    segments = _build_segments(tiles, _compute_pivots(sets, join.fragments))
    paired = join_on_hot_key(
        _find_candidate_tile_pairs(tiles),
        segments.toDF("tile", "fragment", "left_segments"),
        {"left": "tile"},
    )
    paired = join_on_hot_key(
        paired,
        segments.toDF("tile", "right_fragment", "right_segments"),
        {"right": "tile", "fragment": "right_fragment"},
    )
    partials = paired.mapInArrow(
        _compute_partial_overlaps, "left long, right long, overlaps binary"
    )
    tile_pairs = partials.groupBy("left", "right").agg(
        collect_list("overlaps").alias("partials")
    )
    tile_metadata = tiles.select(
        "tile", array("sets.set_id", "sets.n_shingles", "sets.copies")
    )
    for side in ("left", "right"):
        tile_pairs = join_on_hot_key(
            tile_pairs, tile_metadata.toDF("tile", f"{side}_sets"), {side: "tile"}
        )
    return tile_pairs.mapInArrow(
        partial(_sum_overlaps, percent=join.percent),
        "set_id long, root long, n_links long",
    )


def _cluster_sets(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``leader`` and ``n_links`` for each set that has a match or an exact duplicate."""
    components = connected_components(edges.select("set_id", "root").toDF("a", "b"))
    link_counts = edges.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    matched = link_counts.join(components.toDF("set_id", "component"), "set_id")
    sets = sets.join(matched, "set_id", "left").select(
        col("set_id").alias("grouped_set"),
        coalesce("component", "set_id").alias("component"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        "leader",
    )
    sets = staged(sets.filter(col("n_links") > 0))
    representatives = sets.groupBy(col("component").alias("led")).agg(
        F.min("leader").alias("leader")
    )
    return join_on_hot_key(
        sets.drop("leader"), staged(representatives), {"component": "led"}
    )


def _build_shingle_sets(
    block: pa.RecordBatch, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    sets = [
        sorted_set(shingles)
        for shingles in hash_shingles(pc.ascii_lower(block["text"]), width)
    ]
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64),
        sets,
    )


def _compute_set_metadata(batches: Batches, width: int) -> Batches:
    for block in rebatch_by_text_size(batches):
        set_ids, sets = _build_shingle_sets(block, width)
        key_columns = {"doc_id": block["doc_id"], "row_key": block["row_key"]}
        yield pa.record_batch(
            {**key_columns, "set_id": set_ids, "n_shingles": list(map(len, sets))}
        )


def _pack_shingle_payloads(
    shingle_set_ids: np.ndarray,
    shingles: np.ndarray,
    keys: np.ndarray,
    hop: ShuffleStage,
    sender: int,
) -> pa.Table:
    """Pack shingles, already grouped by set, into payloads range-partitioned by ``keys``."""
    addresses = hop.addresses((keys.view(np.uint64) >> 32) * hop.parts >> 32, sender)
    rows = []
    for range_id, indices in group_indices_by_value(
        addresses.astype(np.min_scalar_type(hop.parts + hop.stride))
    ):
        starts = np.flatnonzero(run_start_mask(shingle_set_ids[indices]))
        set_ids = shingle_set_ids[indices[starts]]
        counts = np.diff(starts, append=len(indices))
        rows.append(
            (
                range_id,
                pack_ints(set_ids, np.int64),
                pack_ints(counts),
                shingles[indices].tobytes(),
            )
        )
    fields = {
        "range": pa.int64(),
        **dict.fromkeys(["set_ids", "counts", "shingles"], pa.binary()),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _unpack_shingle_payloads(
    parcels: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = np.frombuffer(b"".join(parcels["shingles"].to_pylist()), np.int64)
    return (
        unpack_int_column(parcels["set_ids"], np.int64),
        unpack_int_column(parcels["counts"]),
        shingles,
    )


def _unpack_distinct_sets(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the set id and hash of each shingle, deduplicating sets across senders."""
    set_ids, counts, hashes = _unpack_shingle_payloads(parcels)
    is_first = np.zeros(len(set_ids), bool)
    is_first[np.unique(set_ids, return_index=True)[1]] = True
    return (
        np.repeat(set_ids[is_first], counts[is_first]),
        hashes[np.repeat(is_first, counts)],
    )


def _partition_shingles(batches: Batches, width: int, hop: ShuffleStage) -> Batches:
    """Partition the shingles of each block's distinct sets by hash range."""
    sender = TaskContext.get().partitionId()
    for block in rebatch_by_text_size(batches):
        set_ids, sets = _build_shingle_sets(block, width)
        set_ids, first_rows = np.unique(set_ids, return_index=True)
        shingle_set_ids = np.repeat(set_ids, [len(sets[row]) for row in first_rows])
        hashes = np.concatenate([sets[row] for row in first_rows])
        yield from _pack_shingle_payloads(
            shingle_set_ids, hashes, hashes, hop, sender
        ).to_batches()


def _forward_by_shingle(parcels: pa.Table, hop: ShuffleStage) -> pa.Table:
    shingle_set_ids, hashes = _unpack_distinct_sets(parcels)
    return _pack_shingle_payloads(
        shingle_set_ids, hashes, hashes, hop, parcels["range"][0].as_py()
    )


def _rank_shared_shingles(parcels: pa.Table, hop: ShuffleStage) -> pa.Table:
    """Compute global ranks for shingles found in multiple sets and partition them by set id."""
    shingle_set_ids, hashes = _unpack_distinct_sets(parcels)
    order = np.argsort(hashes)
    frequencies = np.diff(
        np.flatnonzero(run_start_mask(hashes[order])), append=len(hashes)
    )
    freq_buckets = np.empty(len(hashes), np.int8)
    freq_buckets[order] = np.repeat(np.log2(frequencies).astype(np.int8), frequencies)
    shared = np.flatnonzero(freq_buckets)
    ranks = freq_buckets[shared].astype(np.int64) << _HASH_BITS | hashes[shared] & (
        2**_HASH_BITS - 1
    )
    shingle_set_ids = shingle_set_ids[shared]
    return _pack_shingle_payloads(
        shingle_set_ids, ranks, shingle_set_ids, hop, parcels["range"][0].as_py()
    )


def _forward_by_set(parcels: pa.Table, hop: ShuffleStage) -> pa.Table:
    set_ids, counts, ranks = _unpack_shingle_payloads(parcels)
    shingle_set_ids = np.repeat(set_ids, counts)
    return _pack_shingle_payloads(
        shingle_set_ids, ranks, shingle_set_ids, hop, parcels["range"][0].as_py()
    )


def _assemble_sets(parcels: pa.Table) -> pa.Table:
    set_ids, counts, ranks = _unpack_shingle_payloads(parcels)
    order = np.argsort(set_ids)
    ranks = ranks[expand_ranges(lengths_to_offsets(counts)[order], counts[order])]
    is_set_start = run_start_mask(set_ids[order])
    offsets = lengths_to_offsets(counts[order])[np.append(is_set_start, True)]
    for start, end in pairwise(offsets.tolist()):
        ranks[start:end].sort()
    shingles = pa.ListArray.from_arrays(offsets, ranks)
    return pa.table({"set_id": set_ids[order][is_set_start], "shingles": shingles})


def _compute_partial_overlaps(batches: Batches) -> Batches:
    for batch in batches:
        segment_pairs = zip(batch["left_segments"], batch["right_segments"])
        overlaps = [
            pack_ints(_overlap_matrix(left.values, right.values))
            for left, right in segment_pairs
        ]
        yield batch.select(["left", "right"]).append_column(
            "overlaps", pa.array(overlaps)
        )


def _overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the shingles shared by each pair of left and right segments."""
    common = np.intersect1d(
        *(sorted_set(side.flatten().to_numpy()) for side in (left, right)),
        assume_unique=True,
    )
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        columns = common[start : start + _MATRIX_COLUMNS]
        overlaps += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int32)
    return overlaps


def _incidence_matrix(segments: pa.ListArray, columns: np.ndarray) -> np.ndarray:
    shingles = segments.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(segments)), np.diff(segments.offsets.to_numpy())
    )
    col_indices = np.searchsorted(columns, shingles) % len(columns)
    present = columns[col_indices] == shingles
    matrix = np.zeros((len(segments), len(columns)), np.float32)
    matrix[row_indices[present], col_indices[present]] = 1
    return matrix


def _sum_overlaps(batches: Batches, percent: int) -> Batches:
    """Sum each tile pair's overlaps across fragments and reduce its matches to one row per set."""
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for row in range(batch.num_rows):
            (tile_pair,) = batch.slice(row, 1).to_pylist()
            left_ids, left_sizes, left_copies = np.array(tile_pair["left_sets"])
            right_ids, right_sizes, right_copies = np.array(tile_pair["right_sets"])
            overlaps = sum(
                unpack_ints(part).astype(np.int64) for part in tile_pair["partials"]
            )
            overlaps = overlaps.reshape(len(left_ids), len(right_ids))
            is_match = 100 * overlaps >= percent * (
                left_sizes[:, None] + right_sizes - overlaps
            )
            left_roots, right_roots = _find_min_reachable_ids(
                is_match, left_ids, right_ids
            )
            if tile_pair["left"] == tile_pair["right"]:
                np.fill_diagonal(is_match, False)
            else:
                results.append(
                    np.stack([right_ids, right_roots, left_copies @ is_match])
                )
            results.append(np.stack([left_ids, left_roots, is_match @ right_copies]))
        rows = np.concatenate(results, axis=1)
        yield pa.record_batch(
            list(rows[:, rows[2] > 0]), names=["set_id", "root", "n_links"]
        )


def _find_min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id reachable from each row and column of a bipartite adjacency matrix."""
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], _GREATEST).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, _GREATEST).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
