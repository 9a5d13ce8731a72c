"""Exact substring deduplication against earlier documents, using a depth-limited suffix sort.

A substring is duplicated when two suffixes share their first ``window`` bytes, so suffixes only
need sorting to that depth. This is done with an MSD radix sort. The groups still tied at that
depth are exactly the duplicate windows: matches are confirmed on bytes, never on hashes.

The first radix pass is Spark's shuffle. Its partition key is the window's minimizer, the minimum
hash of its 12-byte substrings. Equal windows share a minimizer, as do about twenty consecutive
suffixes, which are therefore shuffled as a single run of text. Later passes run within each bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm import corpus
from starloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    group_indices_by_value,
    compress,
    buffer_to_texts,
    decompress,
    texts_to_buffer,
    pack_ints,
    expand_ranges,
    run_start_mask,
    rebatch_by_text_size,
    unpack_int_column,
)
from starloom.llm.hops import ShuffleStage, multistage_shuffle, plan_first_stage
from starloom.sources.folders import staged

_LAST_RANK = 2**63 - 1
_DEALT_BYTES = 4 * 2**20
_MINIMIZER_BYTES = 12
_MIXER = np.uint32(0x9E3779B1)

# A bucket is skewed if its size, estimated from a sample, exceeds this multiple of the target size.
_CROWDED = 3
_SAMPLED_SHARE = 0.02

_PLACE_FIELDS = {
    "rank": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "length": np.int32,
}
_RUN_FIELDS = {**_PLACE_FIELDS, "home": np.int32}
_PARCELS = """bucket long, rank binary, variant binary, start binary, length binary, home binary,
    text binary"""
_SPANS = "rank long, variant long, start long, end long"
_RESULT = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, bucket_suffixes: int = 2**21
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte offsets into the UTF-8
    text, end exclusive) and the ``kept`` bytes, which may split a multi-byte character.
    Windows never cross documents and are matched against the original input. Rows with equal ids
    are not deduplicated against each other, null ids rank last, and null text is treated as empty.

    ``bucket_suffixes`` is the number of suffixes sorted at a time. It does not affect the result.
    """
    if window < 4:
        raise ValueError("window must be at least 4 bytes")
    texts = _rank_texts(docs)
    hop = plan_first_stage(
        corpus.estimate_partition_count(
            docs, octet_length(corpus.text()), bucket_suffixes
        )
    )
    skewed_buckets = _find_skewed_buckets(texts, window, hop.parts, bucket_suffixes)
    partition_fn = partial(
        _partition_runs, window=window, hop=hop, crowded=skewed_buckets
    )
    # Sort so that a retried task produces the same blocks and shuffle payloads.
    sorted_df = corpus.repartition_if_small(texts).sortWithinPartitions(
        "rank", "variant"
    )
    by_bucket = multistage_shuffle(
        sorted_df.mapInArrow(partition_fn, _PARCELS), "bucket", hop, _forward_payloads
    )
    spans = by_bucket.applyInArrow(
        lambda payloads: _find_duplicate_spans(payloads, window), _SPANS
    )
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    with corpus.shuffles_released(docs.sparkSession):
        spans_by_text = staged(spans.groupBy("rank", "variant").agg(sorted_spans))
    return texts.join(spans_by_text, ["rank", "variant"], "left").mapInArrow(
        _remove_spans, _RESULT
    )


def _rank_texts(docs: DataFrame) -> DataFrame:
    """Return texts with a ``rank`` and a ``variant``: 0 if the rank is unique, else a text hash."""
    rank = coalesce(corpus.doc_id(), lit(_LAST_RANK)).alias("rank")
    texts = docs.select(
        corpus.doc_id(), rank, corpus.text().cast("binary").alias("text")
    )
    duplicate_ranks = staged(texts.groupBy("rank").count().filter(col("count") > 1))
    if duplicate_ranks.isEmpty():
        return texts.withColumn("variant", lit(0).cast("long"))
    variant = when(col("count").isNull(), 0).otherwise(xxhash64("text"))
    return (
        texts.join(duplicate_ranks, "rank", "left")
        .withColumn("variant", variant)
        .drop("count")
    )


def _find_skewed_buckets(
    texts: DataFrame, window: int, buckets: int, size: int
) -> np.ndarray:
    """Return the buckets skewed by frequent minimizers, at most a third of all buckets.

    Sampling is sufficient because this only affects which bucket a suffix is sorted in.
    """

    def compute_bucket_loads(batches: Batches) -> Batches:
        for block in rebatch_by_text_size(batches, _DEALT_BYTES):
            runs, run_texts = _split_suffix_runs(block, window, buckets, np.empty(0))
            run_loads = pa.record_batch(
                {"bucket": runs["home"], "load": runs["length"] - window + 1}
            )
            yield run_loads.take(
                np.unique(run_texts.dictionary_encode().indices, return_index=True)[1]
            )

    sampled_loads = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        compute_bucket_loads, "bucket long, load long"
    )
    estimated_loads = sampled_loads.groupBy("bucket").agg(
        (F.sum("load") / _SAMPLED_SHARE).alias("load")
    )
    return np.array(
        [
            row.bucket
            for row in estimated_loads.filter(col("load") > _CROWDED * size).collect()
        ]
    )


def _fingerprints(data: bytes, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every sliding window of ``length`` bytes."""
    uint32_words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint32)
    for offset in [*range(0, length - 4, 4), length - 4]:
        hashes += uint32_words[offset : offset + len(hashes)]
        hashes *= _MIXER
        hashes ^= hashes >> 15
    return hashes


def _compute_partition_keys(
    data: bytes, window: int, buckets: int, crowded: np.ndarray
) -> np.ndarray:
    """Return each window's minimizer, or its full hash if the minimizer maps to a skewed bucket."""
    covered_bytes = min(_MINIMIZER_BYTES, window)
    minimizers = _fingerprints(data, covered_bytes)
    while covered_bytes < window:
        step = min(covered_bytes - _MINIMIZER_BYTES + 1, window - covered_bytes)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered_bytes += step
    if len(crowded):
        return np.where(
            np.isin(minimizers % buckets, crowded),
            _fingerprints(data, window),
            minimizers,
        )
    return minimizers


def _split_suffix_runs(
    block: pa.RecordBatch, window: int, buckets: int, crowded: np.ndarray
) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Split texts into runs of consecutive suffixes that share a partition key.

    Returns the run metadata, including the target bucket ``home``, and each run's bytes.
    """
    data, offsets = texts_to_buffer(block["text"])
    partition_keys = _compute_partition_keys(
        data + bytes(window), window, buckets, crowded
    )
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_boundary = run_start_mask(partition_keys)
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    # Only periodic text has long runs. Splitting them at fixed intervals yields duplicate chunks.
    for i in np.flatnonzero(np.diff(boundaries) > 2 * window):
        is_boundary[boundaries[i] : boundaries[i + 1] : 2 * window] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_run = boundaries[:-1] < start_limits[row_indices]
    row_indices = row_indices[is_run]
    starts = boundaries[:-1][is_run]
    ends = boundaries[1:][is_run] + window - 1
    runs = {
        "home": partition_keys[starts].astype(np.int64) % buckets,
        "rank": block["rank"].to_numpy()[row_indices],
        "variant": block["variant"].to_numpy()[row_indices],
        "start": starts - offsets[row_indices],
        "length": ends - starts,
    }
    texts = pa.array(
        [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.large_binary()
    )
    return runs, texts


def _is_later_duplicate(texts: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the runs that are byte-identical to a run with a smaller rank."""
    text_codes = texts.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(text_codes), _LAST_RANK)
    np.minimum.at(min_ranks, text_codes, ranks)
    return ranks > min_ranks[text_codes]


def _pack_run_payloads(
    runs: dict[str, np.ndarray], texts: pa.Array, hop: ShuffleStage, sender: int
) -> pa.Table:
    """Pack runs into one payload per destination, plus a text-free payload of known duplicates.

    A run is a known duplicate if an earlier text in this batch has an identical run. Such runs need
    no sorting and can go to any bucket, so a passage adds to its bucket's load only once per
    sender, regardless of how many copies it has.
    """
    is_duplicate = _is_later_duplicate(texts, runs["rank"])
    payloads = []
    for bucket, indices in group_indices_by_value(
        np.where(is_duplicate, -1, hop.addresses(runs["home"], sender))
    ):
        fields = {
            name: pack_ints(runs[name][indices], dtype)
            for name, dtype in _RUN_FIELDS.items()
        }
        if bucket < 0:
            bucket = int(runs["rank"][indices].min() % hop.parts)
            text = b""
        else:
            text = compress(texts_to_buffer(texts.take(indices))[0])
        payloads.append({"bucket": bucket, **fields, "text": text})
    binary_fields = dict.fromkeys([*_RUN_FIELDS, "text"], pa.binary())
    return pa.Table.from_pylist(
        payloads, pa.schema({"bucket": pa.int64(), **binary_fields})
    )


def _split_resolved_and_pending(parcels: pa.Table) -> tuple[pa.Table, pa.Table]:
    has_text = pc.binary_length(parcels["text"]).to_numpy() > 0
    return parcels.filter(~has_text), parcels.filter(has_text)


def _unpack_run_payloads(
    parcels: pa.Table, fields: dict[str, type]
) -> tuple[dict[str, np.ndarray], bytes]:
    runs = {
        name: unpack_int_column(parcels[name], dtype) for name, dtype in fields.items()
    }
    return runs, b"".join(map(decompress, filter(None, parcels["text"].to_pylist())))


def _partition_runs(
    batches: Batches, window: int, hop: ShuffleStage, crowded: np.ndarray
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for block in rebatch_by_text_size(batches, _DEALT_BYTES):
        runs, texts = _split_suffix_runs(block, window, hop.parts, crowded)
        yield from _pack_run_payloads(runs, texts, hop, partition_id).to_batches()


def _forward_payloads(parcels: pa.Table, hop: ShuffleStage) -> pa.Table:
    resolved, pending = _split_resolved_and_pending(parcels)
    runs, data = _unpack_run_payloads(pending, _RUN_FIELDS)
    texts = buffer_to_texts(data, lengths_to_offsets(runs["length"]))
    repacked = _pack_run_payloads(runs, texts, hop, parcels["bucket"][0].as_py())
    return pa.concat_tables([resolved.cast(repacked.schema), repacked])


def tied_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes with a duplicate ``depth``-byte prefix, and 1-based group ids.

    Each pass sorts on a 64-bit key holding the group id and as many further bytes as fit. Suffixes
    in singleton groups are dropped, so most need only one or two passes.
    """
    uint64_words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=(1,))
    group_ids = np.zeros(len(starts), np.uint64)
    sorted_depth = 0
    num_passes = 0
    while sorted_depth < depth and len(starts):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_depth)
        keys = uint64_words[sorted_depth:][starts] >> np.uint64(64 - 8 * width)
        keys |= group_ids << np.uint64(8 * width)
        # Keys are nearly sorted in later passes, and only the stable sort takes advantage of that.
        order = np.argsort(keys, stable=num_passes > 1)
        is_group_start = run_start_mask(keys[order])
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        starts = starts[order[tied]]
        group_ids = np.cumsum(is_group_start[tied], dtype=np.uint64)
        sorted_depth = sorted_depth + width
        num_passes = num_passes + 1
    return starts, group_ids


def _find_duplicate_spans(parcels: pa.Table, window: int) -> pa.Table:
    """Return the spans covered by this bucket's windows that also occur in an earlier text.

    Identical runs from different senders are first colocated here. Their suffixes would tie in
    every pass, so only the earliest copy is sorted and later copies are marked as duplicates in full.
    """
    (resolved, _), (runs, data) = (
        _unpack_run_payloads(part, _PLACE_FIELDS)
        for part in _split_resolved_and_pending(parcels)
    )
    texts = buffer_to_texts(data, lengths_to_offsets(runs["length"]))
    is_duplicate = _is_later_duplicate(texts, runs["rank"])
    duplicate_runs = {name: values[is_duplicate] for name, values in runs.items()}
    runs = {name: values[~is_duplicate] for name, values in runs.items()}
    data, offsets = texts_to_buffer(texts.filter(~is_duplicate))
    suffixes = expand_ranges(offsets[:-1], runs["length"] - window + 1)
    suffixes, group_ids = tied_suffixes(data, suffixes, window)
    byte_to_run = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), runs["length"])
    ranks = runs["rank"][byte_to_run[suffixes]]
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(run_start_mask(group_ids)))
    duplicate_starts = np.sort(suffixes[ranks > min_ranks[group_ids - 1]])
    is_span_start = run_start_mask(duplicate_starts - np.arange(len(duplicate_starts)))
    first_starts = duplicate_starts[is_span_start]
    last_starts = duplicate_starts[np.roll(is_span_start, -1)]
    matches = {name: values[byte_to_run[first_starts]] for name, values in runs.items()}
    matches["start"] = (
        matches["start"] + first_starts - offsets[byte_to_run[first_starts]]
    )
    matches["length"] = last_starts - first_starts + window
    spans = {
        name: np.concatenate([resolved[name], duplicate_runs[name], matches[name]])
        for name in matches
    }
    spans["end"] = spans["start"] + spans.pop("length")
    return pa.table(spans)


def _remove_spans(batches: Batches) -> Batches:
    """Merge overlapping and adjacent spans, then remove them from each text."""
    for block in rebatch_by_text_size(batches):
        data, offsets = texts_to_buffer(block["text"])
        spans = block["spans"].flatten()
        row_indices = block["spans"].value_parent_indices().to_numpy()
        # Leave a gap after each text so that all spans can be merged in one pass without crossing texts.
        base_offsets = offsets[row_indices] + row_indices
        starts = spans.field("start").to_numpy() + base_offsets
        max_ends = np.maximum.accumulate(spans.field("end").to_numpy() + base_offsets)
        is_span_start = starts > np.append(-1, max_ends)[:-1]
        row_indices = row_indices[is_span_start]
        base_offsets = base_offsets[is_span_start]
        starts = starts[is_span_start] - base_offsets
        ends = max_ends[np.roll(is_span_start, -1)] - base_offsets
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        span_bounds = (
            (np.stack([starts, ends]) + offsets[row_indices]).T.ravel().tolist()
        )
        deduped_texts = []
        for row in range(block.num_rows):
            slice_bounds = [
                offsets[row],
                *span_bounds[2 * span_offsets[row] : 2 * span_offsets[row + 1]],
            ]
            slice_bounds.append(offsets[row + 1])
            deduped_texts.append(
                b"".join(
                    data[a:b] for a, b in zip(slice_bounds[::2], slice_bounds[1::2])
                )
            )
        merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, merged_spans),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
