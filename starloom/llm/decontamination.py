"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item inside a long document. So,
as in LSH Ensemble (Zhu et al., 2016), the items are partitioned by size, and the containment
threshold becomes a bound on Jaccard similarity within each partition. For a partition of items
with up to ``w`` shingles, documents are sketched in windows of ``w`` shingles. If a document
contains a fraction ``t`` of an item's ``q`` shingles, at any positions, then one hash function
gives the item and some window the same MinHash with probability at least ``t q / (q + w)``. Each
partition uses enough hash functions to meet the configured false negative rate.

Every candidate is then verified by counting the item's shingles in the whole document. Documents
are never shuffled: the index is broadcast in shards of bounded size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm import corpus
from starloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    group_indices_by_value,
    hash_shingles,
    sorted_set,
    rebatch_by_text_size,
)
from starloom.operators.frames import union_all
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged

_MIN_WINDOW = 16
_SKETCH_BLOCK_BYTES = 2 * 2**20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_LEAKS_SCHEMA = "doc_id long, row_key binary, item_id long, containment double"


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Settings for the containment search.

    An item has leaked if a document contains at least ``percent`` of its ``width``-word shingles.
    ``miss_rate`` bounds the false negative probability for a leak exactly at the threshold.
    ``shard_bytes`` of benchmark text are broadcast at a time, and each shard costs one corpus scan.
    """

    width: int = 5
    percent: int = 75
    miss_rate: float = 1e-5
    shard_bytes: int = 16 * 2**20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "width must be positive, percent from 1 to 100, miss_rate a chance"
            )

    def functions_for(self, num_shingles: int, window: int) -> int:
        """Return the number of hash functions needed for an item with ``num_shingles`` shingles."""
        collision_prob = self.percent / 100 * num_shingles / (num_shingles + window)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``item_id`` and ``containment`` per document-item match.

    Matching ignores case and ASCII punctuation, and benchmark items are deduplicated. Items that
    are null or shorter than one shingle are skipped because they would match by chance. Shingles
    are compared by their 64-bit hashes.
    """
    texts = docs.select(corpus.doc_id(), corpus.row_key(), corpus.text())
    return union_all(
        [
            texts.mapInArrow(
                partial(_find_leaks_in_batches, index=index, search=search),
                _LEAKS_SCHEMA,
            )
            for index in _broadcast_index_shards(benchmark, search)
        ]
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Report the ``contaminated`` flag, ``n_items`` matched and maximum ``containment`` per row.

    ``items`` holds the matched item IDs as a sorted, comma-separated string.
    """
    leaks = find_leaks(docs, benchmark, search).groupBy(col("row_key").alias("leaky"))
    item_ids = sort_array(collect_set(struct("item_id"))).alias("found")
    leaks = staged(leaks.agg(item_ids, F.max("containment").alias("containment")))
    doc_keys = docs.select(corpus.doc_id(), corpus.row_key())
    return join_on_hot_key(doc_keys, leaks, {"row_key": "leaky"}, "left").select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce(array_size("found"), lit(0)).cast("long").alias("n_items"),
        coalesce("containment", lit(0.0)).alias("containment"),
        concat_ws(",", col("found.item_id").cast("array<string>")).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, including those with null or empty text.

    Rows are filtered without a shuffle. If the index has several shards, the output of each pass
    is staged for the next, so that no task holds more than one shard.
    """
    for shard_id, index in enumerate(_broadcast_index_shards(benchmark, search)):
        docs = (staged(docs) if shard_id else docs).filter(
            _is_clean(corpus.text(), index, search)
        )
    return docs


def _broadcast_index_shards(
    benchmark: DataFrame, search: ContainmentSearchConfig
) -> Iterator[Broadcast]:
    """Yield the sketches of the distinct items as one or more broadcasts of bounded size."""
    items = benchmark.select(col("item_id").cast("long"), corpus.text()).distinct()
    shards = corpus.estimate_partition_count(
        items, octet_length("text"), search.shard_bytes
    )
    for shard_id in range(shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(shards)) == shard_id
        )
        sketches = shard_items.mapInArrow(
            partial(_sketch_items, search=search),
            "item_id long, window long, shingles binary, minima binary",
        )
        yield benchmark.sparkSession.sparkContext.broadcast(sketches.toArrow())


def _normalize_texts(texts: pa.Array) -> pa.Array:
    casefolded = (text.casefold().encode() for text in texts.to_pylist())
    return pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in casefolded]
    ).view(pa.string())


def _permute_hashes(hashes: np.ndarray, hash_params: np.ndarray) -> np.ndarray:
    permuted = hashes * hash_params[0]
    permuted += hash_params[1]
    return permuted


def _generate_hash_functions(count: int) -> np.ndarray:
    """Return odd multipliers and offsets. A smaller ``count`` gives a prefix of a larger one."""
    return np.random.RandomState(0).randint(0, 2**32, (count, 2), np.uint32) | 1


def _sketch_items(batches: Batches, search: ContainmentSearchConfig) -> Batches:
    for block in rebatch_by_text_size(batches):
        texts = _normalize_texts(block["text"])
        rows = []
        sketches = []
        for row, shingles in enumerate(
            map(sorted_set, hash_shingles(texts, search.width))
        ):
            if len(texts[row].as_py().encode().split()) < search.width:
                continue
            window = max(_MIN_WINDOW, 1 << (len(shingles) - 1).bit_length())
            hash_params = _generate_hash_functions(
                search.functions_for(len(shingles), window)
            )
            minima = _permute_hashes(
                shingles.astype(np.uint32)[:, None], hash_params.T
            ).min(axis=0)
            rows.append(row)
            sketches.append(
                {
                    "window": window,
                    "shingles": shingles.tobytes(),
                    "minima": minima.tobytes(),
                }
            )
        if rows:
            sketch_batch = pa.RecordBatch.from_pylist(sketches)
            yield sketch_batch.add_column(0, "item_id", block["item_id"].take(rows))


class _MinHashIndex:
    """Index of one shard's items, with sorted MinHashes per hash function and size partition."""

    def __init__(self, sketches: pa.Table):
        self.item_ids = sketches["item_id"].to_pylist()
        self.shingles = [
            np.frombuffer(x, np.uint64) for x in sketches["shingles"].to_pylist()
        ]
        signatures = [
            np.frombuffer(x, np.uint32) for x in sketches["minima"].to_pylist()
        ]
        lengths = np.array(list(map(len, signatures)))
        minima = np.concatenate(signatures)
        items = np.repeat(np.arange(len(lengths)), lengths)
        windows = sketches["window"].to_numpy()
        self.widest = int(windows.max())
        self.functions = _generate_hash_functions(lengths.max())
        self.tables = [{} for _ in self.functions]
        for hash_idx, entries in group_indices_by_value(
            np.arange(len(items)) - lengths_to_offsets(lengths)[items]
        ):
            entries = entries[np.argsort(minima[entries])]
            for window, indices in group_indices_by_value(windows[items[entries]]):
                self.tables[hash_idx][window] = (
                    minima[entries[indices]],
                    items[entries[indices]],
                )

    def candidates(self, documents: list[np.ndarray]) -> set[tuple[int, int]]:
        """Return the (document, item) index pairs where a window and the item share a MinHash.

        Windows span document boundaries, so a hit counts for every document the window overlaps.
        """
        bounds = lengths_to_offsets(np.array(list(map(len, documents))))
        stream = np.concatenate(
            [*documents, np.zeros(-bounds[-1] % self.widest, np.uint64)]
        )
        columns = np.ascontiguousarray(stream.reshape(-1, _MIN_WINDOW).T, np.uint32)
        hits = set()
        for hash_params, partitions in zip(self.functions, self.tables):
            minima = _permute_hashes(columns, hash_params).min(axis=0)
            span = _MIN_WINDOW
            for window, (item_minima, items) in partitions.items():
                while span < window:
                    minima = np.minimum(minima[::2], minima[1::2])
                    span = 2 * span
                starts = np.searchsorted(item_minima, minima)
                for i in np.flatnonzero(
                    item_minima.take(starts, mode="clip") == minima
                ).tolist():
                    matches = items[
                        starts[i] : np.searchsorted(item_minima, minima[i], "right")
                    ]
                    hits.update(
                        (i * window, (i + 1) * window, item)
                        for item in matches.tolist()
                    )
        return {
            (row, item)
            for start, end, item in hits
            for row in range(
                bounds.searchsorted(start, "right") - 1, bounds[:-1].searchsorted(end)
            )
        }


def _search_blocks(
    batches: Batches, index: Broadcast, search: ContainmentSearchConfig
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, float]]]]:
    """Yield each block of documents with its verified leaks as (row, item ID, containment)."""
    shard = _MinHashIndex(index.value) if index.value.num_rows else None
    for block in rebatch_by_text_size(batches, _SKETCH_BLOCK_BYTES):
        documents = hash_shingles(_normalize_texts(block["text"]), search.width)
        leaks = []
        for row, item in sorted(shard.candidates(documents)) if shard else ():
            item_hashes = shard.shingles[item]
            doc_hashes = documents[row]
            indices = np.searchsorted(item_hashes, doc_hashes)
            overlap = len(
                sorted_set(
                    indices[item_hashes.take(indices, mode="clip") == doc_hashes]
                )
            )
            if 100 * overlap >= search.percent * len(item_hashes):
                leaks.append((row, shard.item_ids[item], overlap / len(item_hashes)))
        yield block, leaks


def _find_leaks_in_batches(
    batches: Batches, index: Broadcast, search: ContainmentSearchConfig
) -> Batches:
    for block, leaks in _search_blocks(batches, index, search):
        if leaks:
            rows, item_ids, containments = zip(*leaks)
            matches = block.select(["doc_id", "row_key"]).take(pa.array(rows))
            matches = matches.append_column("item_id", pa.array(item_ids, pa.int64()))
            yield matches.append_column("containment", pa.array(containments))


def _is_clean(
    text: Column, index: Broadcast, search: ContainmentSearchConfig
) -> Column:
    def is_clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": batch}) for batch in texts)
        for block, leaks in _search_blocks(batches, index, search):
            clean_mask = np.ones(block.num_rows, bool)
            clean_mask[[row for row, _, _ in leaks]] = False
            yield pa.array(clean_mask)

    return arrow_udf(is_clean, "boolean")(text)
