"""Helpers for Arrow batches within a task: rebatching, word splitting, shingling and packing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

BLOCK_BYTES = 8 * 2**20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Batches:
    """Rebatch rows, ending each batch with the row that reaches or exceeds ``limit`` bytes."""
    buffered, remaining_bytes = [], limit
    for batch in batches:
        while batch.num_rows:
            cum_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cum_bytes, remaining_bytes)) + 1, batch.num_rows
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cum_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], limit
    if buffered:
        yield pa.concat_batches(buffered)
    # The Python worker outlives the task, and Arrow's pool would otherwise retain batch memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value in ascending order, with the sorted indices where it occurs."""
    order = np.argsort(values, kind="stable")
    if len(order):
        for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            yield int(values[indices[0]]), indices


def texts_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def buffer_to_texts(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array of texts from the output of ``texts_to_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text word counts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return tokens.values.filter(is_word).dictionary_encode(), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across machines."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return 64-bit hashes of each text's ``width``-word shingles, in order, with duplicates.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words, counts = split_words(texts)
    word_hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    ngram_hashes = _hash_ngrams(word_hashes, width)
    return [
        (
            ngram_hashes[start : start + count - width + 1]
            if count >= width
            else _hash_ngrams(word_hashes[start : start + count], max(count, 1))
        )
        for start, count in zip(lengths_to_offsets(counts).tolist(), counts.tolist())
    ]


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(0, len(word_hashes) - width + 1)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= _SHINGLE_BASE
        ngram_hashes += word_hashes[offset : offset + count]
    return ngram_hashes


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def compress(data: bytes, level: int = 1) -> bytes:
    """Compress with zstd, since the shuffle codec does poorly on text and small integers."""
    return zstandard.compress(data, level)


def decompress(data: bytes) -> bytes:
    """Decompress bytes produced by ``compress``."""
    return zstandard.decompress(data)


def pack_ints(numbers: np.ndarray, dtype: type = np.int32) -> bytes:
    """Byte-shuffle integers, grouping bytes of equal significance, and compress the result."""
    numbers = np.ascontiguousarray(numbers, dtype)
    return compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpack_ints(data: bytes, dtype: type = np.int32) -> np.ndarray:
    """Decode integers packed by ``pack_ints``."""
    byte_planes = np.frombuffer(decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def unpack_int_column(column: pa.ChunkedArray, dtype: type = np.int32) -> np.ndarray:
    """Unpack every value in a column and concatenate the integers into one array."""
    return np.concatenate(
        [np.empty(0, dtype), *(unpack_ints(x, dtype) for x in column.to_pylist())]
    )


def pack_codes(codes: np.ndarray) -> bytes:
    """Dictionary-encode and compress vocabulary codes so the most frequent fit in one byte."""
    counts = np.bincount(codes)
    dictionary = np.flatnonzero(counts)
    dictionary = dictionary[np.argsort(-counts[dictionary])]
    ranks = np.empty_like(counts)
    ranks[dictionary] = np.arange(len(dictionary))
    return pack_ints(np.concatenate([[len(dictionary)], dictionary, ranks[codes]]))


def unpack_codes(data: bytes) -> np.ndarray:
    """Decode vocabulary codes packed by ``pack_codes``."""
    numbers = unpack_ints(data)
    dictionary, ranks = np.split(numbers[1:], numbers[:1])
    return dictionary[ranks]
