"""SentencePiece encoding via a sharded lookup table of distinct chunks, and decoding.

If no piece has a whitespace marker after another character, pieces never cross word boundaries.
A text can then be split into chunks (a run of markers plus the following word) whose token ids
do not depend on neighboring chunks. Each distinct chunk in the corpus is therefore tokenized
only once:

1. Blocks of documents are dictionary-encoded as distinct chunks plus a chunk index per position.
2. Each block sends its chunks to the lookup table shards, so even the most frequent word is
   shuffled once per block. Each shard tokenizes the chunks it has not cached yet.
3. The token ids are shuffled back to their block and reassembled in position order.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import arrow_udf, col, inline, octet_length
from sentencepiece import SentencePieceProcessor

from starloom.llm import corpus
from starloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    group_indices_by_value,
    compress,
    buffer_to_texts,
    decompress,
    hash_strings,
    texts_to_buffer,
    pack_ints,
    pack_codes,
    rebatch_by_text_size,
    unpack_ints,
    unpack_int_column,
    unpack_codes,
)

_MARKER = "▁"
_IDS_PER_BATCH = 2**18
_SHARD_BYTES = 128 * 2**20

# Any built-in normalization or whitespace collapsing would change this text.
_PROBE_TEXT = " A  ﬁ é\t\n "

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_BLOCKS_SCHEMA = """doc_ids array<long>, lengths binary, positions binary,
    requests array<struct<shard:long,lengths:binary,chunks:binary>>"""


def encode(
    docs: DataFrame, model_path: str, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the model's token ``ids`` for each row, without BOS or EOS ids.

    A null or empty text has no ids. Raises ``ValueError`` if chunks cannot be encoded
    independently: the model has pieces that span words, normalizes text, or lacks byte fallback.

    Each lookup table shard is held in memory, so there is one per ``shard_bytes`` of text and at
    least one per shuffle partition. Sharding does not affect the result.
    """
    model = Path(model_path).read_bytes()
    return _cogroup_blocks_with_lookups(docs, model, shard_bytes).applyInArrow(
        _assemble_token_ids, _ENCODED_SCHEMA
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode token ids to text. A null array gives empty text; an out-of-range id fails the job."""
    return arrow_udf(_make_decoder(Path(model_path).read_bytes()), "string")(ids)


def round_trip(
    docs: DataFrame, model_path: str, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Return the output of ``encode`` plus a ``decoded`` column with the ids decoded to text.

    Each task runs both steps in one Python worker; chaining ``encode`` and ``decode`` needs two.
    """
    model = Path(model_path).read_bytes()
    decode_batch = _make_decoder(model)

    def encode_and_decode(block: pa.Table, answers: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(block, answers)
        return encoded.append_column("decoded", decode_batch(encoded["ids"].chunk(0)))

    cogrouped = _cogroup_blocks_with_lookups(docs, model, shard_bytes)
    return cogrouped.applyInArrow(
        encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string"
    )


def _cogroup_blocks_with_lookups(
    docs: DataFrame, model: bytes, shard_bytes: int
) -> PandasCogroupedOps:
    """Cogroup each block of documents with its chunk lookup results."""
    _require_independent_chunks(SentencePieceProcessor(model_proto=model))
    min_shards = corpus.estimate_partition_count(
        docs, octet_length(corpus.text()), shard_bytes
    )
    shards = max(min_shards, corpus.get_shuffle_partitions(docs.sparkSession))
    texts = corpus.repartition_if_small(docs.select(corpus.doc_id(), corpus.text()))
    blocks = corpus.stage_blocks(
        texts.mapInArrow(partial(_split_into_chunks, shards=shards), _BLOCKS_SCHEMA)
    )
    requests = blocks.select(col("block").alias("asker"), inline("requests"))
    lookups = requests.repartition(shards, "shard").mapInArrow(
        partial(_look_up_chunks, model=model),
        "asker long, shard long, lengths binary, ids binary",
    )
    return blocks.drop("requests").groupBy("block").cogroup(lookups.groupBy("asker"))


def _make_decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    surfaces = _build_surface_table(SentencePieceProcessor(model_proto=model))

    def decode_batch(rows: pa.Array) -> pa.Array:
        rows = rows.fill_null([]) if rows.null_count else rows
        groups = group_indices_by_value(rows.offsets.to_numpy()[:-1] // _IDS_PER_BATCH)
        texts = [
            _decode_ids(rows.slice(indices[0], len(indices)), surfaces, model)
            for _, indices in groups
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode_batch


def _require_independent_chunks(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(len(processor))))
    if any(_MARKER in piece.lstrip(_MARKER) for piece in pieces):
        raise ValueError("the model has pieces that cross white-space markers")
    if processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", _MARKER):
        raise ValueError(
            "the model must mark the first word and leave the text as it is"
        )
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError("the model must fall back on bytes for unknown characters")


def _split_into_chunks(batches: Batches, shards: int) -> Batches:
    """Yield one row per block, with markers stored as spaces and chunks indexed in shard order."""
    for block in rebatch_by_text_size(batches):
        texts = pc.replace_substring(block["text"].cast(pa.string()), _MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, doc_offsets = texts_to_buffer(prefixed)
        is_boundary = np.frombuffer(data + b" ", np.uint8) == ord(" ")
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[doc_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = buffer_to_texts(data, chunk_offsets).dictionary_encode()
        chunk_ids = np.empty(len(chunks.dictionary), np.int32)
        requests = []
        next_id = 0
        for shard, indices in group_indices_by_value(
            hash_strings(chunks.dictionary) % shards
        ):
            # Sort chunks lexicographically to improve compression.
            indices = indices[
                pc.sort_indices(chunks.dictionary.take(indices)).to_numpy()
            ]
            chunk_ids[indices] = np.arange(next_id, next_id + len(indices))
            next_id += len(indices)
            words, word_offsets = texts_to_buffer(chunks.dictionary.take(indices))
            requests.append(
                (shard, pack_ints(np.diff(word_offsets)), compress(words, level=6))
            )
        request_type = pa.struct(
            {"shard": pa.int64(), "lengths": pa.binary(), "chunks": pa.binary()}
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, block.num_rows], block["doc_id"]
                ),
                "lengths": [
                    pack_ints(np.diff(np.searchsorted(chunk_offsets, doc_offsets)))
                ],
                "positions": [pack_ints(chunk_ids[chunks.indices.to_numpy()])],
                "requests": pa.array([requests], pa.list_(request_type)),
            }
        )


def _look_up_chunks(batches: Batches, model: bytes) -> Batches:
    """Look up token ids in a per-task cache, tokenizing chunks on a cache miss."""
    processor = SentencePieceProcessor(model_proto=model)
    # The processor adds a chunk's leading marker only if text follows, so seed the lone marker.
    cache = {b" ": array("i", [processor.piece_to_id(_MARKER)]).tobytes()}
    for batch in batches:
        for row in range(batch.num_rows):
            (request,) = batch.slice(row, 1).to_pylist()
            offsets = lengths_to_offsets(unpack_ints(request["lengths"]))
            chunks = buffer_to_texts(
                decompress(request.pop("chunks")), offsets
            ).to_numpy(False)
            uncached = [chunk for chunk in chunks if chunk not in cache]
            for chunk, ids in zip(
                uncached, processor.encode([x[1:] for x in uncached], num_threads=1)
            ):
                cache[chunk] = array("i", ids).tobytes()
            encoded = [cache[chunk] for chunk in chunks]
            request["lengths"] = pack_ints(
                np.fromiter(map(len, encoded), np.int32) // 4
            )
            request["ids"] = pack_codes(np.frombuffer(b"".join(encoded), np.int32))
            yield pa.RecordBatch.from_pylist([request])


def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    lengths = unpack_int_column(answers["lengths"])
    ids = np.concatenate([lengths[:0], *map(unpack_codes, answers["ids"].to_pylist())])
    per_position = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        unpack_int_column(block["positions"])
    )
    offsets = per_position.offsets.to_numpy()[
        lengths_to_offsets(unpack_int_column(block["lengths"]))
    ]
    per_document = pa.ListArray.from_arrays(offsets, per_position.values)
    return pa.table({"doc_id": block["doc_ids"][0].values, "ids": per_document})


def _build_surface_table(processor: SentencePieceProcessor) -> pa.Array:
    """Return the surface bytes of every token id, followed by their start-of-text variants.

    Entries are null for control and unknown ids, which encoding never produces.
    """
    regular_forms, initial_forms = [], []
    for token_id, piece in enumerate(
        processor.id_to_piece(list(range(len(processor))))
    ):
        if processor.is_byte(token_id):
            forms = [bytes([int(piece[1:-1], 16)])] * 2
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            forms = [None, None]
        else:
            forms = [
                x.replace(_MARKER, " ").encode()
                for x in (piece, piece.removeprefix(_MARKER))
            ]
        regular_forms.append(forms[0])
        initial_forms.append(forms[1])
    return pa.array(regular_forms + initial_forms, pa.binary())


def _decode_ids(rows: pa.ListArray, surfaces: pa.Array, model: bytes) -> pa.Array:
    """Concatenate token bytes, falling back to the processor for special ids or invalid UTF-8."""
    ids = rows.flatten().to_numpy().astype(np.int64)
    vocab_size = len(surfaces) // 2
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"ids must be from 0 to {vocab_size - 1}")
    offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
    ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b"")
    texts = [_decode_utf8_or_none(data) for data in joined.to_pylist()]
    if None in texts:
        processor = SentencePieceProcessor(model_proto=model)
        texts = [
            processor.decode(row.as_py()) if x is None else x
            for row, x in zip(rows, texts)
        ]
    return pa.array(texts, pa.string())


def _decode_utf8_or_none(data: bytes | None) -> str | None:
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None
