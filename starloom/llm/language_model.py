"""Score documents with a GRU language model trained on the corpus itself.

The network predicts symbols. The most frequent words each get their own symbol. Other words map
to a suffix bucket symbol and get an add-one smoothed probability within it, with one count
reserved for unseen words. Every word therefore has a probability, and only the fixed-size network
is sent to all tasks. The full word counts stay in a distributed table.

Texts are tokenized once into dictionary-encoded blocks. Counts and joins run on the per-block
dictionaries, so no word becomes a hot key. Training is a single epoch split into rounds: in each
round, every task trains on a subset of its documents, and the weights are averaged across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    right,
    when,
    xxhash64,
)

from starloom.llm import corpus
from starloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack_ints,
    split_words,
    rebatch_by_text_size,
    unpack_ints,
    unpack_int_column,
)
from starloom.llm.gru import GRUTrainer, Weights, init_weights, log_likelihoods
from starloom.sources.folders import staged, staging

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""

_BLOCKS_PER_SCORING_BATCH = 4

_DOCUMENT_FIELDS = "doc_id array<long>, held_out array<boolean>, n_tokens array<long>"
_WORD_BLOCKS_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, positions binary, words array<struct<word:string,uses:long>>"
)
_SYMBOL_BLOCKS_SCHEMA = f"""{_DOCUMENT_FIELDS}, n_known array<long>, base_score array<double>,
    score array<double>, symbols binary"""
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,
    score double"""


@dataclass(frozen=True)
class NetworkConfig:
    """Settings for a network of ``classes`` squared symbols, a quarter for rare-word suffixes.

    Backpropagation is truncated to ``steps`` tokens, over ``lanes`` parallel sequences. ``turns``
    is the number of training rounds, after each of which weights are averaged across tasks.
    """

    hidden: int = 16
    classes: int = 48
    lanes: int = 512
    steps: int = 16
    turns: int = 4
    learning_rate: float = 0.02

    def __post_init__(self):
        if (
            not 2 <= self.classes <= 256
            or min(self.hidden, self.lanes, self.steps, self.turns) < 1
        ):
            raise ValueError("sizes must be positive, and classes from 2 to 256")


def score_documents(
    docs: DataFrame, held_out: Column, network: NetworkConfig = NetworkConfig()
) -> DataFrame:
    """Train on documents that are not ``held_out`` (null means false), then score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text has only the end token. Duplicate rows are counted separately. Returns per row:

    * ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, its count of tokens seen in training;
    * ``train_tokens``, the total number of training tokens;
    * ``base_score``, the text's log10 probability under an add-one smoothed unigram model;
    * ``score``, its log10 probability under the GRU model. It varies slightly with partitioning,
      which determines each task's training data. Without training text, all symbols are equally
      likely.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = corpus.repartition_if_small(
        docs.select(corpus.doc_id(), is_held_out, corpus.text())
    )
    word_blocks = corpus.stage_blocks(
        texts.mapInArrow(_index_words, _WORD_BLOCKS_SCHEMA)
    )
    blocks, counts = _encode_word_blocks(word_blocks, network.classes**2)
    weights = init_weights(counts, network.hidden)
    for turn in range(network.turns):
        weights = _run_training_round(blocks, weights, network, turn)
    scores = blocks.mapInArrow(
        partial(_score_partition, weights=weights), _SCORES_SCHEMA
    )
    train_tokens = lit(int(counts.sum())).cast("long").alias("train_tokens")
    return scores.select(*scores.columns[:4], train_tokens, "base_score", "score")


def _encode_word_blocks(
    word_blocks: DataFrame, n_symbols: int
) -> tuple[DataFrame, np.ndarray]:
    """Return blocks with words replaced by symbols and word scores, plus the count per symbol."""
    block_words = word_blocks.select(col("block").alias("owner"), posexplode("words"))
    block_words = block_words.select(
        "owner", col("pos").alias("slot"), "col.word", "col.uses"
    )
    train_words = block_words.filter(col("uses") > 0)
    with staging(
        train_words.groupBy("word").agg(F.sum("uses").alias("count"))
    ) as word_counts:
        ranked = word_counts.filter(col("word") != _END_TOKEN).orderBy(
            desc("count"), "word"
        )
        n_suffix_buckets = n_symbols // 4
        frequent = (
            ranked.limit(n_symbols - n_suffix_buckets - 1)
            .select(xxhash64("word"))
            .collect()
        )
        with_symbols = partial(
            _assign_symbol_ids,
            frequent=[x for (x,) in frequent],
            endings=n_suffix_buckets,
        )
        counts, distinct_counts = np.zeros((2, n_symbols), np.int64)
        totals = (
            with_symbols(word_counts)
            .groupBy("symbol")
            .agg(F.sum("count"), F.count("*"))
        )
        for symbol, count, n_distinct in totals.collect():
            counts[symbol], distinct_counts[symbol] = count, n_distinct
        smoothed_counts = (
            counts + distinct_counts + (np.arange(n_symbols) > len(frequent))
        )
        encode_fn = partial(
            _encode_block,
            symbol_shares=np.maximum(smoothed_counts, 1),
            all_shares=counts.sum() + distinct_counts.sum() + 1,
        )
        with_counts = block_words.join(word_counts, "word", "left").fillna(0, "count")
        lookups = with_symbols(with_counts).select("owner", "slot", "symbol", "count")
        cogrouped = (
            word_blocks.drop("words").groupBy("block").cogroup(lookups.groupBy("owner"))
        )
        return (
            staged(
                cogrouped.applyInArrow(
                    lambda a, b: encode_fn(a, b), _SYMBOL_BLOCKS_SCHEMA
                )
            ),
            counts,
        )


def _assign_symbol_ids(
    words: DataFrame, frequent: list[int], endings: int
) -> DataFrame:
    """Assign symbol ids in order: end token, words with ``frequent`` hashes, suffix buckets."""
    lookup_columns = {
        "hash": pa.array(frequent, pa.int64()),
        "own": np.arange(1, len(frequent) + 1),
    }
    lookup = broadcast(words.sparkSession.createDataFrame(pa.table(lookup_columns)))
    suffix_symbol = (
        pmod(xxhash64(right("word", lit(3))), lit(endings)) + len(frequent) + 1
    )
    symbol = when(col("word") == _END_TOKEN, 0).otherwise(
        coalesce("own", suffix_symbol)
    )
    joined = words.join(lookup, xxhash64("word") == col("hash"), "left")
    return joined.select(*words.columns, symbol.cast("int").alias("symbol"))


def _run_training_round(
    blocks: DataFrame, weights: Weights, network: NetworkConfig, turn: int
) -> Weights:
    """Run one training round and average the tasks' weights, weighted by token count."""
    task_weights = blocks.select("held_out", "n_tokens", "symbols").mapInArrow(
        partial(_train_partition, weights=weights, network=network, turn=turn),
        "number long, value float, tokens long",
    )
    mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    means = (
        task_weights.groupBy("number")
        .agg(mean.alias("value"))
        .toArrow()
        .sort_by("number")
    )
    if not means.num_rows:
        return weights
    ends = np.cumsum([values.size for values in weights.values()])
    parts = np.split(means["value"].to_numpy().astype(np.float32), ends[:-1])
    return {
        name: part.reshape(weights[name].shape) for name, part in zip(weights, parts)
    }


def _to_single_list_array(values) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _index_words(batches: Batches) -> Batches:
    """Yield one row per block with its token dictionary, training counts and token indices."""
    for block in rebatch_by_text_size(batches):
        words, counts = split_words(pc.ascii_lower(block["text"].cast(pa.string())))
        tokens = pa.concat_arrays([words.dictionary, pa.array([_END_TOKEN])])
        positions = np.insert(
            words.indices.to_numpy(), np.cumsum(counts), len(tokens) - 1
        )
        is_training = np.repeat(~block["held_out"].to_numpy(False), counts + 1)
        train_counts = np.bincount(positions[is_training], minlength=len(tokens))
        yield pa.record_batch(
            {
                "doc_id": _to_single_list_array(block["doc_id"]),
                "held_out": _to_single_list_array(block["held_out"]),
                "n_tokens": _to_single_list_array(counts + 1),
                "positions": [pack_ints(positions)],
                "words": _to_single_list_array(
                    pa.StructArray.from_arrays([tokens, train_counts], ["word", "uses"])
                ),
            }
        )


def _encode_block(
    block: pa.Table, words: pa.Table, symbol_shares: np.ndarray, all_shares: int
) -> pa.Table:
    """Encode a block as symbols. At this stage, ``score`` only sums log10 P(word | symbol)."""
    words = words.sort_by("slot")
    symbols = words["symbol"].to_numpy()
    counts = words["count"].to_numpy()
    positions = unpack_int_column(block["positions"])
    starts = lengths_to_offsets(block["n_tokens"][0].values.to_numpy())[:-1]
    per_word = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + 1) / all_shares),
        "score": np.log10((counts + 1) / symbol_shares[symbols]),
    }
    columns = {name: block[name] for name in ("doc_id", "held_out", "n_tokens")}
    for name, values in per_word.items():
        columns[name] = _to_single_list_array(
            np.add.reduceat(values[positions], starts)
        )
    return pa.table({**columns, "symbols": [pack_ints(symbols[positions], np.uint16)]})


def _unpack_blocks(batches: Batches):
    """Yield each block as a record batch of documents and a flat array of their symbols."""
    for batch in batches:
        names = [name for name in batch.schema.names if name != "symbols"]
        for row, symbols in enumerate(batch["symbols"]):
            documents = pa.record_batch(
                {name: batch[name][row].values for name in names}
            )
            yield documents, unpack_ints(symbols.as_py(), np.uint16)


def _train_partition(
    batches: Batches, weights: Weights, network: NetworkConfig, turn: int
) -> Batches:
    learning_rate = network.learning_rate * (1 - turn / network.turns)
    trainer = GRUTrainer(weights, network.lanes, network.steps, learning_rate)
    for documents, symbols in _unpack_blocks(batches):
        train_mask = np.arange(documents.num_rows) % network.turns == turn
        train_mask &= ~documents["held_out"].to_numpy(False)
        trainer.read(symbols[np.repeat(train_mask, documents["n_tokens"].to_numpy())])
    if trainer.tokens:
        values = np.concatenate([part.ravel() for part in trainer.weights.values()])
        token_counts = np.full(len(values), trainer.tokens)
        yield pa.record_batch(
            {"number": np.arange(len(values)), "value": values, "tokens": token_counts}
        )


def _score_partition(batches: Batches, weights: Weights) -> Batches:
    blocks = _unpack_blocks(batches)
    # Parallel sequences are as long as the longest document, so filling many takes several blocks.
    while group := list(islice(blocks, _BLOCKS_PER_SCORING_BATCH)):
        documents = pa.concat_batches([documents for documents, _ in group])
        symbols = np.concatenate([symbols for _, symbols in group])
        symbol_log_probs = log_likelihoods(
            weights, symbols, documents["n_tokens"].to_numpy()
        )
        scores = documents["score"].to_numpy() + symbol_log_probs / math.log(10)
        yield documents.drop_columns("score").append_column("score", pa.array(scores))
