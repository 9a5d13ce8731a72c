import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.gru import END_SYMBOL, BPTTWindow, init_weights, log_likelihoods
from starloom.llm.language_model import NetworkConfig, score_documents
from starloom.llm.queries import language_model_scores
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    lower_ascii,
    generate_text,
    stored_rows,
)


def compute_laplace_scores(rows, is_held_out):
    tokenized_docs = [
        [*WORD_PATTERN.findall(lower_ascii(text)), None] for _, text in rows
    ]
    counts = Counter(
        x
        for (n, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(n)
        for x in tokens
    )
    denominator = counts.total() + len(counts) + 1
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        num_in_vocab = sum(token in counts for token in tokens)
        score = math.fsum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), num_in_vocab, counts.total(), score


def make_random_weights(dtype=np.float64):
    rng = np.random.default_rng(1)
    initial_weights = init_weights(np.zeros(9), hidden=3)
    return {
        name: rng.normal(0, 0.7, values.shape).astype(dtype)
        for name, values in initial_weights.items()
    }


def compute_reference_score(weights, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(3)
    previous = END_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = weights["input"] @ np.append(weights["embedding"][previous], 1)
        hidden_proj = weights["recurrent"] @ state
        update, reset = np.split(1 / (1 + np.exp(-(input_proj + hidden_proj)[:6])), 2)
        state = (1 - update) * state + update * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        total += log_softmax(weights["classes"] @ np.append(state, 1))[symbol // 3]
        total += log_softmax(weights["members"][symbol // 3] @ np.append(state, 1))[
            symbol % 3
        ]
        previous = symbol
    return total


def test_batched_log_likelihoods_match_sequential_reference():
    rng = np.random.default_rng(0)
    weights = make_random_weights(np.float32)
    lengths = np.array([1, 5000, 2, 3000, 1, *rng.integers(1, 400, 40)])
    sequences = [
        np.append(rng.integers(1, 9, n - 1), END_SYMBOL).astype(np.uint16)
        for n in lengths
    ]
    actual = log_likelihoods(weights, np.concatenate(sequences), lengths)
    assert actual == pytest.approx(
        [compute_reference_score(weights, sequence) for sequence in sequences], rel=1e-6
    )


@pytest.mark.parametrize("scale", [1, 300])
def test_symbol_probabilities_sum_to_one(scale):
    weights = {
        name: values * scale for name, values in make_random_weights(np.float32).items()
    }
    window = BPTTWindow(
        weights, np.full((1, 9), 4), np.arange(9)[None], np.ones((3, 9), np.float32)
    )
    assert np.exp(window.log_likelihoods).sum() == pytest.approx(1, rel=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = make_random_weights()
    inputs, targets = rng.integers(0, 9, (2, 6, 4))
    state = rng.normal(size=(3, 4))
    loss_weights = rng.random((6, 4))
    gradients = BPTTWindow(weights, inputs, targets, state).gradients(loss_weights)
    for name, values in weights.items():
        perturbation = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            -(
                BPTTWindow(weights | {name: x}, inputs, targets, state).log_likelihoods
                * loss_weights
            ).sum()
            for x in (values + perturbation, values - perturbation)
        )
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_counts_and_baseline_scores_match_brute_force(spark):
    texts = [generate_text(n, 200) for n in range(40)] + [
        generate_text(99, 30_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    actual = score_documents(
        documents(spark, rows), col("doc_id") % 3 == 0, NetworkConfig(classes=8)
    )
    actual = actual.collect()
    expected = compute_laplace_scores(rows, lambda n: n is not None and n % 3 == 0)
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    ordered = [[f"w{(start + n) % 20}" for n in range(300)] for start in range(400)]
    shuffled = [rng.sample(words, len(words)) for words in ordered[:10]]
    rows = [(n, " ".join(words)) for n, words in enumerate(shuffled + ordered)]
    config = NetworkConfig(classes=6, lanes=8)
    scores_df = score_documents(documents(spark, rows), col("doc_id") < 20, config)
    held_out = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert all(row.score < row.base_score for row in held_out[:10])
    assert all(row.score > row.base_score / 5 for row in held_out[10:])


@pytest.mark.parametrize("rows", [[], [(1, "never trained on"), (2, None)]])
def test_tables_without_training_text(spark, rows):
    actual = score_documents(
        documents(spark, rows), lit(True), NetworkConfig(classes=4, turns=1)
    )
    assert_rows_equal(
        actual.filter("score < 0").drop("score"),
        compute_laplace_scores(rows, lambda _: True),
    )


def test_language_model_scores_beat_unigram_baseline_on_held_out_documents(
    spark, larger_tables
):
    rows = stored_rows(larger_tables, "documents", "doc_id", "text")
    actual = language_model_scores(spark, larger_tables).collect()
    expected = compute_laplace_scores(
        rows, lambda n: zlib.crc32(str(n).encode()) % 7 == 2
    )
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
