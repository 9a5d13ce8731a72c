import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import hops, repeats
from starloom.llm.batches import unpack_int_column
from starloom.llm.queries import repeated_passages
from starloom.llm.repeats import remove_duplicate_substrings, tied_suffixes
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    stored_rows,
)


def brute_force_substring_dedup(rows, window=50):
    ranked = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked):
        for pos in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[pos : pos + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if min_rank_by_window[data[pos : pos + window]] < rank:
                duplicate_mask[pos : pos + window] = b"\1" * window
        mask_runs = itertools.groupby(range(len(data)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in mask_runs if is_duplicate]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ], deduped


def make_corpus_with_repeats():
    passage = generate_text(1, 60)
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 30)} {apply_random_edits(passage, n, n % 4)} {generate_text(9 * n, 9)}"
        for n in range(2, 30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "ab" * 4000,
        "ba" * 30,
    ]
    texts += [
        generate_text(77, 40) * 3,
        generate_text(78, 60_000),
        generate_text(78, 30_000),
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=400)) for _ in range(20)]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    shared_text = generate_text(79, 30)
    return [
        *rows,
        rows[3],
        (99, shared_text),
        (99, shared_text + passage),
        (None, shared_text),
        (None, generate_text(80, 20)),
    ]


@pytest.mark.parametrize(
    "window, bucket_suffixes", [(50, 2**21), (50, 20_000), (7, 50_000)]
)
def test_spans_match_brute_force(spark, window, bucket_suffixes):
    rows = make_corpus_with_repeats()
    actual = remove_duplicate_substrings(
        documents(spark, rows), window, bucket_suffixes
    )
    assert_rows_equal(actual, brute_force_substring_dedup(rows, window))


def test_three_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hops, "FAN_OUT", 3)
    rows = make_corpus_with_repeats()
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), bucket_suffixes=70_000),
        brute_force_substring_dedup(rows),
    )


def test_splits_buckets_skewed_by_common_phrase(spark):
    phrase = "a phrase that stands in every document"
    rows = [(n, f"{n // 2:06} {phrase} {n // 2:06}") for n in range(6000)]
    docs = documents(spark, rows)
    assert len(repeats._find_skewed_buckets(repeats._rank_texts(docs), 50, 318, 1000))
    assert_rows_equal(
        remove_duplicate_substrings(docs, bucket_suffixes=1000),
        brute_force_substring_dedup(rows),
    )


def test_resolves_duplicate_and_periodic_texts_before_shuffle():
    texts = [generate_text(1, 200)] * 100 + ["la " * size for size in range(1000, 1100)]
    batch = pa.record_batch({"text": texts, "rank": range(200), "variant": [0] * 200})
    runs, text_bytes = repeats._split_suffix_runs(batch, 50, 8, np.empty(0))
    _, pending = repeats._split_resolved_and_pending(
        repeats._pack_run_payloads(runs, text_bytes, hops.plan_first_stage(8), 0)
    )
    assert unpack_int_column(pending["length"]).sum() < runs["length"].sum() / 30


def build_shuffle_payloads(texts, ranks):
    batch = pa.record_batch({"text": texts, "rank": ranks, "variant": [0] * len(texts)})
    return repeats._pack_run_payloads(
        *repeats._split_suffix_runs(batch, 50, 1, np.empty(0)),
        hops.plan_first_stage(1),
        0,
    )


def get_covered_bytes(spans):
    return {
        (span["rank"], pos)
        for span in spans.to_pylist()
        for pos in range(span["start"], span["end"])
    }


def test_duplicates_across_batches_are_sorted_once(monkeypatch):
    text = generate_text(1, 200).encode()
    sorted_counts = []

    def spy_tied_suffixes(data, starts, depth):
        sorted_counts.append(len(starts))
        return tied_suffixes(data, starts, depth)

    monkeypatch.setattr(repeats, "tied_suffixes", spy_tied_suffixes)
    payloads = pa.concat_tables(
        build_shuffle_payloads([text], [rank]) for rank in reversed(range(20))
    )
    spans = repeats._find_duplicate_spans(payloads, 50)
    assert get_covered_bytes(spans) == set(
        itertools.product(range(1, 20), range(len(text)))
    )
    assert sorted_counts == [len(text) - 49]


def test_handles_bucket_with_only_resolved_runs():
    text = generate_text(1, 200).encode()
    resolved, _ = repeats._split_resolved_and_pending(
        build_shuffle_payloads([text, text], [1, 2])
    )
    assert get_covered_bytes(repeats._find_duplicate_spans(resolved, 50)) == {
        (2, pos) for pos in range(len(text))
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)),
        brute_force_substring_dedup(rows),
    )


@given(st.text("ab\0", min_size=30, max_size=200), st.integers(1, 30))
def test_tied_suffixes_returns_duplicate_windows_in_byte_order(text, depth):
    data = text.encode()
    windows = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    starts, groups = tied_suffixes(data, np.arange(len(windows)), depth)
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[pos] for pos in starts] == duplicates
    assert groups.tolist() == [
        sorted(set(duplicates)).index(window) + 1 for window in duplicates
    ]


def test_repeated_passages_on_sample_data(spark, sample_tables):
    rows = stored_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(rows)
    ]
    assert_rows_equal(repeated_passages(spark, sample_tables), expected)
