import re
import string

import pytest

from starloom.llm.decontamination import (
    ContainmentSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from starloom.llm.queries import benchmark_leaks
from tests.compare import assert_rows_equal
from tests.helpers import get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    stored_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    normalized = re.sub(
        f"[{re.escape(string.punctuation)}]", " ", (text or "").casefold()
    )
    words = normalized.encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_overlaps(rows, items):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize("shard_bytes", [2**20, 12_000])
def test_leaks_of_all_sizes_match_brute_force(spark, shard_bytes):
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([5, 6, 12, 20, 21, 40, 90, 700] * 4)
    ]
    texts = [
        f"{generate_text(50 + n, 300)} {apply_random_edits(text, n, n // 8)} {generate_text(99, n)}"
        for n, text in items
    ]
    item_words = items[6][1].split(" ")
    texts += [
        f"{' '.join(item_words[45:])} {generate_text(100, 50_000)} {' '.join(item_words[:45])}"
    ]
    texts += [items[5][1].upper().replace(" ", "!\n"), items[2][1], *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    items += [items[0], (None, items[3][1]), (90, None), (91, ""), (92, "Two Words")]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    config = ContainmentSearchConfig(shard_bytes=shard_bytes)
    expected = list(brute_force_overlaps(rows, items))
    assert any(containment < 0.9 for *_, containment in expected)
    assert_rows_equal(
        find_leaks(documents(spark, rows), benchmark_df, config).drop("row_key"),
        expected,
    )


def test_reports_and_drops_only_contaminated_row_for_duplicate_id(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 90)), (1, generate_text(2, 90)), (None, None)]
    )
    benchmark_df = spark.createDataFrame(
        [(7, generate_text(1, 20)), (3, generate_text(1, 30))], ITEM_SCHEMA
    )
    assert_rows_equal(
        contamination_report(docs_df, benchmark_df),
        [(1, True, 2, 1.0, "3,7"), (1, False, 0, 0.0, ""), (None, False, 0, 0.0, "")],
    )
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df), docs_df.collect()[1:])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "a b c d e")])
    benchmark_df = spark.createDataFrame([(1, "a b c d e")], ITEM_SCHEMA)
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    assert contamination_report(documents(spark, []), benchmark_df).isEmpty()


def test_benchmark_leaks_on_sample_data(spark, larger_tables):
    rows = stored_rows(larger_tables, "documents", "doc_id", "text")
    leaks = brute_force_overlaps(
        rows, stored_rows(larger_tables, "benchmark", "item_id", "text")
    )
    actual = benchmark_leaks(spark, larger_tables).filter("contaminated")
    assert_rows_equal(actual.select("doc_id"), {leak[:1] for leak in leaks})


@pytest.mark.parametrize("shard_bytes", [2**20, 500])
def test_rows_are_dropped_without_a_shuffle(spark, shard_bytes):
    items = [(n, generate_text(900 + n, 30)) for n in range(4)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 80)),
        (20, generate_text(2, 400_000)),
        (0, None),
    ]
    contaminated_rows = [
        (20 + n, f"{generate_text(n, 60)} {text}") for n, text in items
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    docs_df = documents(
        spark, [*contaminated_rows[:2], *clean_rows, *contaminated_rows[2:]]
    )
    filtered_df = drop_contaminated(
        docs_df, benchmark_df, ContainmentSearchConfig(shard_bytes=shard_bytes)
    )
    assert "Exchange" not in get_final_plan(filtered_df)
    assert_rows_equal(filtered_df, documents(spark, clean_rows))
