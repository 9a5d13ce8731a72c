import random

import pytest

from starloom.llm import hops, jaccard
from starloom.llm.components import connected_components
from starloom.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starloom.llm.queries import near_copy_groups
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    stored_rows,
)


def brute_force_clusters(rows, width=5, percent=75):
    shingle_sets = []
    for _, text in rows:
        words = WORD_PATTERN.findall(lower_ascii(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})

    def is_similar(left, right):
        return left and 100 * len(left & right) >= percent * len(left | right)

    neighbors = [
        [index for index, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for member in component:
            component.extend(set(neighbors[member]).difference(component))
        min_doc_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[index]), min_doc_id, max(
            len(neighbors[index]) - 1, 0
        )


def make_corpus_with_duplicates():
    texts = [apply_random_edits(generate_text(1, 150), n, n % 7) for n in range(60)]
    edited_text = generate_text(2, 120)
    for n in range(12):
        texts.append(edited_text := apply_random_edits(edited_text, n, 2))
    texts += [f"{generate_text(3, 60)} {generate_text(100 + n, n)}" for n in range(25)]
    texts += [generate_text(n, 80) for n in range(4, 20)] + [
        generate_text(4, 80).upper(),
        generate_text(5, 80) + "\n",
    ]
    # A Jaccard similarity of 6/8 is exactly at the threshold, and 5/7 is below it.
    texts += [
        generate_text(30, 12),
        generate_text(30, 10),
        generate_text(31, 11),
        generate_text(31, 9),
    ]
    texts += [
        generate_text(32, 30_000),
        apply_random_edits(generate_text(32, 30_000), 1, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (777, generate_text(40, 30)),
        (777, generate_text(41, 30)),
        (None, generate_text(41, 30)),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(width=2, percent=60, fragments=3, tile_sets=7),
    ],
)
def test_clusters_and_neighbor_counts_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_RANGE", 10_000)
    rows = make_corpus_with_duplicates()
    actual = cluster_near_duplicates(documents(spark, rows), join)
    assert_rows_equal(actual, brute_force_clusters(rows, join.width, join.percent))


def test_clusters_match_brute_force_with_three_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_RANGE", 7_500)
    monkeypatch.setattr(hops, "FAN_OUT", 3)
    rows = make_corpus_with_duplicates() + [
        (1000 + n, generate_text(4, 80)) for n in range(60)
    ]
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
        (9, "a b"),
    ]
    docs_df = documents(spark, rows + rows[1:2])
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IN (2, 7, 8, 9)").distinct(),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_tables_without_near_duplicates(spark, rows):
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_near_copy_groups_on_sample_data(spark, sample_tables):
    rows = stored_rows(sample_tables, "documents", "doc_id", "text")
    assert_rows_equal(
        near_copy_groups(spark, sample_tables), brute_force_clusters(rows)
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1500)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000), (None, 5), (4000, None)]
    nodes_by_component = {}
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in actual.collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(301), range(1000, 1500), range(2000, 2002)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))
