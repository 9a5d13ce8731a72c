import random

import pytest

from starloom.llm.quality import (
    QualityModel,
    classify_quality,
    drop_low_quality,
    with_site_priors,
)
from starloom.sources.inputs import read_tables
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_with_capped_training_sample(spark, larger_tables):
    docs, labels = read_tables(spark, larger_tables, "documents", "labels")
    scores = classify_quality(
        docs, labels.filter("doc_id % 2 = 0"), QualityModel(max_labelled=150)
    )
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in held_out) > 0.97 * len(held_out)


def test_sparse_site_priors_shrink_towards_parent_prior(spark):
    rng = random.Random(0)
    rates = {
        (n, 10 * n + k): 0.1 + 0.6 * (n % 2) + 0.1 * k
        for n in range(20)
        for k in range(3)
    }
    rows = [
        (*site, float(rng.random() < rate)) for site, rate in [*rates.items()] * 300
    ]
    rows += [(50, 500, 0.0), (51, 510, 0.0), (51, 510, 0.0), (1, 19, 0.0), (1, 19, 0.0)]
    scored_df = spark.createDataFrame(rows, "host long, path long, good double")
    priors_df, global_prior = with_site_priors(scored_df)
    priors = dict(priors_df.groupBy("path").avg("path_prior").collect())
    assert all(
        priors[path] == pytest.approx(rate, abs=0.08)
        for (_, path), rate in rates.items()
    )
    assert priors[500] == pytest.approx(global_prior)
    assert 0.2 < priors[510] < global_prior < 0.7 < priors[19]


def test_site_prior_decides_borderline_documents(spark):
    borderline = generate_text(0, 50).upper()
    cases = [("good", generate_text(n, 50), 1) for n in range(40)]
    cases += [("spam", generate_text(n, 50).replace(" ", "$$$ "), 0) for n in range(40)]
    cases += [
        ("good", borderline, 0),
        ("spam", borderline, 1),
        ("spam", generate_text(50, 50), None),
    ]
    cases += [("good", generate_text(51, 50).replace(" ", "$$$ "), None)]
    docs = documents(
        spark, enumerate(case[1] for case in cases), [case[0] for case in cases]
    )
    labels = spark.createDataFrame(
        list(enumerate(case[2] for case in cases)), LABEL_SCHEMA
    )
    assert_rows_equal(
        drop_low_quality(docs, labels), docs.filter("doc_id < 40 OR doc_id IN (80, 82)")
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (8, 1)]])
def test_keeps_edge_case_rows_without_negative_examples(spark, labels):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (0, None),
        (None, "no id"),
    ]
    actual = classify_quality(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert_rows_equal(
        actual.select("doc_id", "kept"), [(doc_id, True) for doc_id, _ in rows]
    )


def test_handles_empty_input(spark):
    assert classify_quality(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    ).isEmpty()
