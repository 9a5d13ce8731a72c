"""Check each built-in query against its DuckDB reference SQL, where one exists."""

from __future__ import annotations

import inspect

import pytest

from starloom.queries.catalogue import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "facts_only"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


def test_only_random_approximate_ml_and_file_queries_lack_reference_sql():
    assert sorted(QUERIES.keys() - STATEMENTS.keys()) == [
        "approx_distinct_by_period",
        "approx_hot_keys",
        "approx_metric_quantiles",
        "compact_streamed_hours",
        "generate_source_table",
        "generated_star_run",
        "member_segments",
        "predict_missing_codes",
        "sampled_star_totals",
        "wide_metric_regression",
    ]
