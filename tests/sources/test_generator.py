import math
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from starloom.functions.draws import random_code, random_key, random_metric
from starloom.sources.generator import TableShape, generate_table
from tests.compare import assert_rows_equal

ROWS = 60_000


@pytest.fixture(scope="module")
def table(spark):
    return (
        generate_table(spark, TableShape(ROWS, keys=2, codes=2, metrics=2))
        .toArrow()
        .to_pandas()
    )


def test_default_shape(spark):
    df = generate_table(spark)
    assert df.count() == 10
    assert df.columns == ["id", "code1", "code2", "metric_1", "metric_2", "metric_3"]


def test_ids_are_sequential_from_one_and_no_values_are_null(table):
    assert sorted(table["id"]) == list(range(1, ROWS + 1))
    assert not table.isna().any().any()


def test_keys_and_metrics_are_uniform(table):
    counts = table["id_1"].value_counts()
    assert sorted(counts.index) == list(range(1, 11))
    assert (counts - ROWS / 10).abs().max() < 1.5 * math.sqrt(ROWS)
    assert table["metric_1"].between(1, 100).all()
    assert table["metric_1"].mean() == pytest.approx(50.5, abs=140 / math.sqrt(ROWS))
    assert table["metric_1"].std() == pytest.approx(99 / math.sqrt(12), rel=0.01)


def test_code_letters_are_uniform_at_each_position(table):
    assert set(table["code1"].str.len()) == {10}
    for position in range(10):
        counts = Counter(table["code1"].str[position])
        assert set(counts) == set(string.ascii_letters)
        assert (
            sum((count - ROWS / 52) ** 2 for count in counts.values()) / (ROWS / 52)
            < 110
        )


def test_random_values_are_uncorrelated(table):
    letters = {
        f"{code}_{position}": table[code].str[position].map(ord)
        for code in ("code1", "code2")
        for position in range(10)
    }
    numeric_pdf = table.select_dtypes("number").assign(
        **letters, next=table["metric_1"].shift()
    )
    correlations = numeric_pdf.corr().abs().to_numpy()
    assert (correlations > 5 / math.sqrt(ROWS)).sum() == len(correlations)


def test_values_do_not_depend_on_partitioning(spark):
    row_id = col("id")
    random_cols = [random_key(row_id, "a", 1, 9), random_code(row_id, "b")]
    random_cols.append(random_metric(row_id, "c", 0, 1))
    assert_rows_equal(
        *(spark.range(200, numPartitions=n).select(*random_cols) for n in (1, 7))
    )


def test_seed_determines_values(spark):
    first, same_seed, different_seed = (
        generate_table(spark, seed=seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != different_seed


def test_ranges_and_code_length_are_configurable(spark):
    shape = TableShape(
        50, 1, 1, 1, key_range=(-1, 0), code_length=3, metric_range=(5, 5)
    )
    df = generate_table(spark, shape).select("id_1", length("code1"), "metric_1")
    assert_rows_equal(df.distinct(), [(-1, 3, 5.0), (0, 3, 5.0)])


def test_key_range_is_configurable_per_column(spark):
    df = generate_table(spark, TableShape(500, keys=2, key_ranges={"id_2": (40, 42)}))
    bounds = (agg_func(key) for key in ("id_1", "id_2") for agg_func in (F.min, F.max))
    assert_rows_equal(df.agg(*bounds), [(1, 10, 40, 42)])
    with pytest.raises(ValueError, match="id_3"):
        TableShape(keys=2, key_ranges={"id_3": (1, 2)})


def test_allows_zero_rows_and_rejects_negative_counts(spark):
    assert generate_table(spark, TableShape(rows=0)).isEmpty()
    with pytest.raises(ValueError, match="metrics"):
        TableShape(metrics=-1)
