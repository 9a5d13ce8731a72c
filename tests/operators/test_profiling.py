"""Tests for profiling batches that are too large for a single task."""

import re

from pyspark.sql.functions import col, lit, when

from starloom.operators import sizing
from starloom.operators.profiling import profile_columns
from starloom.sources.folders import staged
from tests.compare import assert_rows_equal
from tests.helpers import FIRST, get_final_plan


def test_large_batch_is_profiled_exactly_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_PORTION_BYTES", 4_000, raising=False)
    code_col = when(col("id") % 4 > 0, "same").alias("code1")
    hour_col = lit(FIRST).alias("partition_time")
    df = staged(spark.range(20_000, numPartitions=1).select("id", code_col, hour_col))
    profile = profile_columns(df)
    [num_partitions] = re.findall(
        r"rangepartitioning\(.*, (\d+)\), REPARTITION", get_final_plan(profile)
    )
    assert sizing.expected_bytes(df) / int(num_partitions) <= 4_000
    assert_rows_equal(
        profile.drop("partition_time"),
        [
            ("id", 20_000, 0, 20_000, 0.0, 19_999.0),
            ("code1", 20_000, 5_000, 1, 4.0, 4.0),
        ],
    )
