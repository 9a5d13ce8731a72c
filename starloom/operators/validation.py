"""Row-level validation that determines which rows are loaded and which are quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from starloom.functions.columns import (
    CODE_LENGTH,
    METRIC_RANGE,
    all_of,
    any_of,
    code_columns,
    key_columns,
    metric_columns,
    quoted,
)
from starloom.functions.hours import HOUR
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged

VERDICT = "verdict"
OK = "ok"

# Stricter than a cast, which would also accept 'NaN', '1e3' and '2.5d' as numbers.
_DECIMAL_PATTERN = r"\A *+-?[0-9]++(?:\.[0-9]++)? *+\z"


def validate_facts(
    facts: DataFrame,
    code_length: int = CODE_LENGTH,
    metric_range: tuple[float, float] = METRIC_RANGE,
) -> DataFrame:
    """Add a ``verdict`` column naming the first check that each fact fails.

    ``repeated_id``: the id is duplicated within the hour. ``null_key``: a foreign key is
    null. ``bad_code``: a code is not ``code_length`` ASCII letters. ``bad_metric``: a metric is
    outside ``metric_range``. Otherwise ``ok``; null codes and metrics are allowed.

    Duplicate ids are computed and staged first. They are normally few enough to broadcast,
    which avoids shuffling the facts or holding all rows for an id in one window partition.
    """
    id_counts_df = facts.groupBy(HOUR, "id").agg(count("*").alias("_copies"))
    duplicate_ids_df = staged(id_counts_df.filter(col("_copies") > 1))
    code_pattern = rf"\A[A-Za-z]{{{code_length}}}\z"
    verdict = (
        when(col("_copies").isNotNull(), "repeated_id")
        .when(any_of(map(isnull, key_columns(facts))), "null_key")
        .when(
            any_of(~col(name).rlike(code_pattern) for name in code_columns(facts)),
            "bad_code",
        )
        .when(
            any_of(~col(name).between(*metric_range) for name in metric_columns(facts)),
            "bad_metric",
        )
        .otherwise(OK)
    )
    join_keys = {"id": "_repeated_id", HOUR: "_repeated_hour"}
    flagged_df = join_on_hot_key(
        facts, duplicate_ids_df.withColumnsRenamed(join_keys), join_keys, "left"
    )
    return flagged_df.select(*map(quoted, facts.columns), verdict.alias(VERDICT))


def repair_numbers(
    batch_df: DataFrame, column_names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast string columns to double, returning the parsed and unparseable rows separately.

    A value is parseable if it is null or a plain decimal with optional surrounding spaces.
    Unparseable rows keep their original strings.
    """
    string_columns = {name: col(quoted(name)) for name in column_names}
    is_parseable = all_of(
        column.isNull() | column.rlike(_DECIMAL_PATTERN)
        for column in string_columns.values()
    )
    double_columns = {
        name: column.try_cast("double") for name, column in string_columns.items()
    }
    return batch_df.filter(is_parseable).withColumns(double_columns), batch_df.filter(
        ~is_parseable
    )
