"""Build tables from user-supplied, parameterized Spark SQL."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import ReplacedTable


def read_statement(
    query_file: str | Path | None = None, query: str | None = None
) -> str:
    """Return the SQL text from a file or a string. The file takes precedence if both are given."""
    if query_file is not None:
        return Path(query_file).read_text(encoding="utf-8")
    if query is None:
        raise ValueError("give the statement as query_file or as query")
    return query


def run_statement(
    spark: SparkSession, statement: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized query, where ``:name`` is a value and ``IDENTIFIER(:name)`` a table.

    Parameters are bound by Spark, never interpolated into the SQL text. A DataFrame may be
    passed in place of a table name.
    """
    params = params or {}
    df_params = {
        name: value for name, value in params.items() if isinstance(value, DataFrame)
    }
    temp_views = {name: f"{name}_{uuid.uuid4().hex}" for name in df_params}
    try:
        for name, df in df_params.items():
            df.createTempView(temp_views[name])
        return spark.sql(statement, args={**params, **temp_views})
    finally:
        for view in temp_views.values():
            spark.catalog.dropTempView(view)


def transform_to_table(
    destination: ReplacedTable,
    *,
    query_file: str | Path | None = None,
    query: str | None = None,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite a table's data and schema with a query result, leaving it unchanged on failure."""
    statement = read_statement(query_file, query)
    return destination.replace(run_statement(destination.spark, statement, params))
