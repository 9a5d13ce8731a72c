"""Helpers for the standard star schema that most jobs read: one fact table, three dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.columns import code_columns, key_columns, metric_columns
from starloom.functions.hours import HOUR
from starloom.operators.frames import union_with_label
from starloom.operators.star import Dimension, weighted_join
from starloom.operators.totals import key_name
from starloom.plans.config import BUNDLED_CONFIG_DIR, load_config
from starloom.plans.history import get_history_table
from starloom.plans.star_run import Tables, build_dimensions
from starloom.sources.inputs import read_tables
from starloom.sources.warehouse import Warehouse

STAR_CONFIG_PATH = BUNDLED_CONFIG_DIR / "hourly_star.toml"
STAR_CONFIG = load_config(STAR_CONFIG_PATH)
FACT = STAR_CONFIG.fact.name


def read_sources(spark: SparkSession, data_dir: str) -> Tables:
    """Read the star schema's four source tables, keyed by name."""
    return dict(
        zip(
            STAR_CONFIG.source_names,
            read_tables(spark, data_dir, *STAR_CONFIG.source_names),
        )
    )


def read_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[Dimension]]:
    """Read the fact table and its dimensions."""
    tables = read_sources(spark, data_dir)
    return tables[FACT], build_dimensions(STAR_CONFIG, tables)


def read_weighted(spark: SparkSession, data_dir: str, *field_paths: str) -> DataFrame:
    """Return all hours' weighted wide rows, for aggregates using only the given dimension fields."""
    return weighted_join(*read_star(spark, data_dir), field_paths)


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def reorder_source_columns(df: DataFrame) -> DataFrame:
    """Restore the source column order: id, keys, codes, metrics, then any others."""
    return move_columns_first(
        df, "id", *key_columns(df), *code_columns(df), *metric_columns(df)
    )


def union_semantic_tables(
    tables: Mapping[str, DataFrame], *shared_keys: str
) -> DataFrame:
    """Union the semantic tables, renaming their grouping keys to ``key_1`` and ``key_2``."""
    key_aliases = ["key_1", "key_2"]

    def normalize_keys(name: str) -> DataFrame:
        group_keys = [
            key_name(path) for path in STAR_CONFIG.semantic_table(name).group_by
        ]
        null_keys = {
            alias: lit(None).cast("string") for alias in key_aliases[len(group_keys) :]
        }
        return (
            tables[name]
            .withColumnsRenamed(dict(zip(group_keys, key_aliases)))
            .withColumns(null_keys)
        )

    union_df = union_with_label(
        {name: normalize_keys(name) for name in tables}, "semantic_table"
    )
    return move_columns_first(union_df, "semantic_table", *shared_keys, *key_aliases)


def read_semantic_histories(warehouse: Warehouse) -> DataFrame:
    """Read and union the stored histories of all semantic tables."""
    names = [table.name for table in STAR_CONFIG.semantic_tables]
    return union_semantic_tables(
        {name: get_history_table(warehouse, name).read() for name in names}, HOUR
    )


# SQL fragments shared by the DuckDB queries.

LAST_HOUR_SQL = "(SELECT max(partition_time) FROM fact_table)"

TOTALS_SQL = ", ".join(f"sum(metric_{n}) AS total_metric_{n}" for n in range(1, 6))

WINNERS_SQL = """(
    SELECT partition_time, max(rerun_id) AS rerun_id FROM rerun_log WHERE completed GROUP BY ALL
)"""

NEWEST_RERUN_ROWS_SQL = """(
    SELECT * FROM fact_reruns QUALIFY rerun_id = max(rerun_id) OVER (PARTITION BY partition_time)
)"""

FACTS_AFTER_RERUNS_SQL = f"""(
    SELECT * FROM fact_table ANTI JOIN {WINNERS_SQL} USING (partition_time)
    UNION ALL
    SELECT * EXCLUDE (rerun_id)
    FROM fact_reruns SEMI JOIN {WINNERS_SQL} USING (partition_time, rerun_id)
)"""


def overwrite_hours_sql(base_relation: str, updates_relation: str) -> str:
    """Build SQL for ``base_relation`` with hourly partitions overwritten by ``updates_relation``."""
    return f"""(
        SELECT * FROM {base_relation} ANTI JOIN {updates_relation} USING (partition_time)
        UNION ALL BY NAME
        SELECT * FROM {updates_relation}
    )"""


def wide_sql(fact_relation: str = "fact_table", join: str = "JOIN") -> str:
    """Build the star join SQL, aliasing dimension columns as ``dim_<n>_<column>``."""
    joins = " ".join(
        f"""{join} (SELECT COLUMNS('(.+)') AS 'dim_{n}_\\1' FROM dimension_{n})
            ON dim_{n}_partition_time = partition_time AND dim_{n}_id = id_{n}"""
        for n in (1, 2, 3)
    )
    non_partition_columns = (
        "COLUMNS(lambda name: NOT ends_with(name, 'partition_time'))"
    )
    return (
        f"(SELECT partition_time, {non_partition_columns} FROM {fact_relation} {joins})"
    )


WIDE_SQL = wide_sql()

LAST_WIDE_SQL = f"(SELECT * FROM {WIDE_SQL} WHERE partition_time = {LAST_HOUR_SQL})"


def semantic_history_sql(wide_relation: str) -> str:
    """Build SQL that unions the three semantic tables for every hour in ``wide_relation``."""
    group_keys = {
        "semantic_code_1_totals": ("code1", "NULL::VARCHAR"),
        "semantic_dim_1_code_1_2_totals": ("dim_1_code1", "dim_1_code2"),
        "semantic_dim_2_code_1_totals": ("dim_2_code1", "NULL::VARCHAR"),
    }
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS semantic_table, partition_time, {first_key} AS key_1, {second_key} AS key_2,
                count(*) AS row_count, {TOTALS_SQL}
            FROM {wide_relation} GROUP BY ALL"""
        for name, (first_key, second_key) in group_keys.items()
    )
