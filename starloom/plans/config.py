"""Star schema job configuration, loaded from TOML or YAML. See ``configs/`` for examples."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from starloom.plans.transforms import read_statement
from starloom.sources.generator import TableShape
from starloom.sources.names import check_name

BUNDLED_CONFIG_DIR = Path(__file__).parent / "configs"
"""Directory of the configuration and SQL files bundled with the library."""


@dataclass(frozen=True, kw_only=True)
class SourceTable:
    """A table that is ingested every hour.

    If ``generate`` is set, synthetic batches are generated from that spec. Otherwise batches are
    read from ``<name>.parquet`` in the job's data directory.
    """

    name: str
    generate: TableShape | None = None


@dataclass(frozen=True, kw_only=True)
class DimensionTable(SourceTable):
    """A dimension whose ``key`` joins to the fact's ``foreign_key``, nested as struct ``alias``.

    If ``optional`` is set, unmatched facts are kept with a null struct. If ``earlier_snapshot``
    is set, the join uses the latest snapshot at or before the run hour.
    """

    foreign_key: str
    alias: str
    key: str = "id"
    optional: bool = False
    earlier_snapshot: bool = False


@dataclass(frozen=True, kw_only=True)
class SemanticTable:
    """A table derived from the wide table by a grouped aggregation or a custom query.

    With ``group_by``, it sums ``metrics`` (all by default) and counts rows if ``count`` is set.
    With ``query``, the SQL reads a single run from ``IDENTIFIER(:wide_table)``. It may also use
    ``params`` and any parameter available to ``StarConfig.wide_query``.

    An aggregation-only query may list the dimension fields it reads in ``weighted_fields``.
    Each input row then represents ``_weight`` identical wide rows, which avoids fan-out from
    duplicate dimension rows when joining the sources.
    """

    name: str
    group_by: Sequence[str] | None = None
    metrics: Sequence[str] | None = None
    count: bool = False
    query: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    weighted_fields: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if (self.group_by is None) == (self.query is None):
            raise ValueError(
                f"semantic table {self.name} needs either group_by or a query"
            )
        if isinstance(self.group_by, str) or isinstance(self.metrics, str):
            raise ValueError(f"group_by and metrics of {self.name} must be lists")


@dataclass(frozen=True, kw_only=True)
class StarConfig:
    """A star schema's tables and join scope (whole tables or only the run hour).

    ``wide_query`` overrides the built-in join. It receives the run key as ``:run_hour``, the
    facts as ``IDENTIFIER(:fact_table)``, and each source table as ``IDENTIFIER(:<table name>)``.
    """

    dataset: str
    fact: SourceTable
    dimensions: Sequence[DimensionTable] = ()
    wide_table: str = "wide_table"
    semantic_tables: Sequence[SemanticTable] = ()
    join_whole_tables: bool = False
    wide_query: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        check_name(self.dataset)
        table_names = [
            *self.source_names,
            self.wide_table,
            *(table.name for table in self.semantic_tables),
        ]
        _check_unique_names("table names", table_names)
        _check_unique_names("dimension aliases", [dim.alias for dim in self.dimensions])

    @property
    def sources(self) -> list[SourceTable]:
        """The fact table followed by the dimension tables."""
        return [self.fact, *self.dimensions]

    @property
    def source_names(self) -> list[str]:
        """The names of the source tables."""
        return [table.name for table in self.sources]

    @property
    def has_plain_join(self) -> bool:
        """Whether the wide table uses the default same-hour inner join."""
        has_join_overrides = any(
            dim.optional or dim.earlier_snapshot for dim in self.dimensions
        )
        return not (has_join_overrides or self.join_whole_tables or self.wide_query)

    def semantic_table(self, name: str) -> SemanticTable:
        """Look up a semantic table by name."""
        return {table.name: table for table in self.semantic_tables}[name]


def _check_unique_names(label: str, names: Sequence[str]) -> None:
    if duplicates := [
        name for name, count in Counter(map(check_name, names)).items() if count > 1
    ]:
        raise ValueError(f"{label} are used more than once: {duplicates}")


def load_config(path: str | Path) -> StarConfig:
    """Load and validate a configuration file.

    ``query_file`` and ``wide_query_file`` are resolved relative to the file. By default, the
    n-th dimension has foreign key ``id_<n>`` and alias ``dim_<n>``. Unknown or missing
    settings raise ``ValueError``.
    """
    path = Path(path)
    settings = _parse_config_file(path)
    dimensions = enumerate(settings.pop("dimensions", []), start=1)
    semantic_tables = settings.pop("semantic_tables", [])
    if wide_query_file := settings.pop("wide_query_file", None):
        settings["wide_query"] = read_statement(path.parent / wide_query_file)
    try:
        return StarConfig(
            fact=SourceTable(**_parse_table_shape(settings.pop("fact", {}))),
            dimensions=[_parse_dimension(index, entry) for index, entry in dimensions],
            semantic_tables=[
                _parse_semantic_table(path.parent, **entry) for entry in semantic_tables
            ],
            **settings,
        )
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _parse_config_file(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"reading {path} needs PyYAML; TOML files need nothing"
        ) from error
    return yaml.safe_load(text) or {}


def _parse_table_shape(entry: Mapping[str, Any]) -> Mapping[str, Any]:
    return (
        {**entry, "generate": TableShape(**entry["generate"])}
        if "generate" in entry
        else entry
    )


def _parse_dimension(index: int, entry: Mapping[str, Any]) -> DimensionTable:
    defaults = {"foreign_key": f"id_{index}", "alias": f"dim_{index}"}
    return DimensionTable(**{**defaults, **_parse_table_shape(entry)})


def _parse_semantic_table(
    config_dir: Path, query_file: str | None = None, **entry: Any
) -> SemanticTable:
    if query_file is not None:
        entry["query"] = read_statement(config_dir / query_file)
    return SemanticTable(**entry)
