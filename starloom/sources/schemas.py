"""Schema evolution: a batch may add or omit columns, but may not change a column's type.

Columns are matched by name, ignoring case, position and nullability. Without this check, Spark
would silently cast a changed type on insert, or accept the files and fail on a later read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from starloom.functions.columns import quoted


@dataclass(frozen=True)
class ColumnMatch:
    """A column's fields in the stored and batch schemas, with ``None`` where it is missing."""

    stored: StructField | None
    batch: StructField | None

    @property
    def name(self) -> str:
        """The column name, using the stored table's casing if the column exists there."""
        return (self.stored or self.batch).name

    @property
    def stored_type(self) -> str | None:
        """The stored column's SQL type string."""
        return self.stored and self.stored.dataType.simpleString()

    @property
    def batch_type(self) -> str | None:
        """The batch column's SQL type string."""
        return self.batch and self.batch.dataType.simpleString()

    @property
    def change(self) -> str:
        """The kind of schema change: ``added``, ``absent``, ``retyped`` or ``same``."""
        if self.stored is None:
            return "added"
        if self.batch is None:
            return "absent"
        return "same" if self.stored_type == self.batch_type else "retyped"

    @property
    def allowed(self) -> bool:
        """Whether a load accepts this change."""
        return self.change != "retyped"


class SchemaConflict(ValueError):
    """Raised when a batch changes the type of a stored column."""

    def __init__(self, table: str, conflicts: list[ColumnMatch]):
        details = "; ".join(
            f"{column.name} is stored as {column.stored_type} but delivered as {column.batch_type}"
            for column in conflicts
        )
        super().__init__(f"batch refused by {table}: {details}")
        self.conflicts = conflicts


def match_columns(
    stored_schema: StructType, batch_schema: StructType
) -> list[ColumnMatch]:
    """Match columns by name, returning stored columns in order followed by new batch columns."""
    batch_fields = {field.name.lower(): field for field in batch_schema}
    if len(batch_fields) < len(batch_schema):
        raise ValueError(f"the batch names a column twice: {batch_schema.names}")
    stored_columns = [
        ColumnMatch(field, batch_fields.pop(field.name.lower(), None))
        for field in stored_schema
    ]
    return stored_columns + [
        ColumnMatch(None, field) for field in batch_fields.values()
    ]


def conform(batch_df: DataFrame, stored_schema: StructType, table: str) -> DataFrame:
    """Align a batch with the stored schema, null-filling missing columns and appending new ones."""
    columns = match_columns(stored_schema, batch_df.schema)
    if conflicts := [column for column in columns if not column.allowed]:
        raise SchemaConflict(table, conflicts)
    missing_columns = {
        column.name: lit(None).cast(column.stored.dataType)
        for column in columns
        if column.change == "absent"
    }
    ordered_df = batch_df.withColumns(missing_columns).selectExpr(
        *(quoted((column.batch or column.stored).name) for column in columns)
    )
    return ordered_df.toDF(*(column.name for column in columns))
