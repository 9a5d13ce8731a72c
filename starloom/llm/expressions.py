"""Column expressions for processing text within a single row in near-linear time."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    from_json,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
    when,
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(F.array(value), lambda x: func(x))[0]


def struct_array_literal(rows: Iterable[Mapping], fields: str) -> Column:
    """Build a constant array of structs that is a single plan node regardless of its length."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def index_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return when(start < end, sequence(start, end - 1)).otherwise(F.array())


def indices_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``."""
    return array_compact(transform(values, lambda x, i: when(predicate(x), i)))


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    The stride doubles on each pass, because building the result by appending takes quadratic time.
    """

    def scan_pass(acc: Column, stride: Column) -> Column:
        def combine_at_index(x: Column, i: Column) -> Column:
            return when(i < stride, x).otherwise(combine(acc[i - stride], x))

        return transform(acc, combine_at_index)

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(powers, lambda n: F.pow(2, n).cast("int")), array, scan_pass
        )

    return bind_once(values, scan)
