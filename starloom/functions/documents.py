"""Parse order documents: JSON objects mapping order id to amount, such as ``{"1001": 301.27}``.

``from_json`` alone is too permissive for monetary data: it ignores text after the first value,
keeps duplicate keys, and cannot distinguish ``"5"`` from ``5`` when reading values as strings.
The expressions in this module handle those cases.

Several of them reference their argument more than once, so pass a column rather than an expensive
expression. See ``starloom.operators.orders.parse_orders`` for how to chain them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match exactly one JSON object with numeric values and no escapes in its keys. Possessive
# quantifiers keep matching linear and avoid stack overflows on documents of any length.
_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_PLAIN_ENTRY = rf'{_SPACE}"[^"\\\x00-\x1f]*+"{_SPACE}:{_SPACE}{_NUMBER}{_SPACE}'
_PLAIN_OBJECT = (
    rf"\A{_SPACE}\{{(?:{_PLAIN_ENTRY}(?:,{_PLAIN_ENTRY})*+|{_SPACE})\}}{_SPACE}\z"
)

_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_END_SENTINEL = '{"end":1}'


def _wrap_payload(payload: Column) -> Column:
    """Wrap the payload in a JSON array that ends with a sentinel.

    Every string in the payload is prefixed with ``s``, so a quoted amount no longer parses as a
    number and no payload can collide with the sentinel. The array has two elements and ends with
    the sentinel only if the payload is exactly one JSON value.
    """
    prefixed_payload = regexp_replace(payload, _STRING_TOKEN, '"s$1')
    return concat(lit("["), prefixed_payload, lit(f",{_END_SENTINEL}]"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _parse_plain_entries(payload: Column) -> Column:
    """Extract the entries of a payload matching ``_PLAIN_OBJECT``, including duplicate keys."""
    keys = regexp_extract_all(payload, lit('"([^"]*+)"'))
    amounts = regexp_extract_all(payload, lit(r'"[^"]*+"\s*+:([^,}]++)'))
    return arrays_zip(
        keys.alias("key"), amounts.try_cast("array<double>").alias("value")
    )


def _parse_json_entries(payload: Column) -> Column:
    """Parse entries, including duplicate keys. Return null if the payload is not one object."""

    def decode_entry(entry: Column) -> Column:
        # The parser returns a number that overflows a double as "Infinity", including the quotes.
        amount = btrim(entry["value"], lit('"')).try_cast("double")
        return struct(substr(entry["key"], lit(2)).alias("key"), amount.alias("value"))

    def extract_entries(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & map_contains_key(get(elements, 1), "end")
        return when(is_valid, transform(map_entries(get(elements, 0)), decode_entry))

    elements = from_json(
        _wrap_payload(payload), "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(elements, extract_entries)


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last value.

    Duplicates are found by sorting, so the cost stays near linear in the number of entries.
    """

    def add_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"), index.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last_for_key(item: Column, index: Column) -> Column:
            return ~item["key"].eqNullSafe(get(sorted_entries, index + 1)["key"])

        return F.filter(sorted_entries, is_last_for_key)["entry"]

    has_duplicates = size(array_distinct(entries["key"])) < size(entries)
    deduplicated = _evaluate_once(
        sort_array(transform(entries, add_index)), keep_last_per_key
    )
    return when(has_duplicates, deduplicated).otherwise(entries)


def parse_unique_entries(payload: Column) -> Column:
    """Return the last value for each key as an unordered ``array<struct<key, value>>``.

    Values that are not JSON numbers become null. The array is null unless the payload is exactly
    one standard JSON object. Plain documents take a regex-only fast path, which is about twice as
    fast as a JSON parser when all keys are distinct.
    """
    fast_path = when(payload.rlike(_PLAIN_OBJECT), _parse_plain_entries(payload))
    return _evaluate_once(
        fast_path.otherwise(_parse_json_entries(payload)), _deduplicate_entries
    )


def is_json_value(payload: Column) -> Column:
    """Check whether the payload is exactly one standard JSON value of any type."""
    elements = from_json(_wrap_payload(payload), "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def sum_entries(entries: Column) -> Column:
    """Sum the amounts, returning 0 for no entries and null if any amount is null."""
    return aggregate(entries["value"], lit(0.0), lambda total, amount: total + amount)


def report_line(total: Column) -> Column:
    """Format the report line for a total, with two decimals and no thousands separators."""
    return when(total.isNotNull(), format_string("Total order value is: %.2f", total))
