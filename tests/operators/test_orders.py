"""Tests for order parsing and reporting. All payloads, including malformed ones, are synthetic."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starloom.functions.documents import report_line
from starloom.operators.orders import order_report, parse_orders
from tests.awkward import PAYLOADS
from tests.compare import assert_rows_equal
from tests.helpers import create_df


def documents(spark, payloads):
    return create_df(spark, "doc_id int, payload string", *enumerate(payloads))


def refuse(constant):
    raise ValueError(constant)


def parse_with_stdlib(payload):
    """Return the expected status and entries using the standard library's JSON parser."""
    if payload is None:
        return "missing", None
    try:
        value = json.loads(payload, parse_int=float, parse_constant=refuse)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    if not all(isinstance(amount, float) for amount in value.values()):
        return "bad_amount", None
    return "good", sorted(value.items())


def assert_matches_stdlib(spark, payloads):
    for row in parse_orders(documents(spark, payloads)).collect():
        entries = None if row.entries is None else sorted(map(tuple, row.entries))
        assert (row.status, entries) == parse_with_stdlib(row.payload), repr(
            row.payload
        )


def test_edge_case_payloads_match_stdlib(spark):
    sentinel_injections = ['{},{"end":1}]', '{},{"end":1}', '{"end":1}', "{}]"]
    sentinel_injections += ['1,{"\\u0065nd":1}]', "{},{}"]
    numbers = [
        "01",
        "+1",
        "1.",
        ".5",
        "1e",
        "--1",
        "1 2",
        "-0",
        "1E+2",
        "1e-400",
        "9" * 30,
    ]
    numbers += [
        "1e400",
        "-1e400",
        "Infinity",
        '"NaN"',
        '"Infinity"',
        "0x10",
        "1_0",
        "1d",
        "٣",
    ]
    syntax_cases = [
        '{"a\nb":1}',
        '{"a\\qb":1}',
        "{a:1}",
        '{"a":1}\f',
        '﻿{"a":1}',
        '{"a":1/**/}',
    ]
    syntax_cases += [
        '{"a":1 "b":2}',
        '{"a":[1,],"a":2}',
        '{"a":{"b":1,"b":2},"a":3}',
        '"{}"',
        " ",
        "[]",
    ]
    syntax_cases += [
        '{":1,":2,"}":3, "" : -0.5E-1 }',
        '{"a\x7f\u2028":1}',
        '{"\x1f":1}',
        "{ }",
        "{,}",
    ]
    amount_cases = [
        f'{{"{key}": {number}}}' for number in numbers for key in ("a", "\\u0061")
    ]
    assert_matches_stdlib(
        spark, PAYLOADS + sentinel_injections + amount_cases + syntax_cases
    )


def test_fuzzed_payloads_match_stdlib(spark):
    rng = random.Random(3)
    seed_payloads = [payload for payload in PAYLOADS if payload]

    def generate_fuzzed_payload() -> str:
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 1e.-s'])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    assert_matches_stdlib(spark, [generate_fuzzed_payload() for _ in range(20_000)])


KEYS = st.sampled_from(["1", "01", "end"]) | st.text(max_size=4)
VALUES = (
    st.floats(-1e9, 1e9)
    | st.integers(-999, 999)
    | st.sampled_from([None, "1", True, [1], {}])
)
ENTRIES = st.tuples(KEYS, st.booleans(), VALUES).map(
    lambda entry: f"{json.dumps(entry[0], ensure_ascii=entry[1])}: {json.dumps(entry[2])}"
)
OBJECTS = st.lists(ENTRIES, max_size=5).map(
    lambda entries: "{" + ", ".join(entries) + "}"
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(OBJECTS, min_size=20, max_size=20))
def test_generated_objects_match_stdlib(spark, payloads):
    assert_matches_stdlib(spark, payloads)


def test_parses_large_document_without_truncation(spark):
    entries = ", ".join(f'"{i % 60_000}": {i}' for i in range(100_000))
    payloads = [f"{{{entries}}}", f'{{"\\u0030": null, {entries}}}', f"{{{entries}}} x"]
    total = math.fsum(range(40_000, 100_000))
    parsed = parse_orders(documents(spark, payloads))
    assert_rows_equal(
        parsed.select("status", "order_count", "total_order_value"),
        [("good", 60_000, total), ("good", 60_000, total), ("malformed", None, None)],
    )


def test_report_excludes_all_entries_of_invalid_documents(spark):
    payloads = ['{"7": 1200.1, "8": 36.6}', "{}", '{"7": 5, "9": null}', None]
    assert_rows_equal(
        order_report(parse_orders(documents(spark, payloads))),
        [(2, 2, 2, 1236.7, "Total order value is: 1236.70")],
    )


def test_report_is_zero_for_empty_input(spark):
    report = order_report(parse_orders(documents(spark, [])))
    assert_rows_equal(report, [(0, 0, 0, 0.0, "Total order value is: 0.00")])


def test_report_line_has_no_thousands_separators_or_exponent(spark):
    totals = create_df(spark, "total double", (-1234567890123.456,), (None,))
    assert_rows_equal(
        totals.select(report_line(col("total"))),
        [("Total order value is: -1234567890123.46",), (None,)],
    )


@pytest.mark.parametrize("column", ["status", "entries", "total_order_value"])
def test_strict_mode_raises_regardless_of_selected_column(spark, column):
    parsed = parse_orders(documents(spark, ['{"1": 2}', '{"1": "2"}']), strict=True)
    with pytest.raises(PySparkException, match="bad order document: bad_amount"):
        parsed.select(column).collect()
