"""All names, numbers, addresses and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from starloom.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    mask_personal_data,
    train_span_classifier,
)
from starloom.llm.queries import personal_data_spans
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, stored_rows


def passes_luhn(value):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", value)][::-1]
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda x: 8 <= len(re.findall("[0-9]", x)) <= 15,
    ),
}

MASKING_CASES = {
    "😀 Write to jo.e@mail.example.org.": "😀 Write to <EMAIL>.",
    "root@10.0.0.1 and 999.1.1.1": "<EMAIL> and 999.1.1.1",
    "Call +1 (202) 555-0147 or (202) 555-0199": "Call <PHONE> or <PHONE>",
    "4111 1111 1111 1111, amex 378282246310005": "<CARD>, amex <CARD>",
    "+1 (202) 555-0147 4111111111111111 5555555555554444": "<PHONE> <CARD> <CARD>",
    "SSN 123-45-6789, born on 31.12.1980": "SSN <NATIONAL_ID>, born on <BIRTH_DATE>",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN <IBAN>",
    "password=0123456789abcdefgh from 2001:db8::1": "password=<SECRET> from <IP>",
    "Dear Ilka Varnish, Mary Quill lives at 12 Elm Street": (
        "Dear <NAME>, <NAME> lives at <ADDRESS>"
    ),
}

NON_PII_TEXTS = [
    "Order 1234567890123456 shipped in 2024 at 12:30:45",
    "commit 0123456789abcdef0123, published 2020-01-31",
    "The Blue River runs 300 miles; part 000-12-3456",
]


def test_rule_based_spans_match_reference_regexes(spark, sample_tables, tmp_path):
    rng = random.Random(0)
    parts = [
        "1",
        "25",
        "0255",
        "256",
        ".",
        ".",
        ".1",
        "@",
        "a.b",
        "_",
        "+",
        "-",
        " ",
        "(",
        "😀",
    ]
    parts += ["4111111111111111", "+4930", "1.2.3"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS + list(MASKING_CASES))] + [
        (None, "a@b.c_d@e.f")
    ] * 2
    rows += stored_rows(sample_tables, "documents", "doc_id", "text")
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, spans_by_digest = [], {}
    for doc_id, text in rows:
        text = text or ""
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        spans_by_digest[digest] = set(sum(spans, []))
        expected.append((doc_id, *map(len, spans), digest))
    actual = personal_data_spans(spark, str(tmp_path)).collect()
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(
        spans_by_digest[row.base_sha256] <= set(row.spans.split(",")) for row in actual
    )


def test_masks_pii_and_preserves_other_text(spark):
    cases = MASKING_CASES | {text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS}
    actual = mask_personal_data(documents(spark, enumerate(cases)))
    assert_rows_equal(actual, documents(spark, enumerate(cases.values())))


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.cc " * 20_000,
    ]
    docs = documents(spark, enumerate(texts))
    actual = mask_personal_data(docs, train_span_classifier(docs.limit(0))).select(
        "doc_id", "text"
    )
    assert_rows_equal(actual, enumerate([*texts[:2], "<EMAIL>", "é <EMAIL> " * 20_000]))


def test_estimates_reliabilities_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    expected = np.array([0.97, 0.9, 0.75, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = labels * np.where(rng.random((50_000, 4)) < expected, 1, -1)
    votes *= rng.random((50_000, 4)) < 0.7
    actual = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert actual == pytest.approx(expected, abs=0.015)


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
