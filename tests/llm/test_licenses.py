import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.licenses import Signature, load_bundled_signatures, scan_licenses
from starloom.llm.queries import BASE_PHRASES, license_labels
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii, stored_rows

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "Apache License, Version 2.0, or the GNU Affero General Public Licence": [
        "agpl",
        "apache-2.0",
    ],
    "© 2020 Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Ich komme mit dem Zug, Apache pilots use common sense in public.": [],
}


def test_assigns_most_specific_label(spark):
    actual = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert_rows_equal(actual.select("doc_id", "labels"), enumerate(NOTICES.values()))


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        Signature("inner", 99, "b", "b"),
        Signature("left", 50, "a", "a b c"),
        Signature("right", 60, "d", "c d"),
        Signature("twin", 60, "c", "c d"),
        Signature("gated", 90, "absent", "e"),
    ]
    (row,) = scan_licenses(documents(spark, [(1, "A, b; c-d e. b")]), rules).collect()
    assert sorted((x.start, x.end, x.label, x.suppressed) for x in row.detections) == [
        (0, 3, "left", True),
        (1, 2, "inner", True),
        (2, 4, "right", False),
        (2, 4, "twin", True),
        (5, 6, "inner", False),
    ]
    assert (row.labels, row.score) == (["inner", "right"], 0.99)


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.sampled_from(load_bundled_signatures()), st.data())
def test_every_rule_match_contains_its_keyword(rule, data):
    words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
    assert rule.keyword in words and 0 < rule.priority <= 100


def test_base_phrase_positions_match_brute_force(spark, sample_tables, tmp_path):
    rows = stored_rows(sample_tables, "documents", "doc_id", "text")
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "cc cc by by écc by CC_BY",
        "All rights reserved. " * 20_000,
    ]
    rows += [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        label_by_offset = {
            i: phrase.label
            for phrase in BASE_PHRASES
            for i in range(len(words))
            if words[i : i + phrase.pattern.count(" ") + 1] == phrase.pattern.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted(set(label_by_offset.values())))
        expected.append(
            (doc_id, len(words), len(label_by_offset), *offset_bounds, labels)
        )
    actual = license_labels(spark, str(tmp_path)).collect()
    assert_rows_equal([row[:6] for row in actual], expected)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
