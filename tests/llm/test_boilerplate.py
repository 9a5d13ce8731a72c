from collections import Counter

from starloom.llm.boilerplate import strip_boilerplate
from starloom.llm.queries import line_rule_verdicts
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    stored_rows,
)


def compute_expected_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    duplicate_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    num_repeated_words = len(
        {i + offset for i in duplicate_starts for offset in range(8)}
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    metrics = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return doc_id, *metrics, failed


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a b " * 50_000,
        "x #\n \n \nx #\nx # \n<>",
    ]
    texts += [
        f"{generate_text(1, 9)} {generate_text(2, size)} {generate_text(1, 9)}"
        for size in (41, 42, 40_000)
    ]
    rows = [*enumerate(texts), (3, texts[-2]), (3, texts[-2]), (None, "no id")]
    actual = strip_boilerplate(documents(spark, rows)).collect()
    assert_rows_equal(
        [row[:7] for row in actual], [compute_expected_metrics(*row) for row in rows]
    )
    assert_rows_equal(
        [(row.doc_id, row.text) for row in actual],
        [(n, text or "") for n, text in rows],
    )


def test_removes_repeated_lines_per_host(spark):
    footer = generate_text(0, 30)
    bodies = [generate_text(n, 40) for n in range(1, 31)]
    cases = [
        ("big", f"{body}\n\nPage {n}: {footer}", body + "\n", True)
        for n, body in enumerate(bodies[:10])
    ]
    cases += [("big", f"PAGE 99 {footer}!\nlittle else", "little else", False)]
    cases += [
        ("big", f"in ten\n{body}", f"in ten\n{body}", True) for body in bodies[10:20]
    ]
    cases += [("big", bodies[20], bodies[20], True)] * 15
    cases += [(None, f"menu\n{body}\nmenu", body, True) for body in bodies[:3]]
    cases += [("other", f"Page 1: {footer}", f"Page 1: {footer}", True)]
    docs_df = documents(
        spark, enumerate(case[1] for case in cases), [case[0] for case in cases]
    )
    actual = strip_boilerplate(docs_df).select("doc_id", "text", "kept")
    assert_rows_equal(actual, [(n, *case[2:]) for n, case in enumerate(cases)])


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(documents(spark, [])).isEmpty()


def test_line_rule_verdicts_on_sample_data(spark, larger_tables):
    rows = stored_rows(larger_tables, "documents", "doc_id", "text")
    actual = line_rule_verdicts(spark, larger_tables).collect()
    assert_rows_equal(
        [row[:7] for row in actual], [compute_expected_metrics(*row) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert sum(row.kept for row in actual) > 0.99 * sum(
        not row.base_failed for row in actual
    )
