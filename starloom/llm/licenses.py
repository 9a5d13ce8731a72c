"""Detect license and rights statements using an ordered list of signature rules.

Text is normalized to lowercase words. Each rule has a keyword that appears in all its matches and
acts as a prefilter, so most texts skip every rule's regex. When detections overlap, one contained
in another is suppressed; for partial overlaps, the lower-priority one is suppressed. All
processing is row-local and uses only DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm import corpus
from starloom.llm.expressions import (
    indices_where,
    bind_once,
    struct_array_literal,
    lower_ascii,
    prefix_scan,
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rank:int,label:string,priority:int,keyword:string,pattern:string"


@dataclass(frozen=True)
class Signature:
    """A detection rule whose ``pattern`` matches whole lowercase words joined by single spaces.

    Every match must contain the word ``keyword``. ``priority``, from 1 to 100, is the confidence
    that a match indicates ``label``.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


def load_bundled_signatures() -> list[Signature]:
    """Load the bundled rules from ``license_signatures.txt``, in file order."""
    lines = (
        resources.files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
    )
    rows = (
        line.split(maxsplit=3) for line in lines.splitlines() if line and line[0] != "#"
    )
    return [Signature(label, int(priority), *rest) for label, priority, *rest in rows]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters. A detection has zero-based
    word offsets ``start`` and ``end`` (exclusive), its rule's ``label``, ``priority`` and
    ``pattern``, and a ``suppressed`` flag. Priority ties go to the earlier rule. ``labels`` holds
    the sorted distinct labels of unsuppressed detections, and ``score`` is their highest priority
    divided by 100. A null or empty text has no words, no labels and a score of 0.
    """
    signatures = load_bundled_signatures() if signatures is None else signatures
    ordered = sorted(signatures, key=lambda rule: -rule.priority)
    rules = struct_array_literal(
        ({"rank": n, **asdict(rule)} for n, rule in enumerate(ordered)), _RULE_SCHEMA
    )
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in ordered}))), " ")
    texts = corpus.repartition_if_small(docs.select(corpus.doc_id(), corpus.text()))
    words = regexp_extract_all(lower_ascii(col("text")), lit(_WORD), 0)
    tokenized = texts.select("doc_id", words.alias("words"))
    with_keywords = tokenized.withColumn("present", array_intersect("words", keywords))
    candidate_rules = F.filter(
        rules, lambda rule: array_contains("present", rule.keyword)
    )
    matches = bind_once(
        array_join("words", " "),
        lambda text: sort_array(
            flatten(
                transform(candidate_rules, lambda rule: _find_rule_matches(text, rule))
            )
        ),
    )
    detections = when(
        size("present") > 0, bind_once(matches, _resolve_overlaps)
    ).otherwise(array())
    n_words = size("words").cast("long").alias("n_words")
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return with_keywords.select(
        "doc_id", n_words, detections.alias("detections")
    ).select(
        "*",
        sort_array(array_distinct(unsuppressed.label)).alias("labels"),
        (coalesce(array_max(unsuppressed.priority), lit(0)) / 100).alias("score"),
    )


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return a rule's matches as structs that sort by start, then longest first, then by rank."""

    def extract_spans(marked_words: Column) -> Column:
        return zip_with(
            indices_where(marked_words, lambda word: word.startswith("<")),
            indices_where(marked_words, lambda word: word.endswith(">")),
            lambda first, last: struct(
                first.alias("start"),
                (first - last).alias("shortness"),
                rule.alias("rule"),
                (last + 1).alias("end"),
            ),
        )

    whole_word_pattern = concat(lit("(?<![^ ])(?:"), rule.pattern, lit(")(?![^ ])"))
    return bind_once(
        split(regexp_replace(text, whole_word_pattern, lit("<$0>")), " "), extract_spans
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Convert sorted matches to detections, flagging those suppressed by an overlapping match."""

    def find_outermost(max_ends: Column) -> Column:
        is_new_max = transform(
            max_ends, lambda end, i: ~end.eqNullSafe(get(max_ends, i - 1))
        )
        return indices_where(is_new_max, lambda flag: flag)

    def find_unsuppressed(outer_indices: Column) -> Column:
        # Outermost matches have ascending starts and ends, so the match length bounds the search.
        def is_unsuppressed(match_index: Column, position: Column) -> Column:
            current = matches[match_index]

            def is_suppressed_by(other: Column) -> Column:
                overlaps = (other.start < current.end) & (current.start < other.end)
                return (overlaps & (other.rule.rank < current.rule.rank)).eqNullSafe(
                    True
                )

            neighbors = sequence(
                position + current.shortness, position - current.shortness
            )
            return ~exists(
                neighbors,
                lambda i: is_suppressed_by(get(matches, get(outer_indices, i))),
            )

        return F.filter(outer_indices, is_unsuppressed)

    def flag_suppressed(unsuppressed_indices: Column) -> Column:
        suppressed_indices = array_except(
            transform(matches, lambda _, i: i), unsuppressed_indices
        )
        return sort_array(
            concat(
                build_detections(unsuppressed_indices, False),
                build_detections(suppressed_indices, True),
            )
        )

    def build_detections(indices: Column, suppressed: bool) -> Column:
        def to_detection(match_index: Column) -> Column:
            match = matches[match_index]
            span_fields = (match[name].alias(name) for name in ("start", "end"))
            rule_fields = (
                match.rule[name].alias(name)
                for name in ("label", "priority", "pattern")
            )
            return struct(
                *span_fields, *rule_fields, lit(suppressed).alias("suppressed")
            )

        return transform(indices, to_detection)

    outer_indices = bind_once(
        prefix_scan(matches.end, lambda a, b: greatest(a, b)), find_outermost
    )
    return bind_once(bind_once(outer_indices, find_unsuppressed), flag_suppressed)
