"""PII detection and masking with weak supervision, requiring no hand-labelled spans.

1. Regex patterns generate candidate spans, and several types of labelers vote on each one.
2. Candidates are aggregated into a count per combination of votes and shape. The number of
   combinations is bounded by the labelers, regardless of corpus size.
3. Expectation-maximisation uses labeler agreement to estimate each labeler's reliability per PII
   kind, which gives every combination a probabilistic label (Ratner et al., 2016).
4. A logistic span classifier is trained on these labels. It also uses the span's shape as a
   feature, so it can classify candidates on which the labelers abstain or disagree.

Documents are processed with DataFrame functions only, and no text is shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    floor,
    from_json,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from starloom.functions.columns import all_of
from starloom.llm import corpus
from starloom.llm.expressions import index_range, bind_once, prefix_scan, total
from starloom.llm.logistic import fit_logistic, sigmoid
from starloom.llm.pii_labelers import DETECTORS, KINDS, LABELERS, Detector, votes

_CONTEXT_CHARACTERS = 48

# A span's shape is the cross of its length bucket and its digit-ratio bucket.
_LENGTHS, _DIGIT_SHARES = 7, 4
_NUM_SHAPES = _LENGTHS * _DIGIT_SHARES

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``reliabilities`` and classifier ``weights`` for each of ``KINDS``.

    Weights are ordered as vote weights, shape weights, then the intercept.
    """

    reliabilities: np.ndarray
    weights: np.ndarray


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on all candidate spans in ``docs``. Kinds with no candidates fall back to the prior."""
    return _train_on_candidates(docs, _find_candidates(corpus.text()))


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, training on ``docs`` if no classifier is given.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``certain``
    flag. The flag marks well-formed email addresses, IPv4 addresses, card numbers and international
    phone numbers, which the classifier cannot reject. Spans may overlap, and are sorted by
    ``KINDS`` order and then by start offset. Null or empty text yields no spans.
    """
    texts = corpus.repartition_if_small(docs.select(corpus.doc_id(), corpus.text()))
    return texts.select("doc_id", _detect_spans(docs, classifier).alias("spans"))


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans merge and take the first one's kind. Null or PII-free text is unchanged.
    """
    text = col("text")
    masked = bind_once(
        _detect_spans(docs, classifier),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text),
    )
    return corpus.repartition_if_small(docs).withColumn("text", masked)


def estimate_reliabilities(vote_matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Assumes labelers make independent errors and are no worse than chance. Single-vote patterns
    carry no information about reliability, and are dropped because they would slow convergence.
    """
    is_informative = (vote_matrix != 0).sum(axis=1) > 1
    vote_matrix = vote_matrix[is_informative]
    counts = counts[is_informative]
    reliabilities = np.full(vote_matrix.shape[1], _PRIOR_RELIABILITY)
    while True:
        pii_probs = sigmoid(vote_matrix @ _log_odds(reliabilities))
        num_correct = (counts * pii_probs) @ (vote_matrix > 0) + (
            counts * (1 - pii_probs)
        ) @ (vote_matrix < 0)
        num_correct += _PRIOR_RELIABILITY * _PRIOR_VOTES
        updated = np.maximum(
            num_correct / (counts @ (vote_matrix != 0) + _PRIOR_VOTES), 0.5
        )
        if np.abs(updated - reliabilities).max() < 1e-6:
            return updated
        reliabilities = updated


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _train_on_candidates(docs: DataFrame, candidates: Column) -> SpanClassifier:
    candidates_df = corpus.repartition_if_small(docs.select("text")).select(
        inline_outer(candidates)
    )
    pattern_counts = candidates_df.groupBy("kind", "votes", "shape").count().collect()
    params_by_kind = [
        _fit_kind(
            sorted(
                (*row.votes, row.shape, row["count"])
                for row in pattern_counts
                if row.kind == i
            )
        )
        for i in range(len(KINDS))
    ]
    return SpanClassifier(*map(np.stack, zip(*params_by_kind)))


def _fit_kind(patterns: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    table = np.array(patterns, np.int64).reshape(-1, len(LABELERS) + 2)
    vote_matrix = table[:, :-2]
    shapes = table[:, -2]
    counts = table[:, -1]
    reliabilities = estimate_reliabilities(vote_matrix, counts)
    if not patterns:
        return reliabilities, np.concatenate(
            [_log_odds(reliabilities), np.zeros(_NUM_SHAPES + 1)]
        )
    labels = np.where(
        (vote_matrix > 0).any(axis=1),
        sigmoid(vote_matrix @ _log_odds(reliabilities)),
        0,
    )
    features = np.column_stack(
        [vote_matrix, np.eye(_NUM_SHAPES)[shapes], np.ones(len(vote_matrix))]
    )
    return reliabilities, fit_logistic(features, labels, counts, ridge=0.01)


def _find_candidates(text: Column) -> Column:
    """Return candidate spans from all detectors, evaluating each distinct prefilter only once."""
    candidates = []
    for prefilter in dict.fromkeys(detector.gate for detector in DETECTORS):
        matches = concat(
            *(
                _find_detector_matches(text, detector)
                for detector in DETECTORS
                if detector.gate == prefilter
            )
        )
        candidates.append(when(text.rlike(prefilter), matches).otherwise(array()))
    return concat(*candidates)


def _find_detector_matches(text: Column, detector: Detector) -> Column:
    """Return a detector's candidates, deriving offsets and context from the gaps between them."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            value = values[i]
            left_context = right(gaps[i], lit(_CONTEXT_CHARACTERS))
            return struct(
                lit(KINDS.index(detector.kind)).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                (detector.certain(value) if detector.certain else lit(False)).alias(
                    "certain"
                ),
                votes(detector, value, left_context).alias("votes"),
                _shape_index(value).alias("shape"),
            )

        offset_deltas = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda a, b: a + b), build_candidate
        )

    def locate_matches(values: Column) -> Column:
        candidates = bind_once(
            split(text, detector.pattern), lambda gaps: build_candidates(values, gaps)
        )
        return when(size(values) > 0, candidates).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _shape_index(value: Column) -> Column:
    length = F.length(value)
    digit_bucket = ceil(
        (_DIGIT_SHARES - 1) * regexp_count(value, lit("[0-9]")) / length
    )
    length_bucket = least(floor(log2(length)), lit(_LENGTHS - 1))
    return (length_bucket * _DIGIT_SHARES + digit_bucket).cast("int")


def _detect_spans(docs: DataFrame, classifier: SpanClassifier | None) -> Column:
    candidates = _find_candidates(corpus.text())
    classifier = classifier or _train_on_candidates(docs, candidates)
    weights = from_json(
        lit(json.dumps(classifier.weights.tolist())), "array<array<double>>"
    )

    def is_pii(span: Column) -> Column:
        kind_weights = weights[span.kind]
        vote_score = total(
            transform(span.votes, lambda vote, i: vote * kind_weights[i]), "double"
        )
        return span.certain | (
            vote_score
            + kind_weights[len(LABELERS) + span.shape]
            + element_at(kind_weights, -1)
            > 0
        )

    def to_output_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "certain"))
        return struct(lit(list(KINDS))[span.kind].alias("kind"), *fields)

    def deduplicate(spans: Column) -> Column:
        # When two detectors find the same span, keep the last one: ``certain`` spans sort last.
        def is_last(span: Column, i: Column) -> Column:
            next_span = get(spans, i + 1)
            return ~all_of(
                span[key].eqNullSafe(next_span[key]) for key in ("kind", "start", "end")
            )

        return F.filter(spans, is_last)

    return transform(
        bind_once(sort_array(F.filter(candidates, is_pii)), deduplicate), to_output_span
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses a character array because substring is O(offset)."""

    def build_masked_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                transform(index_range(start, end), lambda i: characters[i]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(characters))
        return concat(
            array_join(transform(sorted_spans, build_segment), ""), trailing_text
        )

    def to_sort_key(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("end", "kind"))
        return struct(
            span.start.alias("start"), (-span.end).alias("shortness"), *fields
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans.end, lambda a, b: greatest(a, b)).alias(
            "reach"
        )
        inputs = struct(split(text, "").alias("characters"), max_ends)
        return bind_once(
            inputs,
            lambda bound: build_masked_text(
                bound.characters, sorted_spans, bound.reach
            ),
        )

    return bind_once(sort_array(transform(spans, to_sort_key)), mask_sorted_spans)
