"""Quality rules: strip per-host boilerplate lines and reject documents with too little text left.

Menus, footers and notices are detected by their document frequency within a host. Lines are
shuffled only as hashes, and every count is partially aggregated before its shuffle, so neither a
large host nor a very common line causes task skew. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starloom.llm import corpus
from starloom.llm.expressions import index_range, bind_once, total
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged, staging

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 8


@dataclass(frozen=True)
class LineRules:
    """Thresholds for ``strip_boilerplate``. ``host`` is the name of the host column.

    A line is removed if it appears in more than ``max_documents`` of a host's documents. On small
    hosts, it is also removed if its share exceeds ``max_share`` and it appears in at least
    ``min_documents`` documents.

    A document must have ``min_words`` before and after stripping, and retain ``min_kept_percent``
    of its words. At most ``max_repeat_percent`` of its words may be in n-grams repeated within it.
    """

    host: str = "source"
    max_documents: int = 10
    max_share: float = 0.5
    min_documents: int = 3
    min_words: int = 20
    min_kept_percent: int = 20
    max_repeat_percent: int = 30


def strip_boilerplate(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return each row's text statistics, quality flags and ``text`` with boilerplate removed.

    * ``n_words`` (split on ASCII whitespace), ``word_chars`` and ``n_symbols``: basic counts;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line in the text;
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    * ``base_failed``: whether the original text is too short or too repetitive;
    * ``kept``: whether the text passes the base checks and retains enough words;
    * ``n_removed_lines`` and ``n_kept_words``: lines removed and words remaining.

    Line matching ignores case, punctuation, whitespace and numeric values. Identical texts from a
    host count as one document, so duplicates do not turn each other into boilerplate. Null hosts
    form their own group; null text is treated as empty and fails. Texts are shuffled only if
    ``text`` is selected.
    """
    host_hash = xxhash64(col(rules.host).cast("string"))
    page_hash = unhex(md5(concat_ws(":", host_hash, corpus.text())))
    pages_df = corpus.repartition_if_small(
        docs.select(
            corpus.doc_id(),
            host_hash.alias("host"),
            page_hash.alias("page"),
            corpus.text(),
        )
    )
    with staging(_hash_lines(pages_df)) as lines_df:
        frequent_df = staged(_find_frequent_lines(lines_df, rules))
        matched_df = join_on_hot_key(lines_df, frequent_df, {"line": "frequent"}).drop(
            "host", "line"
        )
        removals = matched_df.distinct().groupBy(col("page").alias("stripped"))
        removals = staged(
            removals.agg(
                collect_list("number").alias("removed"), F.sum("words").alias("lost")
            )
        )
    stats_df = _compute_text_stats(pages_df)
    joined_df = join_on_hot_key(stats_df, removals, {"page": "stripped"}, "left")
    removed_indices = coalesce("removed", array())
    n_words = col("n_words")
    n_kept = n_words - coalesce("lost", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_few_kept = (n_kept < rules.min_words) | (
        100 * n_kept < rules.min_kept_percent * n_words
    )
    return joined_df.select(
        *stats_df.drop("page", "text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_kept).alias("kept"),
        size(removed_indices).cast("long").alias("n_removed_lines"),
        n_kept.alias("n_kept_words"),
        bind_once(
            split("text", "\n"),
            lambda lines: _join_remaining_lines(lines, removed_indices),
        ).alias("text"),
    )


def _hash_lines(df: DataFrame) -> DataFrame:
    lines_df = df.select(
        "host", "page", posexplode(split("text", "\n")).alias("number", "raw")
    )
    normalized = regexp_replace(lower("raw"), r"[^\p{L}\p{M}\p{N}]+", "")
    return lines_df.filter(col("raw").rlike(_WORD)).select(
        "host",
        "page",
        "number",
        xxhash64("host", regexp_replace(normalized, "[0-9]+", "0")).alias("line"),
        regexp_count("raw", lit(_WORD)).alias("words"),
    )


def _find_frequent_lines(lines_df: DataFrame, rules: LineRules) -> DataFrame:
    doc_count = count_distinct("page")
    host_sizes_df = lines_df.groupBy(col("host").alias("sized")).agg(
        doc_count.alias("size")
    )
    counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("count"))
    doc_freq = col("count")
    candidates_df = counts_df.filter(
        doc_freq >= min(rules.min_documents, rules.max_documents + 1)
    )
    joined_df = join_on_hot_key(candidates_df, staged(host_sizes_df), {"host": "sized"})
    is_frequent = (doc_freq > rules.max_documents) | (
        doc_freq > rules.max_share * col("size")
    )
    return joined_df.filter(is_frequent).select(col("line").alias("frequent"))


def _compute_text_stats(df: DataFrame) -> DataFrame:
    tokenized_df = df.select(
        "*",
        regexp_extract_all("text", lit(_WORD), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    stats = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    stat_columns = (expr.cast("long").alias(name) for name, expr in stats.items())
    return tokenized_df.select("doc_id", "page", "text", *stat_columns)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram. A hash precheck skips the sort for most texts."""
    starts = index_range(lit(0), size(words) - _REPEAT_NGRAM_SIZE + 1)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(offsets: Column) -> Column:
        width = lit(_REPEAT_NGRAM_SIZE)
        return total(
            transform(offsets, lambda x, i: least(get(offsets, i + 1) - x, width))
        )

    def build_ngram_struct(i: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(words, i)).alias("text"), i.alias("start")
        )

    ngram_hashes = bind_once(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(starts, lambda i: xxhash64(*get_ngram(hashes, i))),
    )
    may_repeat = size(array_distinct(ngram_hashes)) <= size(words) - _REPEAT_NGRAM_SIZE
    exact_count = bind_once(
        bind_once(
            sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return when(may_repeat, exact_count).otherwise(0)


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(index_range(lit(0), size(lines)), removed_indices)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
