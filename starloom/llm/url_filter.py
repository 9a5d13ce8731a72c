"""URL allow and block rules whose verdicts propagate to every alias of a page.

A blocked page is often reachable under another URL. Redirects and canonical links are therefore
treated as edges of a graph, and verdicts propagate within each connected component. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from starloom.llm.components import connected_components
from starloom.llm.expressions import bind_once, struct_array_literal, lower_ascii
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged, staging

_TAG = r"(?is)<!--.*?(?:-->|\z)|(<(?:link|meta)\s[^<>]*+>)"
_CANONICAL = r"""(?is)^<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s>]+)"""
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)=[^&]*&?"


def build_rule_table(
    spark: SparkSession, *, block: Iterable[str], allow: Iterable[str]
) -> DataFrame:
    """Rules written like ``example.net/en/``, as rows of ``host``, ``path`` and ``verdict``."""
    rules = [
        {"host": host, "path": slash + path, "verdict": verdict}
        for verdict, patterns in (("block", block), ("allow", allow))
        for host, slash, path in (pattern.partition("/") for pattern in patterns)
    ]
    fields = "host:string,path:string,verdict:string"
    return spark.range(1, numPartitions=1).select(
        inline(struct_array_literal(rules, fields))
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, else ``""``."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    infer_redirects: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_group`` per page.

    A rule matches its host and all subdomains by path prefix. The longest match applies, and
    allow takes precedence on ties. A page with no matching rule is blocked if a rule blocks one
    of its aliases, crawled or not, unless a rule allows another.

    Aliases come from canonical links and refresh tags in ``html``, and from ``redirects`` (``url``
    and ``target``), such as a crawler's log. With ``infer_redirects``, every URL is also assumed
    to redirect to its HTTPS form without ``www.`` or ``m.``, index file, trailing slash and
    tracking parameters.

    A null or malformed URL has no aliases and is allowed. Null HTML has no links. Rules with a
    null host or an unknown verdict are ignored, and a null path in a rule matches every path.
    """
    with staging(_parse_pages(pages)) as parsed:
        edges = parsed.select(col("address").alias("a"), explode("targets").alias("b"))
        if redirects is not None:
            source = _normalize_url(col("url"))
            edges = edges.union(
                redirects.select(source, _resolve_link(col("target"), source))
            )
        page_urls = parsed.drop("targets").withColumn("is_page", lit(True))
        nodes = edges.select(explode(array("a", "b")).alias("address"))
        nodes = nodes.union(parsed.select("address")).dropna().distinct()
        if infer_redirects:
            edges = edges.union(
                nodes.select("address", _infer_redirect_target(col("address")))
            )
        urls = page_urls.unionByName(nodes.select("*", *_place(col("address"))), True)
        components = connected_components(edges).toDF("node", "component")
        grouped = join_on_hot_key(urls, components, {"address": "node"}, "left")
        grouped = grouped.withColumn("alias_group", coalesce("component", "address"))
        with staging(grouped.drop("component", "address")) as grouped:
            matched = staged(_match_rules(grouped, rules))
    # "allow" sorts before "block", so min() gives it precedence within an alias group.
    verdicts = matched.dropna(subset="verdict").groupBy(
        col("alias_group").alias("judged")
    )
    verdicts = staged(verdicts.agg(F.min("verdict").alias("inherited")))
    joined = join_on_hot_key(
        matched.filter("is_page"), verdicts, {"alias_group": "judged"}, "left"
    )
    verdict = coalesce("verdict", "inherited", lit("allow")).alias("verdict")
    return joined.select("page_id", "host", "path", "rule", verdict, "alias_group")


def _place(url: Column) -> tuple[Column, Column]:
    return extract_host(url).alias("host"), extract_path(url).alias("path")


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's host, path, normalized URL (``address``) and alias URLs (``targets``)."""

    def extract_target(tag: Column) -> Column:
        link = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return _resolve_link(replace(link, lit("&amp;"), lit("&")), col("address"))

    url = col("url")
    parsed = pages.select(
        "page_id", *_place(url), _normalize_url(url).alias("address"), "html"
    )
    targets = transform(regexp_extract_all("html", lit(_TAG), 1), extract_target)
    return parsed.withColumn("targets", array_distinct(array_compact(targets))).drop(
        "html"
    )


def _extract_query(url: Column) -> Column:
    return regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL according to RFC 3986; return null if it is not an absolute URL."""

    def normalize(url: Column) -> Column:
        scheme = lower(
            regexp_extract(url, r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)[^/?#]", 1)
        )
        host = regexp_replace(extract_host(url), r"^.*@|\.?(?::(?:80|443)?)?$", "")
        normalized = concat(
            scheme, host, _remove_dot_segments(extract_path(url)), _extract_query(url)
        )
        return when(scheme != "", normalized)

    return bind_once(url, normalize)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "(?<=/)[^/]*/$", "")
        appended = when(segment.isin(".", "./"), acc).otherwise(concat(acc, segment))
        return when(segment.isin("..", "../"), parent).otherwise(appended)

    path_or_root = when(path == "", "/").otherwise(path)
    resolved = aggregate(split(path, "(?<=/)"), lit(""), apply_segment)
    return when(path.contains("/."), resolved).otherwise(path_or_root)


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve and normalize a link against ``base_url``; null if it points to no other page."""

    def make_absolute(link: Column) -> Column:
        base_prefix = (
            when(link.startswith("//"), regexp_extract(base_url, "^[^:]*:", 0))
            .when(link.startswith("/"), regexp_extract(base_url, "^[^:]*://[^/]*", 0))
            .when(link.startswith("?"), regexp_extract(base_url, "^[^?]*", 0))
            .when(
                ~link.rlike("^(?:[^/?#]*:|#|$)"), regexp_extract(base_url, "^[^?]*/", 0)
            )
        )
        return when(link.rlike("^[^/?#]*://"), link).otherwise(
            concat(base_prefix, link)
        )

    return _normalize_url(bind_once(link, make_absolute))


def _infer_redirect_target(url: Column) -> Column:
    host = regexp_replace(extract_host(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = regexp_replace(extract_path(url), r"(?:(?<=/)index\.(?:html?|php))$", "")
    query = regexp_replace(_extract_query(url), _TRACKING_PARAMETER, "")
    trimmed_parts = regexp_replace(path, "(?<=.)/$", ""), regexp_replace(
        query, "[?&]$", ""
    )
    return concat(lit("https://"), host, *trimmed_parts)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path``.

    Matching uses two equi-joins. The first finds the path lengths of a domain's rules, and the
    second looks up the path prefixes of those lengths. This avoids a cross product of a host's
    pages and its rules.
    """
    rules = rules.filter(col("verdict").isin("allow", "block")).select(
        lower_ascii(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        "verdict",
    )
    (max_labels,) = rules.agg(F.max(size(split("rule_host", r"\.")))).first()
    domains = array(
        *(substring_index("host", ".", -1 - n) for n in range(max_labels or 1))
    )
    distinct_urls = urls.select("host", "path").distinct()
    candidates = distinct_urls.withColumn("domain", explode(array_distinct(domains)))
    prefix_lengths = rules.select(
        "rule_host", length("rule_path").alias("length")
    ).distinct()
    candidates = join_on_hot_key(
        candidates, staged(prefix_lengths), {"domain": "rule_host"}
    )
    candidates = candidates.withColumn("prefix", left("path", "length"))
    matches = join_on_hot_key(
        candidates, rules, {"domain": "rule_host", "prefix": "rule_path"}
    )
    rule = concat("domain", "prefix")
    longest_match = F.min(struct(-length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    verdicts = matches.groupBy("host", "path").agg(longest_match)
    verdicts = verdicts.select("host", "path", "best.rule", "best.verdict")
    verdicts = staged(verdicts.toDF("ruled_host", "ruled_path", "rule", "verdict"))
    return join_on_hot_key(
        urls, verdicts, {"host": "ruled_host", "path": "ruled_path"}, "left"
    )
