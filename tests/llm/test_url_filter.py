from starloom.llm.queries import url_verdicts
from starloom.llm.url_filter import classify_urls, build_rule_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import stored_rows

PAGE_SCHEMA = "page_id long, url string, html string, verdict string"


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        [(n, url, html, "?") for n, (url, html) in enumerate(rows)], PAGE_SCHEMA
    )


def make_canonical_link_html(target):
    return f'<head><link href="{target}" REL="canonical"></head>'


def make_meta_refresh_html(target):
    return f"<META http-equiv=refresh content='0; URL={target}'>"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://tie.org/a", "tie.org", "/a", "tie.org/", "allow"),
        ("x://É.com?a://b.net/", "É.com", "", None, "allow"),
        ("http://user@spam.net:80/a", "user@spam.net:80", "/a", None, "block"),
        ("no scheme.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = build_rule_table(
        spark, block=["net/", "net/", "tie.org/"], allow=["example.net/en/", "tie.org/"]
    )
    actual = classify_urls(
        create_pages_df(spark, [(case[0], None) for case in cases]), rules
    )
    assert_rows_equal(
        actual.drop("alias_group"), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


def test_block_propagates_to_aliases_unless_one_is_allowlisted(spark):
    cases = [
        (
            "https://a.com/",
            make_meta_refresh_html("https://b.com/x/../y?k=1&amp;l=2"),
            "block",
        ),
        ("https://b.com/y?k=1&l=2#top", make_canonical_link_html("z/./last"), "block"),
        (
            "https://b.com/z/last",
            make_canonical_link_html("//uncrawled.bad.com/"),
            "block",
        ),
        ("http://www.b.com/z/last/?utm_source=feed", "", "block"),
        ("https://short.com/1", None, "block"),
        (
            "https://bad.com/copy",
            make_canonical_link_html("https://good.com/"),
            "block",
        ),
        (
            "https://mirror.com/",
            make_canonical_link_html("https://bad.com/copy"),
            "allow",
        ),
        (
            "https://c.com/",
            f"<!-- {make_canonical_link_html('https://bad.com/')} -->"
            + "<p>" * 300_000,
            "allow",
        ),
        (
            "https://d.com/",
            '<link rel=stylesheet href="https://bad.com/a.css">',
            "allow",
        ),
        (
            "https://e.com/",
            make_canonical_link_html("javascript:void(0)")
            + make_canonical_link_html("#top"),
            "allow",
        ),
        (None, make_canonical_link_html("https://bad.com/"), "allow"),
    ]
    redirects = [(f"https://short.com/{n}", f"/{n + 1}") for n in range(20)]
    redirects += [("https://short.com/20", "https://bad.com/end"), (None, None)]
    actual = classify_urls(
        create_pages_df(spark, [case[:2] for case in cases]),
        build_rule_table(spark, block=["bad.com/"], allow=["good.com/"]),
        spark.createDataFrame(redirects, "url string, target string"),
    )
    assert_rows_equal(
        actual.select("page_id", "verdict"),
        [(n, case[2]) for n, case in enumerate(cases)],
    )


def test_handles_empty_pages_and_rules(spark):
    rules = build_rule_table(spark, block=[], allow=[])
    assert classify_urls(create_pages_df(spark, []), rules).isEmpty()


def test_url_verdicts_on_sample_data(spark, sample_tables):
    rules = {"example.net/en/": "allow", "org/fr/": "allow"}
    rules |= {"example.com/de/": "block", "net/": "block"}
    expected = []
    for page_id, url in stored_rows(sample_tables, "pages", "page_id", "url"):
        rule = next((rule for rule in rules if f".{rule}" in url), None)
        expected.append((page_id, url.split("/")[2], rule, rules.get(rule, "allow")))
    assert_rows_equal(
        url_verdicts(spark, sample_tables).drop("path", "alias_group"), expected
    )
