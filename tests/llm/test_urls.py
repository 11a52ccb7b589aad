from urllib.parse import urldefrag, urljoin

from pyspark.sql.functions import lit

from barflow.llm.jobs import URL_RULES
from barflow.llm.urls import apply_url_rules, extract_page_links, rule_table
from tests.llm.corpus import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
EDGES_SCHEMA = "source string, target string"


def make_canonical_html(target):
    return f'<head><LINK href="{target}" rel="canonical"/></head>'


def refresh(target):
    return f"<meta http-equiv=Refresh content=\"0; URL='{target}'\">"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://a.EXAMPLE.org/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/://x.org/", "É.com", "/de/://x.org/", "com/de/", "block"),
        ("http://x.com/DE/", "x.com", "/DE/", None, "allow"),
        ("http://both.net/x", "both.net", "/x", "both.net", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    extra_rules = [
        ("block", "both.net", None),
        ("allow", "BOTH.net", ""),
        ("block", None, "/"),
        ("skip", "com", "/"),
    ]
    pages = spark.createDataFrame(
        [case[:1] for case in cases], "url string"
    ).withColumn("rule", lit(1))
    result = apply_url_rules(
        pages,
        rule_table(spark, [*URL_RULES, *extra_rules]),
        spark.createDataFrame([], EDGES_SCHEMA),
    )
    assert collect_sorted_rows(
        result, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, any_size):
    rows = [
        (1, "http://a.net/1", refresh("http://b.net/2")),
        (2, "https://b.net/2#top", make_canonical_html("//bad.com/de/x")),
        (3, "http://good.org/", make_canonical_html("http://a.net/1")),
        (4, "http://c.net/short", None),
        (5, "http://d.net/", make_canonical_html("http://fine.org/")),
        (
            6,
            "http://e.net/",
            f"<!-- {make_canonical_html('http://a.net/1')} --><script>{refresh('http://a.net/1')}</script>",
        ),
        (7, None, make_canonical_html("http://a.net/1")),
        (
            8,
            "http://a.net/1?other",
            '<link rel="stylesheet" href="/1">' + "<link " * 50_000,
        ),
        (9, "http://spam.com/de/", make_canonical_html("http://other.org/")),
        (None, "http://a.net/1", ""),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumn("address", lit("mine"))
    redirects = [
        ("http://c.net/short", "http://hop.net/"),
        ("http://hop.net/", "http://b.net/2"),
    ]
    redirect_edges = spark.createDataFrame(redirects, EDGES_SCHEMA)
    result = apply_url_rules(
        pages,
        rule_table(spark, URL_RULES),
        extract_page_links(pages).union(redirect_edges),
    )
    expected = [(page_id, "block", "bad.com/de/x") for page_id in (None, 1, 2, 4)]
    expected += [(page_id, "allow", None) for page_id in (3, 5, 6, 7, 8)] + [
        (9, "block", None)
    ]
    assert collect_sorted_rows(result, "page_id", "verdict", "blocked_by") == sort_rows(
        expected
    )


def test_relative_link_resolution_matches_urljoin(spark):
    base_urls = ["http://h.net/a/b/c?q=1", "https://h.net", "http://h.net/a/"]
    links = [
        "d",
        "./d/",
        "../d?x=1&amp;y=2",
        "../../../d",
        "/d/../e",
        "?z",
        "#f",
        "..",
        "//o.net/p",
        "ftp://o.net/p",
    ]
    rows = [
        (0, base_url, make_canonical_html(link))
        for base_url in base_urls
        for link in links
    ]
    edges = extract_page_links(spark.createDataFrame(rows, PAGES_SCHEMA))
    actual = [(source, urldefrag(target).url) for source, target in edges.collect()]
    expected = [
        (base_url, urldefrag(urljoin(base_url, link.replace("&amp;", "&"))).url)
        for base_url in base_urls
        for link in links
    ]
    assert sorted(actual) == sorted(expected)
