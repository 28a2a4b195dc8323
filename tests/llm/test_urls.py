"""Test URL rule matching and verdict propagation across aliases. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_sample_dir
from tillhouse.llm.jobs import URL_RULES, url_verdicts
from tillhouse.llm.urls import extract_declared_aliases, classify_urls

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"
SPAM_RULES = [("spam.test", "/", "block"), ("good.test", "/", "allow")]


def make_canonical_page(href):
    return (
        f'<html><head><link rel="canonical" href="{href}"></head><body></body></html>'
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://É.com?u=http://a.net/fr/": ("É.com", "", None, "allow"),
        "http://a.net#/fr/": ("a.net", "", None, "allow"),
        "a.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(spark, [(i, url, None) for i, url in enumerate(cases)], PAGES)
    classified_df = classify_urls(
        pages_df, make_df(spark, [rule.values() for rule in URL_RULES], RULES)
    )
    assert_same_rows(
        classified_df.drop("alias_rule"),
        [(i, *row) for i, row in enumerate(cases.values())],
    )


def test_aliases_are_extracted_from_html_head_and_resolved(spark):
    cases = {
        make_canonical_page("HTTPS://B.test:443/x?a=1&amp;b=2#top"): [
            "://b.test/x?a=1&b=2"
        ],
        make_canonical_page("//b.test"): ["://b.test/"],
        make_canonical_page("/x"): ["://a.test/x"],
        make_canonical_page("../up/./x"): ["://a.test/dir/up/x"],
        make_canonical_page(".."): ["://a.test/dir/"],
        make_canonical_page("?page=1"): ["://a.test/dir/sub/page?page=1"],
        "<LINK HREF=next REL='alternate Canonical'>": ["://a.test/dir/sub/next"],
        """<meta content="0; URL='/new'" http-equiv="Refresh">""": ["://a.test/new"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/s">'
        + make_canonical_page("mailto:x"): [],
        f"<!-- {make_canonical_page('/a')} --><script>'{make_canonical_page('/b')}'</script><body>{make_canonical_page('/c')}": [],
        "<!--" + "x" * 500_000: [],
    }
    pages_df = make_df(
        spark,
        [(i, "http://a.test/dir/sub/page?q", html) for i, html in enumerate(cases)],
        PAGES,
    )
    aliases_df = pages_df.orderBy("page_id").select(
        extract_declared_aliases(col("url"), col("html"))
    )
    assert [aliases for (aliases,) in aliases_df.collect()] == list(cases.values())


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark):
    pages = [
        (
            0,
            "http://mirror.test/1",
            make_canonical_page("http://spam.test/never-crawled"),
        ),
        (1, "https://far.test/0#top", None),
        (
            2,
            "http://both.test/",
            make_canonical_page("http://spam.test/2")
            + make_canonical_page("http://ignored.test/"),
        ),
        (3, "http://spam.test/2", make_canonical_page("http://good.test/")),
        (4, "http://good.test/", ""),
        (5, "http://alone.test/", make_canonical_page("/")),
        (6, "http://spam.test", None),
    ]
    redirect_chain = [
        (f"http://far.test/{hop}", f"http://far.test/{hop + 1}") for hop in range(30)
    ]
    redirects = [
        *redirect_chain,
        ("http://far.test/30", "http://mirror.test/1"),
        (None, "http://alone.test/"),
    ]
    redirects_df = make_df(spark, redirects, "url string, target string")
    classified_df = classify_urls(
        make_df(spark, pages, PAGES), make_df(spark, SPAM_RULES, RULES), redirects_df
    )
    assert [tuple(row[3:]) for row in classified_df.orderBy("page_id").collect()] == [
        (None, "block", "spam.test/"),
        (None, "block", "spam.test/"),
        (None, "allow", "good.test/"),
        ("spam.test/", "block", None),
        ("good.test/", "allow", None),
        (None, "allow", None),
        (None, "block", "spam.test/"),
    ]


def test_scales_to_domain_with_many_hosts_and_rules(spark):
    ids_df = spark.range(60_000)
    pages_df = ids_df.selectExpr(
        "id AS page_id",
        "printf('http://u%d.blogs.test/%d/post', id, id) AS url",
        "'' AS html",
    )
    rules_df = ids_df.selectExpr(
        "'blogs.test' AS host", "printf('/%d/', 2 * id) AS path", "'block' AS verdict"
    )
    verdict_counts_df = (
        classify_urls(pages_df, rules_df).groupBy(col("page_id") % 2, "verdict").count()
    )
    assert_same_rows(verdict_counts_df, [(0, "block", 30_000), (1, "allow", 30_000)])


def test_default_port_and_dot_segments_do_not_bypass_block_rule(spark):
    pages_df = make_df(
        spark,
        [(0, "http://a.test:80/bad/1", None), (1, "http://a.test/good/../bad/2", None)],
        PAGES,
    )
    classified_df = classify_urls(
        pages_df, make_df(spark, [("a.test", "/bad/", "block")], RULES)
    )
    assert_same_rows(
        classified_df.select("rule", "verdict", "alias_rule"),
        [(None, "block", "a.test/bad/")] * 2,
    )


def test_handles_edge_case_pages_and_rules(spark):
    rows = [
        (None, f"http://{'x.' * 100_000}spam.test/x", None),
        *[(1, "http://tie.test/", None)] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES), "host path rule verdict node id"
    )
    tied_rules = [("TIE.test", None, "block"), ("tie.test", "", "allow")]
    rules_df = make_df(
        spark,
        [
            *SPAM_RULES,
            *SPAM_RULES,
            *tied_rules,
            (None, "/", "block"),
            ("test", "/x", None),
        ],
        RULES,
    )
    expected = [(None, "spam.test/", "block"), *[(1, "tie.test", "allow")] * 2]
    assert_same_rows(
        classify_urls(pages_df, rules_df).select("page_id", "rule", "verdict"), expected
    )
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert {
        row.verdict for row in classify_urls(pages_df, rules_df.limit(0)).collect()
    } == {"allow"}


def test_invalid_verdict_raises(spark):
    with pytest.raises(Exception, match="must be allow or block"):
        classify_urls(
            make_df(spark, [(0, "http://a.test/", None)], PAGES),
            make_df(spark, [("a.test", "/", "deny")], RULES),
        )


def test_url_verdicts_job_classifies_sample_pages_without_python_udfs(spark):
    result_df = url_verdicts(spark, get_sample_dir("sf0.01"))
    assert_no_python_udfs(result_df)
    for row in result_df.collect():
        is_english_com = row.host.endswith(".example.com") and row.path.startswith(
            "/en/"
        )
        is_blocked = is_english_com or (
            row.host.endswith(".net") and row.path[:4] in ("/es/", "/fr/")
        )
        assert row.verdict == ("block" if is_blocked else "allow")
