"""Tests for URL rules and block propagation through redirects and canonical links. All pages are synthetic."""

from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_table, create_df
from tillscope.llm.queries import PAGE_RULES_SQL, URL_RULES, page_verdicts
from tillscope.llm.url_filter import apply_url_rules, create_rule_table

BLOCKED_URL = "bad.com/de/page"


def run_url_filter(
    spark, pages: list[tuple], rules=URL_RULES, redirects=None, **options
) -> list:
    pages_df = with_conflicting_columns(
        create_df(spark, pages, "page_id bigint, url string, html string")
    )
    redirects_df = (
        None
        if redirects is None
        else create_df(spark, redirects, "url string, target string")
    )
    return apply_url_rules(
        pages_df, create_rule_table(spark, rules), redirects_df, **options
    ).collect()


def canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.mark.parametrize("max_broadcast_bytes", [10_000, 0])
def test_longest_matching_rule_takes_precedence(spark, max_broadcast_bytes):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/a\nb://org/", "É.com", "/de/a\nb://org/", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("http://a.tie.net/", "a.tie.net", "/", "tie.net", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        ("block", "TIE.net", None),
        ("allow", "tie.net", ""),
        ("block", None, ""),
        (None, "org", ""),
    ]
    pages = [(page_id, case[0], None) for page_id, case in enumerate(cases)] + [
        (None, cases[0][0], "")
    ] * 2
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)] + [
        (None, *cases[0][1:])
    ] * 2
    actual = run_url_filter(
        spark, pages, rules, max_broadcast_bytes=max_broadcast_bytes
    )
    assert Counter(row[:5] for row in actual) == Counter(expected)


def test_block_propagates_through_every_alias_form(spark):
    aliases = [
        canonical_link_html(f"https://{BLOCKED_URL}#part"),
        canonical_link_html("//BAD.com/de/x/../page"),
        canonical_link_html("/dir/0"),
        canonical_link_html("../dir/./1"),
        canonical_link_html("2"),
        canonical_link_html("?a=1&amp;b=2"),
        f"<LINK HREF=http://{BLOCKED_URL} REL=canonical>",
        f"""<meta content="0; URL='http://{BLOCKED_URL}'" http-equiv="Refresh">""",
        "<p>filler</p>" * 100_000 + canonical_link_html(f"http://{BLOCKED_URL}"),
    ]
    non_aliases = [
        f'<a href="http://{BLOCKED_URL}">a link</a><link rel="stylesheet" href="http://{BLOCKED_URL}">',
        f"<!-- {canonical_link_html(f'http://{BLOCKED_URL}')} --><script>'{canonical_link_html(f'http://{BLOCKED_URL}')}'</script>",
        canonical_link_html(f"mailto://{BLOCKED_URL}")
        + canonical_link_html("")
        + '<meta http-equiv="refresh" content="30">',
        canonical_link_html("http://good.net/"),
        "<!--" * 50_000,
    ]
    pages = [
        (page_id, f"http://site.net/dir/{page_id}", html)
        for page_id, html in enumerate(aliases + non_aliases)
    ]
    actual = sorted(
        run_url_filter(
            spark,
            pages,
            redirects=[("https://site.net/dir/5?a=1&b=2", f"http://{BLOCKED_URL}")],
        )
    )
    assert [row[4:] for row in actual] == [("block", BLOCKED_URL)] * len(aliases) + [
        ("allow", None)
    ] * len(non_aliases)


def test_block_propagates_both_ways_along_redirects_without_overriding_explicit_allow(
    spark,
):
    chain = [
        "http://first.net/",
        "http://allowed.org/",
        *(f"http://hop.net/{n * 7 % 30}" for n in range(30)),
    ]
    redirects = [
        *zip(chain, chain[1:]),
        (f"http://{BLOCKED_URL}", chain[-1]),
        (None, "http://free.net/"),
        (chain[0], ""),
    ]
    pages = [
        (1, chain[0], None),
        (2, chain[1], None),
        (3, chain[-1], None),
        (4, "http://free.net/", None),
    ]
    pages += [
        (5, f"http://{BLOCKED_URL}", canonical_link_html(chain[1])),
        (6, None, canonical_link_html(chain[0])),
        (7, None, None),
    ]
    verdicts = {
        row.page_id: row.verdict
        for row in run_url_filter(spark, pages, redirects=redirects)
    }
    assert verdicts == {
        1: "block",
        2: "allow",
        3: "block",
        4: "allow",
        5: "block",
        6: "allow",
        7: "allow",
    }


def test_sample_pages_match_sql_definition(spark, larger_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_sample_dir}/pages.parquet").create_view(
            "pages"
        )
        expected = connection.sql(PAGE_RULES_SQL).to_arrow_table()
    assert_same_table(
        page_verdicts(spark, larger_sample_dir).drop("blocked_alias").toArrow(),
        expected,
    )


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, [], redirects=[]) == []
    assert [
        row.verdict
        for row in run_url_filter(spark, [(1, f"http://{BLOCKED_URL}", None)], rules=[])
    ] == ["allow"]
