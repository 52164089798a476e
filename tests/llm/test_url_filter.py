"""Tests for URL filtering. All URLs and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from morbiscope import InputError
from morbiscope.llm import queries
from morbiscope.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import collect_by_id
from tests.support import assert_same_rows


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    redirects_df = redirects and spark.createDataFrame(
        redirects, "url string, target_url string"
    )
    return apply_url_rules(
        pages_df.withColumns({"host": F.lit("old"), "address": F.lit(1)}),
        create_rule_table(spark, rules),
        redirects_df,
    )


def make_canonical_link_html(target_url):
    return f'<html><head><link rel="canonical" href="{target_url}"></head></html>'


def test_rule_matching_handles_edge_case_urls(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.com/de/1": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/://y": ("org", "/fr/://y", "org/fr/", "allow"),
        "http://\u00c9.internet/": ("\u00c9.internet", "/", None, "allow"),
        "http://example.net?x": ("example.net", "", None, "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows_by_id = collect_by_id(
        run_url_filter(
            spark, [(page_id, url, None) for page_id, url in enumerate(cases)]
        ),
        "page_id",
    )
    assert [rows_by_id[page_id][1:5] for page_id in range(len(cases))] == list(
        cases.values()
    )


def test_block_rules_propagate_to_aliases_and_allow_rules_take_precedence(
    spark, without_broadcasts
):
    blocked_url = "http://example.net/spam"
    pages = [
        (1, "http://a.example/1", make_canonical_link_html(blocked_url + "#top")),
        (
            2,
            "http://a.example/dir/2",
            "<META content='0; URL=../1' http-equiv=refresh>",
        ),
        (
            3,
            "https://b.example/3",
            "<p>text</p>" * 200_000 + "<link href=//A.example/dir/2 rel=canonical>",
        ),
        (4, "http://c.example/4?a=1&b=2", ""),
        (5, "http://c.example/5", make_canonical_link_html("/4?a=1&amp;b=2")),
        (
            6,
            "http://d.example/6",
            f"<!-- {make_canonical_link_html(blocked_url)} --><script>'{make_canonical_link_html(blocked_url)}'</script>",
        ),
        (
            7,
            "http://d.example/7",
            f'<link rel="stylesheet" href="{blocked_url}">'
            + make_canonical_link_html("http://[broken"),
        ),
        (
            8,
            "http://example.org/fr/8",
            make_canonical_link_html("http://example.com/de/9"),
        ),
        (9, "http://example.com/de/9", None),
        (
            10,
            "http://e.example/10",
            make_canonical_link_html("http://example.com/de/9"),
        ),
        (11, None, make_canonical_link_html(blocked_url)),
    ]
    redirects = [
        ("http://c.example/4?a=1&b=2", "http://hop.example"),
        ("http://hop.example/", blocked_url),
    ]
    rows_by_id = collect_by_id(
        run_url_filter(spark, pages, redirects=[*redirects, (None, blocked_url)]),
        "page_id",
    )
    assert {
        page_id for page_id, row in rows_by_id.items() if row.verdict == "block"
    } == {1, 2, 3, 4, 5, 9}
    assert {
        (rows_by_id[page_id].alias_class, rows_by_id[page_id].alias_rule)
        for page_id in range(1, 6)
    } == {("a.example/1", "net/")}
    assert (
        rows_by_id[10].rule,
        rows_by_id[10].alias_rule,
        rows_by_id[9].alias_rule,
    ) == (None, "org/fr/", None)


def test_handles_rule_ties_duplicate_rows_and_null_ids(spark):
    rules = [
        ("a.example", "/", "block"),
        ("A.example", "/", "allow"),
        ("b.example", None, "block"),
    ] * 2
    result_df = run_url_filter(
        spark,
        [(1, "http://a.example/", "")] * 2 + [(None, "http://b.example", "")],
        rules,
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        [(1, "allow"), (1, "allow"), (None, "block")],
    )


def test_handles_empty_pages_and_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, [(1, "http://example.net/", "")], rules=[])
        .first()
        .verdict
        == "allow"
    )


def test_rejects_invalid_rules(spark):
    with pytest.raises(InputError, match="2 rule"):
        run_url_filter(spark, [], [("net", "/", "deny"), (None, "/", "block")])


def test_sample_data_verdicts_follow_longest_matching_rule(spark, sample_data):
    rows_by_id = collect_by_id(queries.url_verdicts(spark, sample_data), "page_id")
    assert len(rows_by_id) == queries.read_table(spark, sample_data, "pages").count()
    for row in rows_by_id.values():
        matches = [
            r
            for r in queries.URL_RULES
            if f".{row.host}".endswith(f".{r[0]}") and row.path.startswith(r[1])
        ]
        host, path, verdict = max(
            matches, key=lambda rule: len(rule[0] + rule[1]), default=("", "", "allow")
        )
        assert (row.rule or "", row.verdict) == (host + path, verdict)
