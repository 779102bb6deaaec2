import random

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array

from starwake.llm import url_filter
from starwake.llm.components import connected_components
from starwake.llm.queries import URL_RULES
from starwake.llm.url_filter import UrlRule, classify_urls, resolve_url
from starwake.operators import joins
from starwake.session import create_small_dataframe, temporary_tables
from tests.llm.corpus import pages, to_sorted_tuples


def make_canonical_link_html(url):
    return f'<head><link href="{url}" rel=canonical></head>'


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", broadcast_rows)
    cases = [
        (
            "http://a.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("ftp://net/a\nb", "net", "/a\nb", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "http://É.example.com/de/x://y",
            "É.example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        ("https://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("https://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    html_samples = [None, "", "<!--" * 50_000]
    rows = [
        (i // 2 or None, case[0], html_samples[i % 3])
        for i, case in enumerate(cases, 1)
    ]
    classified_df = classify_urls(
        pages(spark, rows),
        [*URL_RULES, UrlRule("block", "tie.test"), UrlRule("allow", "tie.test")],
    )
    assert to_sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == to_sorted_tuples(cases)


def test_block_verdict_propagates_to_aliases_unless_an_alias_is_allowed(spark):
    rows = [
        (
            1,
            "http://a.test/1",
            make_canonical_link_html("https://SPAM.net:443/x?utm_source=feed#top"),
        ),
        (2, "http://a.test/d/2", '<META content="0; URL=../1" http-equiv="Refresh">'),
        (3, "http://short.test/3", None),
        (4, "http://b.test/4", make_canonical_link_html("//example.net/en/ok")),
        (5, "http://spam.net/5", make_canonical_link_html("http://b.test/4")),
        (
            6,
            "http://c.test/6",
            f"<!-- {make_canonical_link_html('//spam.net/x')} --><script>{make_canonical_link_html('//spam.net/x')}</script>",
        ),
        (7, None, make_canonical_link_html("http://spam.net/x")),
        (8, "http://a.test/1?page=2", make_canonical_link_html("mailto:someone")),
    ]
    redirects = [
        ("http://short.test/3", "http://hop.test"),
        ("http://hop.test/", "http://a.test/d/2"),
        (None, None),
    ]
    results = classify_urls(
        pages(spark, rows),
        URL_RULES,
        create_small_dataframe(spark, redirects, "url string, target string"),
    ).collect()
    blocked = {
        row.page_id: row.inherited_rule for row in results if row.verdict == "block"
    }
    assert blocked == {1: "net/", 2: "net/", 3: "net/", 5: None}
    alias_groups = {row.page_id: row.alias_group for row in results}
    assert (
        alias_groups[1]
        == alias_groups[2]
        == alias_groups[3]
        != alias_groups[4]
        == alias_groups[5]
        and alias_groups[7] is None
    )


def test_resolves_relative_urls(spark):
    cases = {
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g?y#s": "http://a/g?y#s",
        "?y": "http://a/b/c/d?y",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "//g/h": "http://g/h",
        "tel:1": None,
    }
    links_df = create_small_dataframe(spark, [(link,) for link in cases], "link string")
    assert (
        dict(
            links_df.select(
                "link", resolve_url(col("link"), lit("http://a/b/c/d?q"))
            ).collect()
        )
        == cases
    )


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    assert classify_urls(pages(spark, []), []).isEmpty()
    with pytest.raises(ValueError):
        UrlRule("deny", "net")


def test_connected_components_handles_chain_star_and_degenerate_edges_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    chain_edges = [(node, node + 1) for node in range(20)]
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    edges = [*chain_edges, *star_edges, (300, 301), (301, 300), (400, 400), (500, None)]
    random.Random(1).shuffle(edges)
    with temporary_tables(spark) as materialize:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "x long, y long"), materialize
        )
        groups = (
            components_df.groupBy("component")
            .agg(sort_array(collect_list("node")))
            .collect()
        )
    assert sorted(nodes for _, nodes in groups) == [
        list(range(21)),
        list(range(100, 200)),
        [300, 301],
    ]
    assert all(component_id in nodes for component_id, nodes in groups)
