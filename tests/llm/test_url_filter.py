"""Test URL rules on hand-picked cases and reputation against the exact PageRank solution. All URLs are fictitious."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import documents
from tests.support import create_df, sort_rows, collect_sorted
from wrackline.llm.link_graph import extract_host_links, propagate_reputation
from wrackline.llm.queries import URL_RULES
from wrackline.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://a.org/fr/\nx": ("a.org", "/fr/\nx", "org/fr/", ALLOW),
        "http://Éxample.com/de/": ("Éxample.com", "/de/", None, ALLOW),
        "http://bare.net?to=http://b.net/": ("bare.net", "", None, ALLOW),
        "http://subnet/": ("subnet", "/", None, ALLOW),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, ALLOW)),
    }
    result = classify_urls(
        documents(spark, [(None, url, None) for url in expected] * 2, PAGE_SCHEMA),
        URL_RULES,
    )
    assert collect_sorted(
        result.select("host", "path", "rule", "verdict")
    ) == sort_rows([*expected.values()] * 2)
    assert classify_urls(documents(spark, [], PAGE_SCHEMA), []).collect() == []


def test_extracts_edges_only_from_hyperlinks_to_other_hosts(spark):
    html = (
        """<A class=x HREF='HTTP://One.test'> <a href=//two.test/x> <a href="/own"> <a href="http://me.test/">"""
        f"<!-- {make_html_links('hidden.test')} --><script>{make_html_links('coded.test')}</script>"
        """<a data-href="http://attribute.test"> <img src="http://image.test">"""
        f"{'<a ' * 200_000}{make_html_links('one.test')}"
    )
    pages = create_df(
        spark,
        "host string, html string",
        [("me.test", html), ("", html), ("me.test", None)],
    )
    assert collect_sorted(extract_host_links(pages)) == [
        ("me.test", "one.test"),
        ("me.test", "two.test"),
    ]


def test_reputation_matches_exact_pagerank_solution(spread_out):
    rng, n_hosts, damping = Random(1), 40, 0.3
    links = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(60)} | {
        (host, 0) for host in range(1, 30)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    seeds = np.zeros((n_hosts, 2))
    adjacency[tuple(zip(*links))], seeds[[3, 4, 0], [0, 0, 1]] = 1, [1, 0.5, 1]
    result = propagate_reputation(
        create_df(spread_out, "host int, target int", links),
        create_df(
            spread_out,
            "host int, trust double, distrust double",
            [(host, *seeds[host]) for host in range(n_hosts)],
        ),
        damping,
        tolerance=1e-4,
    )
    actual = np.zeros_like(seeds)
    for host, *scores in result.collect():
        actual[host] = scores
    for score_index, edges in enumerate([adjacency, adjacency.T]):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T, seeds[:, score_index]
        )
        assert np.allclose(actual[:, score_index], expected, atol=1e-4)


def test_reputation_accumulates_many_small_contributions(spark):
    links = spark.range(2, 5_002).selectExpr(
        "stack(2, 0L, id, id, 1L) AS (host, target)"
    )
    seeds = create_df(
        spark, "host bigint, trust double, distrust double", [(0, 1.0, 0.0)]
    )
    assert propagate_reputation(links, seeds).filter(
        "host = 1"
    ).first().trust == pytest.approx(0.85**2)


def test_host_linking_to_blocked_host_is_blocked_unless_trusted(spark):
    html_by_host = {
        "good.test": make_html_links("critic.test"),
        "critic.test": make_html_links("scam.bad"),
        "feeder.test": make_html_links("spam.bad"),
        "scam.bad": make_html_links("victim.test"),
        "spam.bad": None,
        "victim.test": None,
    }
    pages = documents(
        spark,
        [(1, f"https://{host}/", html) for host, html in html_by_host.items()],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(
        pages, [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad")]
    )
    assert {row.host for row in classified_df.collect() if row.verdict == BLOCK} == {
        "feeder.test",
        "scam.bad",
        "spam.bad",
    }


def test_url_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "example.org")
