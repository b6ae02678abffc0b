"""Tests for URL filtering: rule examples, and trust and distrust scores checked against a linear solver."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scanledger.llm.queries import URL_RULES, url_verdicts
from scanledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_hyperlinks,
    classify_urls,
    propagate_trust,
)
from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


# All hosts and pages below are synthetic.
def make_page(host, *targets):
    return (
        0,
        f"https://{host}/",
        "".join(f'<a href="http://{target}/x">link</a>' for target in targets),
    )


def solve_pagerank(links, seeds, damping=0.85):
    adjacency = np.zeros((len(seeds), len(seeds)))
    np.add.at(adjacency, tuple(zip(*links)), 1)
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    ranks = np.linalg.solve(np.eye(len(seeds)) - damping * transition_matrix.T, seeds)
    return ranks / ranks.sum() * sum(seeds)


def test_trust_and_distrust_match_pagerank_with_hub_and_dangling_nodes(
    spark, large_run
):
    rng = random.Random(1)
    links = [tuple(rng.sample(range(20), 2)) for _ in range(90)] + [
        (0, host) for host in range(1, 30)
    ]
    trust = [1.0, 0.5, *[0.0] * 28, 0.25]
    distrust = [*[0.0] * 18, 1.0, *[0.0] * 10, 0.5, 0.0]
    ignored_links = [("1", "1"), ("", "2"), ("1", None)]
    links_df = spark.createDataFrame(
        [*((str(a), str(b)) for a, b in links), *ignored_links],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        zip(map(str, range(31)), trust, distrust), ["host", "trust", "distrust"]
    )
    ranks = {
        host: scores
        for host, *scores in propagate_trust(
            links_df, seeds_df, tolerance=1e-7
        ).collect()
    }
    expected = np.stack(
        [
            solve_pagerank(links, trust),
            solve_pagerank([link[::-1] for link in links], distrust),
        ],
        axis=1,
    )
    assert np.array(
        [ranks.get(str(host), [0, 0]) for host in range(31)]
    ) == pytest.approx(expected, abs=1e-6)


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(spark):
    pages = [
        make_page("good.test", "vouched.test"),
        make_page("vouched.test", "spam.test"),
        make_page("doorway.test", "farm.test"),
        make_page("farm.test", "spam.test"),
        make_page("farm.test", "spam.test"),
        make_page("spam.test", "victim.test"),
        make_page("victim.test"),
        make_page("alone.test"),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")],
    )
    blocked_hosts = {
        host
        for host, verdict in collect_sorted_rows(classified_df, "host", "verdict")
        if verdict == BLOCK
    }
    assert blocked_hosts == {"spam.test", "farm.test", "doorway.test"}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://bare.net?u=http://a.org/fr/": ("bare.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://É.planet/#/": ("É.planet", "/", None, ALLOW),
        "://w.example.com/de/\nx": (
            "w.example.com",
            "/de/\nx",
            "example.com/de/",
            BLOCK,
        ),
        "http://a.org/fr/"
        + "x" * 200_000: ("a.org", "/fr/" + "x" * 200_000, "org/fr/", ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = spark.createDataFrame(
        [(None, url, None) for url in cases] * 2, PAGE_SCHEMA
    )
    results = classify_urls(
        with_clashing_columns(pages_df, "host", "rule", "trust"), URL_RULES
    ).collect()
    assert_columns_preserved(results)
    assert len(results) == 2 * len(cases)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == cases[row.url] for row in results
    )


def test_extracts_hyperlinks_from_long_page(spark):
    html = (
        "<p>text " * 100_000
        + """<A class=x HREF='HTTPS://B.test?q'><a href=//c.test><a href="/own">"""
    )
    html += """<a href="http://b.test/again"><a data-href="http://no.test"><link href="http://no.test">"""
    pages_df = spark.createDataFrame(
        [(1, "http://a.test/", html), (2, "http://a.test/", "")], PAGE_SCHEMA
    )
    assert collect_sorted_rows(extract_hyperlinks(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "a.test")]
    assert collect_sorted_rows(
        classify_urls(spark.createDataFrame([make_page("a.test")], PAGE_SCHEMA), rules),
        "verdict",
    ) == [(BLOCK,)]


def test_classifies_every_sample_page(spark, sample_dir):
    results = url_verdicts(spark, sample_dir).collect()
    assert len(results) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert {(row.rule, row.verdict) for row in results if row.rule} == {
        (rule.name, rule.verdict) for rule in URL_RULES
    }


def test_handles_empty_input_and_empty_rules(spark):
    assert (
        classify_urls(spark.createDataFrame([], PAGE_SCHEMA), URL_RULES).collect() == []
    )
    assert collect_sorted_rows(
        classify_urls(
            spark.createDataFrame([make_page("a.test", "b.test")], PAGE_SCHEMA), []
        ),
        "verdict",
    ) == [(ALLOW,)]
