"""Tests for URL rule mining and classification. All hosts and URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from matchlake.llm.queries import CURATED_URL_RULES
from matchlake.llm.urls import (
    classify_urls,
    mine_rules,
    create_curated_rules,
    tokenize_url,
)
from tests.compare import collect_tuples


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def examples(spark):
    """Return labelled URLs that block casino hosts and "free" combined with "pills", but neither word alone."""
    rng, rows = random.Random(1), []
    for i in range(1500):
        host = rng.choice(["free", "news", "casino", "shop"])
        topic = rng.choice(["pills", "maps", "books"])
        url = f"https://{host}-{rng.choice('uvwxyz')}.test/{topic}/{i}"
        rows.append(
            (
                url,
                host == "casino"
                or (host, topic) == ("free", "pills")
                or rng.random() < 0.03,
            )
        )
    return make_labelled_df(spark, rows)


@pytest.fixture(scope="module")
def mined(examples):
    return mine_rules(examples)


def judged(spark, mined_rules_df, urls, *columns):
    urls_df = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    classified_df = classify_urls(
        urls_df, create_curated_rules(spark, CURATED_URL_RULES), mined_rules_df
    )
    return [
        tuple(row) for row in classified_df.orderBy("id").select(*columns).collect()
    ]


@pytest.mark.parametrize("tree_depth", [10, 4, 0])
def test_mined_rules_match_brute_force(examples, tree_depth):
    rules_df = mine_rules(examples, tree_depth=tree_depth)
    url_counts, blocked_counts = Counter(), Counter()
    for tokens, blocked in examples.select(tokenize_url("url"), "blocked").collect():
        subsets = [
            frozenset(subset)
            for size in range(1, len(tokens) + 1)
            for subset in combinations(tokens, size)
        ]
        url_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    candidates = [
        tokens
        for tokens in blocked_counts
        if blocked_counts[tokens] >= 10
        and blocked_counts[tokens] / url_counts[tokens] >= 0.9
    ]
    minimal_rules = [
        tokens
        for tokens in candidates
        if not any(other < tokens for other in candidates)
    ]
    assert {
        frozenset(row.tokens): (row.support, row.confidence)
        for row in rules_df.collect()
    } == {
        tokens: (
            blocked_counts[tokens] / 1500,
            blocked_counts[tokens] / url_counts[tokens],
        )
        for tokens in minimal_rules
    }


def test_mined_rules_generalize_to_new_hosts_but_curated_rules_take_precedence(
    spark, mined
):
    urls = [
        "x://free.other/pills",
        "x://free.other/maps",
        "x://a.b/pills",
        "x://CASINO.b",
        "x://casino.org/fr/",
    ]
    assert judged(spark, mined, urls, "verdict", "mined_rule") == [
        ("block", "host:free path:pills"),
        ("allow", None),
        ("allow", None),
        ("block", "host:casino"),
        ("allow", "host:casino"),
    ]


def test_parses_host_and_path_and_applies_longest_curated_rule(spark, mined):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "a://ÄB.example.com/de/b://c": (
            "Äb.example.com",
            "/de/b://c",
            "example.com/de/",
            "block",
        ),
        f"a://{'x.' * 50_000}org/fr/": (
            f"{'x.' * 50_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        judged(spark, mined, [*cases] * 2, "host", "path", "rule", "verdict")
        == [*cases.values()] * 2
    )


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark, mined):
    urls_df = spark.sql(
        "SELECT 'a://net/' AS url, 1 AS tokens, 2 AS row, 3 AS mined, 4 AS verdict"
    )
    classified_df = classify_urls(
        urls_df, create_curated_rules(spark, CURATED_URL_RULES), mined
    )
    assert collect_tuples(classified_df, "tokens", "row", "mined", "verdict") == [
        (1, 2, 3, "block")
    ]
    assert classify_urls(
        urls_df.limit(0), create_curated_rules(spark, []), mined
    ).isEmpty()


def test_mining_scales_to_urls_with_many_common_tokens(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [
        (f"x://{host}/{path}/{i}", host == "bad")
        for host in ("bad", "good")
        for i in range(20)
    ]
    assert collect_tuples(mine_rules(make_labelled_df(spark, rows)), "tokens") == [
        (["host:bad"],),
        (["site:bad"],),
    ]


def test_finds_rule_among_many_higher_confidence_tokens(spark):
    common_path = "/".join("abcdefghijklmno")
    rows = [(f"x:///{common_path}/free/cheap/pills/{i}", True) for i in range(20)]
    for pair in map("/".join, combinations(["free", "cheap", "pills"], 2)):
        rows += [
            (f"x:///{common_path if i < 10 else ''}/{pair}/{i}", False)
            for i in range(100)
        ]
    assert collect_tuples(mine_rules(make_labelled_df(spark, rows)), "tokens") == [
        (["path:cheap", "path:free", "path:pills"],)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, True), ("x://a", None)], [("x://once", True)] * 50]
)
def test_mines_no_rules_from_empty_null_or_duplicate_input(spark, rows):
    assert mine_rules(make_labelled_df(spark, rows)).isEmpty()
