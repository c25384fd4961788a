"""Test that site rules take precedence and mined rules match a brute-force search. URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpus import split_normalized_words
from tillhouse.llm.queries import SITE_RULES, url_verdicts
from tillhouse.llm.url_filter import classify_urls, mine_block_rules


def tokens(url):
    match = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    components = zip(
        ("host", "path", "query"), match.groups() if match else (), strict=False
    )
    return sorted(
        {
            f"{name}:{word}"
            for name, text in components
            for word in split_normalized_words(text)
        }
    )


def generate_labelled_urls(seed, count):
    """Generate URLs labelled unwanted for a 'casino' host, or a 'free' host with a 'prizes' path, with 3% noise."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["casino", "free", "free", "news", "wiki", "shop"])
        topic = rng.choice(["prizes", "a", "b"])
        unwanted = host == "casino" or (host, topic) == ("free", "prizes")
        rows.append(
            (
                f"https://{host}.test/{topic}/{rng.randrange(10**6)}",
                unwanted != (rng.random() < 0.03),
            )
        )
    return rows


EXAMPLES = (
    generate_labelled_urls(0, 1500)
    + [("https://news.test/a/1", False)] * 700
    + [(None, True), ("https://x.test", None)]
)


@pytest.fixture(scope="module")
def rules(spark):
    return mine_block_rules(create_df(spark, "url string, unwanted boolean", EXAMPLES))


def test_rules_are_minimal_high_confidence_itemsets(rules):
    baskets = [
        (tokens(url), unwanted) for url, unwanted in EXAMPLES if unwanted is not None
    ]
    counts = Counter(
        (itemset, label)
        for basket, label in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    candidates = {}
    for itemset in {itemset for itemset, _ in counts}:
        support = counts[itemset, True]
        total = counts[itemset, True] + counts[itemset, False]
        if (
            support >= 5
            and (support + 4.5 - 3 * math.sqrt(support * (1 - support / total) + 2.25))
            / (total + 9)
            >= 0.6
        ):
            candidates[itemset] = (support, support / total)
    expected = [
        (itemset, *candidates[itemset])
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert_same_rows(rules.drop("index_token"), expected)
    assert {itemset for itemset, *_ in expected} == {
        ("host:casino",),
        ("host:free", "path:prizes"),
    }


def test_mined_rules_classify_unseen_urls(spark, rules, as_if_large):
    classified = classify_urls(
        create_df(
            spark, "url string, unwanted boolean", generate_labelled_urls(1, 500)
        ),
        (),
        rules,
    ).collect()
    assert len(classified) == 500
    assert sum((row.verdict == "block") == row.unwanted for row in classified) >= 475


def test_applies_site_rules_and_handles_edge_case_urls(spark, rules):
    expected = [
        (
            "HTTP://A.Example.NET/en/X?q#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://casino.example.org/en/", "casino.example.org", "/en/", None, "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("a\n://É.org/fr/\n://net/", "É.org", "/fr/\n://net/", "org/fr/", "allow"),
        ("://net/" + "a/" * 20_000, "net", "/" + "a/" * 20_000, "net/", "block"),
        *[(url, "", "", None, "allow") for url in ("casino.net/", "", None, None)],
    ]
    urls_df = create_df(
        spark,
        "url string, HOST string, tokens int, row int",
        [(url, "old", 1, 2) for url, *_ in expected],
    )
    classified_df = classify_urls(urls_df, SITE_RULES, rules)
    assert classified_df.columns == [
        "url",
        "tokens",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
    ]
    assert_same_rows(classified_df.drop("tokens", "row", "mined_rule"), expected)


def test_labels_uncorrelated_with_urls_block_nothing(spark, medium_data):
    classified = url_verdicts(spark, medium_data).collect()
    assert sorted(row.page_id for row in classified) == list(range(250))
    assert {row.verdict for row in classified if row.rule is None} == {"allow"}


def brute_force_rules(examples, max_tokens):
    """Return the minimal high-confidence itemsets of up to `max_tokens` tokens, with their support and confidence."""
    counts, minimal_rules = Counter(), {}
    for (basket, label), count in Counter(
        (tuple(tokens(url)), label) for url, label in examples
    ).items():
        counts.update(
            {
                (itemset, label): count
                for size in range(1, max_tokens + 1)
                for itemset in combinations(basket, size)
            }
        )
    for itemset in sorted({itemset for itemset, _ in counts}, key=len):
        support = counts[itemset, True]
        total = counts[itemset, True] + counts[itemset, False]
        wilson_lower_bound = (
            support + 4.5 - 3 * math.sqrt(support * (1 - support / total) + 2.25)
        ) / (total + 9)
        if (
            support >= 5
            and wilson_lower_bound >= 0.6
            and not any(set(other) < set(itemset) for other in minimal_rules)
        ):
            minimal_rules[itemset] = (support, support / total)
    return [(itemset, *metrics) for itemset, metrics in minimal_rules.items()]


def test_mining_uses_all_tokens_of_long_urls(spark):
    slug = "-".join(f"word{i}" for i in range(22))
    # 'free' and 'prizes' are the least predictive tokens in their URLs, and 'deal' is unwanted only in short URLs.
    groups = [
        (f"{slug}/free/prizes", True, 60),
        (f"{slug}/deal", False, 100),
        ("deal", True, 40),
    ]
    groups += [("free", False, 200), ("prizes", False, 200), ("casino", True, 50)]
    groups += [("pills", True, 10), (f"{slug}/pills", True, 10)]
    examples = [
        (f"https://a.test/{path}", unwanted)
        for path, unwanted, count in groups
        for _ in range(count)
    ]
    labelled_df = create_df(spark, "url string, unwanted boolean", examples)
    rules_df = mine_block_rules(labelled_df)
    classified = classify_urls(labelled_df, (), rules_df).collect()
    blocked_counts = Counter(
        row.path.rpartition("/")[2] for row in classified if row.verdict == "block"
    )
    assert blocked_counts == {"prizes": 60, "casino": 50, "pills": 20}
    assert_same_rows(rules_df.drop("index_token"), brute_force_rules(examples, 4))


def test_rules_match_brute_force_with_mixed_basket_sizes(spark, as_if_large):
    rng, examples = random.Random(0), []
    for _ in range(1500):
        words = {word for word in "abcdefgh" if rng.random() < 0.5}
        unwanted = any(set(pattern) <= words for pattern in ("ab", "cde")) != (
            rng.random() < 0.05
        )
        examples.append((f"https://a.test/{'-'.join(sorted(words))}", unwanted))
    rules_df = mine_block_rules(
        create_df(spark, "url string, unwanted boolean", examples), basket_tokens=6
    )
    assert_same_rows(rules_df.drop("index_token"), brute_force_rules(examples, 10))


@pytest.mark.parametrize("basket_tokens", [10, 5])
def test_rule_includes_all_required_tokens(spark, basket_tokens):
    examples = [("https://a.test/v/w/x/y/z", True)] * 40
    examples += [
        (f"https://a.test/{'/'.join(subset)}", False)
        for subset in combinations("vwxyz", 4)
    ] * 40
    rules_df = mine_block_rules(
        create_df(spark, "url string, unwanted boolean", examples),
        basket_tokens=basket_tokens,
    )
    assert [len(row.tokens) for row in rules_df.collect()] == [5]
    assert_same_rows(rules_df.drop("index_token"), brute_force_rules(examples, 7))


def test_high_frequency_url_does_not_displace_other_examples(spark):
    unwanted = F.col("id") % 3 == 0
    casino_url = F.format_string("https://casino.test/%d", F.col("id") % 3000)
    url = F.when(unwanted, casino_url).otherwise("https://news.test/")
    rules_df = mine_block_rules(
        spark.range(1_500_000).select(url.alias("url"), unwanted.alias("unwanted"))
    )
    assert [(row.tokens, row.support) for row in rules_df.collect()] == [
        (["host:casino"], 500_000)
    ]
