import random
import re
from collections import Counter
from itertools import combinations

import pytest

from editpulse.llm.url_filter import (
    RULE_SCHEMA,
    SiteRule,
    classify_urls,
    mine_url_rules,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_rows
from tests.llm.corpora import table, with_clashing_columns

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"


def make_labelled_urls(seed, count):
    """Yield synthetic (url, verdict) pairs in which casino and free-download URLs are blocked."""
    rng = random.Random(seed)
    for i in range(count):
        name = rng.choice(["casino", "free", "news", "shop", "wiki"])
        section = rng.choice(["download", "about", "blog"])
        is_blocked = name == "casino" or (name, section) == ("free", "download")
        url = f"https://{name}.{rng.choice(['test', 'example'])}/{section}/{seed}{i}"
        yield url, "block" if is_blocked else "allow"


@pytest.fixture(scope="module")
def mined(spark):
    rows = [*make_labelled_urls(1, 600)] * 2 + [
        (None, "block"),
        ("x://casino", None),
        ("x://free", "?"),
    ]
    return mine_url_rules(
        with_clashing_columns(table(spark, rows, LABELLED)), min_support=0.02
    )


def reference_association_rules(rows, min_count):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in rows:
        parts = zip(["host", "path"], url.split("/", 3)[2:], strict=True)
        tokens = sorted(
            f"{part}:{x}" for part, text in parts for x in re.findall("[a-z]+", text)
        )
        for itemset in (
            x for size in range(len(tokens)) for x in combinations(tokens, size + 1)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_count
    }

    def max_parent_confidence(tokens, verdict):
        return max(
            confidences.get((x, verdict), 0)
            for x in combinations(tokens, len(tokens) - 1)
        )

    return [
        (list(tokens), verdict, confidence, rule_counts[tokens, verdict] / len(rows))
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9 and confidence > max_parent_confidence(tokens, verdict)
    ]


def test_mined_rules_match_reference(mined):
    assert_same_rows(
        mined.drop("key"),
        reference_association_rules([*make_labelled_urls(1, 600)], 12),
    )
    assert ("host:free", ["host:free", "path:download"]) in [
        row[:2] for row in collect_sorted_rows(mined)
    ]


@pytest.mark.parametrize("tree_tokens", [0, 6])
def test_mining_counts_all_tokens_of_long_urls(spark, tree_tokens):
    rng, rows = random.Random(3), []
    for i in range(500):
        path = rng.sample("abcdefghi", rng.randint(0, 6))
        is_blocked = {"a", "b", "c"} <= set(path) or "d" in path or rng.random() < 0.05
        rows.append(
            (f"x://site.test/{'/'.join(path)}/{i}", "block" if is_blocked else "allow")
        )
    rules = mine_url_rules(
        table(spark, rows, LABELLED), min_count=8, tree_tokens=tree_tokens
    )
    expected = reference_association_rules(rows, 8)
    assert max(len(tokens) for tokens, *_ in expected) >= 3
    assert_same_rows(rules.drop("key"), expected)


def test_classifies_held_out_urls_correctly(spark, mined):
    urls, verdicts = zip(*make_labelled_urls(2, 300), strict=True)
    classified = classify_urls(table(spark, list(enumerate(urls)), PAGES), mined)
    assert_same_rows(classified.select("page_id", "verdict"), list(enumerate(verdicts)))


def test_longest_site_rule_takes_precedence_and_edge_case_urls_are_classified(
    spark, mined
):
    site_rules = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/")]
    long_path = "/" + "a/" * 50_000
    cases = [
        (
            "X://Casino.Example.NET/en/X?a#b",
            "casino.example.net",
            "/en/X",
            site_rules[1].name,
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://É.cnet#/", "É.cnet", "", None, "allow"),
        ("a://casino.test/b://c.net/\n", "casino.test", "/b://c.net/\n", None, "block"),
        (f"a://b{long_path}", "b", long_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "casino.net/")),
    ]
    cases_with_ids = [
        *enumerate(cases),
        (0, cases[0]),
        (None, cases[1]),
        (None, cases[2]),
    ]
    pages = with_clashing_columns(
        table(spark, [(n, case[0]) for n, case in cases_with_ids], PAGES)
    )
    classified = classify_urls(pages, mined, site_rules).drop(
        "mined_rule", "mined_confidence"
    )
    assert_same_rows(classified, [(n, *case[1:]) for n, case in cases_with_ids])


def test_long_uniform_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://farm.test/{path}/{n}", "block") for n in range(50)] + [
        ("none", "allow")
    ]
    rules = mine_url_rules(table(spark, rows, LABELLED))
    assert [len(tokens) for (tokens,) in collect_rows(rules.select("tokens"))] == [
        1
    ] * 66


def test_empty_input_returns_no_rules_or_rows(spark):
    rules = mine_url_rules(table(spark, [], LABELLED))
    assert rules.dtypes == table(spark, [], RULE_SCHEMA).dtypes
    assert classify_urls(table(spark, [], PAGES), rules).count() == 0
    [row] = collect_rows(
        classify_urls(table(spark, [(1, "a://b")], PAGES), rules, default="block")
    )
    assert row == (1, "b", "", None, "block", None, None)
