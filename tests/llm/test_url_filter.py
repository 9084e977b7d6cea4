"""Tests for URL filtering and rule mining. All URLs are fictional."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.building import frame
from tests.llm.corpus import normalize_rows, get_physical_plan, with_conflicting_columns
from tickerloom.llm.queries import URL_LIST
from tickerloom.llm.url_filter import (
    ListedRule,
    MinedRule,
    MiningConfig,
    classify_urls,
    mine_url_rules,
)

URL_LIST_CASES = {
    "http://A.Example.COM/en/1?x=/fr/": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "ftp://net/es/x://y": ("net", "/es/x://y", "net/es/", "block"),
    "http://É.example.net/fr/\nx": ("É.example.net", "/fr/\nx", "net/fr/", "block"),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
    "example.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    rows = [(None, url) for url in urls]
    return with_conflicting_columns(frame(spark, rows, "page_id long, url string"))


def make_labelled_df(spark, rows):
    return frame(spark, rows, "url string, verdict string")


def make_url(path_segments):
    return "http:///" + "/".join(path_segments)


def subsets(tokens):
    return [
        subset
        for size in range(len(tokens))
        for subset in combinations(tokens, size + 1)
    ]


def brute_force_rules(rows, config):
    """Count every token subset and return ranked rules, pruning supersets of higher-ranked ones."""
    counts = Counter()
    for (words, verdict), frequency in Counter(rows).items():
        for tokens in subsets(sorted(f"path:{word}" for word in words)):
            counts[verdict, tokens] += frequency
    candidates, selected_rules = [], {}
    for (verdict, tokens), count in counts.items():
        confidence = count / (counts["allow", tokens] + counts["block", tokens])
        is_frequent = (
            count >= config.min_count and count / len(rows) >= config.min_support
        )
        if is_frequent and confidence >= config.min_confidence:
            candidates.append(MinedRule(verdict, tokens, confidence, count / len(rows)))
    for rule in sorted(
        candidates, key=lambda r: (-r.confidence, -r.support, len(r.tokens), r)
    ):
        if selected_rules.keys().isdisjoint(subsets(rule.tokens)):
            selected_rules[rule.tokens] = rule
    return [*selected_rules.values()]


def test_longest_matching_listed_rule_takes_precedence(spark):
    classified_df = classify_urls(pages(spark, [*URL_LIST_CASES] * 2), URL_LIST, [])
    result_df = classified_df.select("host", "path", "rule", "verdict")
    assert normalize_rows(result_df) == normalize_rows([*URL_LIST_CASES.values()] * 2)
    assert "Exchange" not in get_physical_plan(classified_df)


def test_mines_multi_token_rule_when_no_single_token_is_predictive(spark):
    rows = [
        (
            f"http://{host}.example/{topic}/{n}",
            "block" if host + topic == "freebets" else "allow",
        )
        for host in ("free", "news")
        for topic in ("bets", "books")
        for n in range(10)
    ]
    rules = mine_url_rules(
        make_labelled_df(spark, [*rows, ("http://free.example/bets", None)])
    )
    assert rules == [
        MinedRule("allow", ("host:news",), 1.0, 0.5),
        MinedRule("allow", ("path:books",), 1.0, 0.5),
        MinedRule("block", ("host:free", "path:bets"), 1.0, 0.25),
    ]
    urls = [
        "http://FREE.test/x/bets-bets",
        "http://bets.test/free",
        "http://free.ok.test/bets",
    ]
    classified_df = classify_urls(
        pages(spark, urls), [ListedRule("allow", "ok.test")], rules
    )
    assert [(row.verdict, bool(row.mined_rule)) for row in classified_df.collect()] == [
        ("block", True),
        ("allow", False),
        ("allow", False),
    ]


def test_long_repeated_url_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://spam.example/" + "/".join(f"t{n}" for n in range(3000))
    rows = (
        [(long_url, "block")] * 20
        + [("http://fine.example/", "allow")] * 40
        + [(None, "allow")]
    )
    rules = mine_url_rules(make_labelled_df(spark, rows))
    assert [rule[:2] for rule in rules] == [
        ("allow", ("host:fine",)),
        ("block", ("host:spam",)),
    ]
    assert classify_urls(pages(spark, [long_url]), [], rules).first().verdict == "block"


@pytest.mark.parametrize("share, min_confidence", [(0.4, 0.4), (0.6, 0.9), (0.85, 0.7)])
def test_rules_mined_from_long_urls_match_brute_force(spark, share, min_confidence):
    rng, rows = random.Random(0), []
    for _ in range(150):
        words = tuple(word for word in "abcdefghijkl" if rng.random() < share)
        for _ in range(rng.randint(1, 3)):
            is_blocked = ("a" in words) ^ ("b" in words) ^ (rng.random() < 0.1)
            rows.append((words, "block" if is_blocked else "allow"))
    rows += [(("a", "b", "spam"), "block")] * 6
    config = MiningConfig(min_confidence=min_confidence)
    labelled_df = make_labelled_df(
        spark, [(make_url(words), verdict) for words, verdict in rows]
    )
    assert mine_url_rules(labelled_df, config) == brute_force_rules(rows, config)


def test_mines_rule_requiring_forty_tokens(spark):
    words = {f"w{n}" for n in range(40)}
    rows = [
        (make_url(words), "block"),
        *((make_url(words - {word}), "allow") for word in words),
    ] * 5
    rules = mine_url_rules(
        make_labelled_df(spark, rows), MiningConfig(min_confidence=1.0)
    )
    tokens = tuple(sorted(f"path:{word}" for word in words))
    assert rules == [MinedRule("block", tokens, 1.0, 5 / len(rows))]


def test_mines_neutral_token_pairs_among_many_predictive_tokens(spark):
    rows = [(make_url([f"t{n}"]), "block" if n % 2 else "allow") for n in range(1100)]
    rows += [(make_url(pair), "block") for pair in ("ax", "by")]
    rows += [(make_url(pair), "allow") for pair in ("ay", "bx")]
    rules = mine_url_rules(
        make_labelled_df(spark, rows * 5), MiningConfig(min_support=0.0005)
    )
    assert len(rules) == len(rows)
    classified_df = classify_urls(
        pages(spark, [url for url, _ in rows]), [], rules, default="none"
    )
    assert normalize_rows(classified_df.select("url", "verdict")) == normalize_rows(
        rows
    )


def test_always_cooccurring_tokens_are_interchangeable_in_rules(spark):
    rows = [
        ("http://cheap-pills.example/buy/now", "block"),
        ("http://news.example/", "allow"),
    ]
    rows += [
        ("http://cheap-pills.example/", "allow"),
        ("http://news.example/buy/now", "allow"),
    ]
    expected = [
        ("http://pills.test/now", "block", ["host:pills", "path:now"]),
        ("http://cheap.test/now", "block", ["host:cheap", "path:now"]),
        ("http://cheap-pills.test/buy/now", "block", ["host:cheap", "path:buy"]),
        ("http://cheap-pills.test/", "allow", None),
    ]
    rules = mine_url_rules(make_labelled_df(spark, rows * 5))
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]), [], rules
    )
    assert (
        classified_df.select("url", "verdict", "mined_rule.tokens").collect()
        == expected
    )


@pytest.mark.parametrize("rows", [[], [("http://one.example/", "block")]])
def test_insufficient_labels_yield_no_rules(spark, rows):
    assert mine_url_rules(make_labelled_df(spark, rows)) == []
    assert classify_urls(pages(spark, []), URL_LIST, []).count() == 0
