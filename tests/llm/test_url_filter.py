"""Tests for URL rule matching, Markov model likelihoods and classification of held-out URLs."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import collect_by_id, with_conflicting_columns, words
from tillcast.llm.jobs import URL_RULES
from tillcast.llm.url_filter import UrlRule, filter_urls

# All URLs in this module are synthetic test data.
RULES = [UrlRule.parse(line) for line in ("allow good.test/", "block bad.test/")]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def article(host: str, seed: int) -> str:
    return f"https://{host}/articles/{'-'.join(words(seed, 2))}.html"


def spam(host: str, seed: int) -> str:
    return f"http://{host}/WIN{seed * 7919}?casino={seed}&bonus=free"


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def iter_transitions(text: str):
        symbols = ["^"] * order + [*text.encode(), "$"]
        for pos in range(order, len(symbols)):
            yield symbols[pos], [
                tuple(symbols[pos - n : pos]) for n in range(order + 1)
            ]

    transition_counts = defaultdict(Counter)
    for symbol, contexts in (
        transition for text in training_urls for transition in iter_transitions(text)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1
    log_probs = []
    for symbol, contexts in iter_transitions(url):
        prob = 1 / 257
        for counts in filter(None, map(transition_counts.get, contexts)):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
        ),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "x://com/de/?u=http://a.org/": ("com", "/de/", "com/de/"),
        "http://example.org?x/y": ("example.org", "", None),
        "http://Ü.com:80/fr/\nx#/": ("Ü.com:80", "/fr/\nx", None),
        "http://a.com/fr/"
        + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rules = [UrlRule.parse(line) for line in URL_RULES]
    result_df = filter_urls(create_pages_df(spark, expected), rules)
    assert collect_by_id(result_df, "host", "path", "rule") == dict(
        enumerate(expected.values())
    )
    for rule, verdict in collect_by_id(result_df, "rule", "verdict").values():
        assert (
            f"{verdict} {rule}" in URL_RULES if rule else verdict in ("allow", "block")
        )


@pytest.mark.parametrize("cached_entries", [400_000, 600, 0])
def test_likelihood_ratios_match_reference_for_any_cache_size(spark, cached_entries):
    allowed = [article("good.test", seed) for seed in range(30)] * 2
    blocked = [spam("bad.test", seed) for seed in range(20)]
    test_urls = [article("new.test", 99), spam("new.test", 99), "", "日本"]
    result_df = filter_urls(
        create_pages_df(spark, test_urls + allowed + blocked), RULES, 3, cached_entries
    )
    ratios = collect_by_id(result_df, "likelihood_ratio")
    for page_id, url in enumerate(test_urls):
        expected = log_likelihood(url, blocked, 3) - log_likelihood(url, allowed, 3)
        assert ratios[page_id] == pytest.approx(expected)


def test_uncached_hot_host_scores_match_reference(spark, as_on_a_cluster):
    allowed = [article("good.test", seed) for seed in range(10)]
    blocked = [spam("bad.test", seed) for seed in range(10)]
    hot_url = spam("hot.test", 3)
    long_url = article("new.test", 3) * 500
    urls = [long_url, *[hot_url] * 1000, *allowed, *blocked]
    ratios = collect_by_id(
        filter_urls(create_pages_df(spark, urls), RULES, 6, 300), "likelihood_ratio"
    )
    for url, page_ids in ((long_url, [0]), (hot_url, range(1, 1001))):
        expected = log_likelihood(url, blocked, 6) - log_likelihood(url, allowed, 6)
        assert [ratios[page_id] for page_id in page_ids] == pytest.approx(
            [expected] * len(page_ids)
        )


@pytest.mark.parametrize("cached_entries", [400_000, 500])
def test_model_classifies_urls_from_unknown_hosts(spark, cached_entries):
    unmatched_urls = [
        make_url(f"{n}.example", n)
        for n in range(900, 950)
        for make_url in (article, spam)
    ]
    matched_urls = [
        url
        for n in range(200)
        for url in (article("good.test", n), spam("bad.test", n))
    ]
    result_df = filter_urls(
        create_pages_df(spark, unmatched_urls + matched_urls),
        RULES,
        cached_entries=cached_entries,
    )
    verdicts = collect_by_id(result_df.filter("rule IS NULL"), "verdict")
    assert [verdicts[page_id] for page_id in range(100)] == ["allow", "block"] * 50


def test_only_rules_block_when_a_training_class_is_missing(spark):
    rows = [
        (None, spam("bad.test", 1)),
        (7, spam("new.test", 1)),
        (7, spam("new.test", 1)),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    verdicts = Counter(
        map(tuple, filter_urls(pages_df, RULES).select("page_id", "verdict").collect())
    )
    assert verdicts == {(None, "block"): 1, (7, "allow"): 2}
    assert filter_urls(pages_df, []).filter("verdict = 'allow'").count() == 3
    assert filter_urls(create_pages_df(spark, []), RULES).isEmpty()
