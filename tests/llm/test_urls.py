"""Test URL rules on hand-written cases and Markov models against a recursive reference. URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from linemine.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_uncalibrated_url_model,
    classify_urls,
)
from linemine.operators import joins
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, random_text

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.example.org", "/es/"),
    UrlRule(ALLOW, "test", "/t"),
    UrlRule(BLOCK, "test", "/t"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id long, url string"))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.ORG/es/É?a=/b": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
            BLOCK,
        ),
        "x://a.example.org/es/#top": (
            "a.example.org",
            "/es/",
            "a.example.org/es/",
            ALLOW,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/\n1": ("example.org", "/ES/\n1", "org/", ALLOW),
        "http://example.org?to=http://b.org/": ("example.org", "", None, None),
        "http://Éborg/": ("Éborg", "/", None, None),
        "://test/tie": ("test", "/tie", "test/t", BLOCK),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(make_pages_df(spark, enumerate(expected)), RULES)
    assert_rows_equal(
        result_df.drop("page_id"), [(url, *fields) for url, fields in expected.items()]
    )


def log_likelihood(url: str, examples: list[str], order: int) -> float:
    def get_transitions(text):
        padded = "\x02" * order + text.lower() + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, character in (
        transition for example in examples for transition in get_transitions(example)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][character] += 1

    def probability(context, character):
        backoff_prob = probability(context[1:], character) if context else 1 / 256
        counts = transition_counts[context]
        if counts.total() < 2:
            return backoff_prob
        return (counts[character] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return sum(
        math.log(probability(*transition)) for transition in get_transitions(url)
    ) / (len(url) + 1)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_log_likelihood_ratio_matches_recursive_reference(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    accepted, rejected = (
        [f"h://{random_text(n, 3, alphabet)}" for n in range(20)]
        for alphabet in ("abcé", "bcdx")
    )
    rows = [(url, url in accepted) for url in accepted + rejected]
    model = fit_uncalibrated_url_model(
        make_df(spark, rows, "url string, accepted boolean"), order=3
    )
    urls = [
        accepted[0],
        rejected[0].upper(),
        "",
        "𐐀\n?",
        "a" * 63,
        "a" * 64,
        random_text(1, 400, "abcdx"),
    ]
    actual = dict(
        model.score(make_pages_df(spark, enumerate(urls * 2)))
        .drop("p_accept")
        .collect()
    )
    expected = {
        url: log_likelihood(url, accepted, 3) - log_likelihood(url, rejected, 3)
        for url in urls
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_model_trained_on_rule_labels_generalizes_to_other_hosts(spark):
    def make_url(page_id: int, domain: str) -> str:
        topic = ("library/articles", "casino/bonus")[page_id % 2]
        return f"https://{random_text(page_id, 1)}.{domain}/{topic}/{page_id}"

    matched = [(n, make_url(n, ("good.test", "evil.test")[n % 2])) for n in range(300)]
    unmatched = [(n, make_url(n, "example")) for n in range(1000, 1100)]
    edge_cases = [(-1, None), (-2, ""), (None, "x" * 100_000), unmatched[0], matched[0]]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "evil.test")]
    classified_df = classify_urls(
        make_pages_df(spark, matched + unmatched + edge_cases), rules
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
    rows = classified_df.collect()
    assert_rows_equal([row[:2] for row in rows], matched + unmatched + edge_cases)
    for row in rows:
        assert row.verdict in (ALLOW, BLOCK) and (row.rule is None) == (
            row.p_accept is not None
        )
        if (row.page_id or -1) >= 0:
            assert row.verdict == (ALLOW, BLOCK)[row.page_id % 2]


def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark):
    rows = [(n, f"h://{n}.example.org/es/") for n in range(20)] + [(20, "h://other/")]
    unmatched_df = classify_urls(make_pages_df(spark, rows), RULES).filter(
        "rule IS NULL"
    )
    assert_rows_equal(unmatched_df.select("verdict", "p_accept"), [(ALLOW, 0.5)])
    assert classify_urls(make_pages_df(spark, []), []).isEmpty()
