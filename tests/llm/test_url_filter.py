"""Tests for URL rules and host reputation scoring on synthetic sites."""

from __future__ import annotations

from holdfast.llm.queries import URL_RULES, url_verdicts
from holdfast.llm.url_filter import UrlFilter, label_pages_by_content
from tests.helpers import (
    assert_same_rows,
    assert_scalable_plan,
    index_by,
    written_plans,
)
from tests.llm.corpus import make_df, with_clashing_columns

PAGES = "page_id long, url string"
OUTCOMES = "url string, is_bad boolean"

URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/x?y#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?next=http://b.net/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://cabinet/", "cabinet", "/", None, "allow"),
    (
        "https://É.example.com/de/\nx",
        "É.example.com",
        "/de/\nx",
        "example.com/de/",
        "block",
    ),
    ("://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    (
        f"http://{'a' * 50_000}.{'b.' * 50_000}net/",
        f"{'a' * 50_000}.{'b.' * 50_000}net",
        "/",
        "net/",
        "block",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_clashing_columns(
        make_df(spark, [(None, row[0]) for row in URL_RULE_CASES * 2], PAGES)
    )
    verdicts = UrlFilter(URL_RULES).judge(pages, make_df(spark, [], OUTCOMES))
    assert_same_rows(
        verdicts.select("host", "path", "rule", "verdict"),
        [row[1:] for row in URL_RULE_CASES * 2],
    )


def test_reputation_uses_host_labels_with_domain_fallback(spark):
    host_counts = {f"h{n}.farm.co.uk": (30, 0) for n in range(6)} | {
        f"h{n}.fine{n % 4}.co.uk": (1, 29) for n in range(12)
    }
    host_counts |= {
        "once.fine0.co.uk": (1, 0),
        "honest.farm.co.uk": (0, 400),
        "giant.fine1.co.uk": (3000, 0),
    }
    labels = [
        (host, n < bad_count)
        for host, (bad_count, good_count) in host_counts.items()
        for n in range(bad_count + good_count)
    ]
    outcomes = make_df(
        spark,
        [
            (f"http://{host}/", is_bad)
            for host, is_bad in [*labels, ("new.fine2.co.uk", None)]
        ],
        OUTCOMES,
    )
    expected = {
        "h0.farm.co.uk": "block",
        "me@h0.farm.co.uk.:8080": "block",
        "new.farm.co.uk": "block",
        "giant.fine1.co.uk": "block",
        "honest.farm.co.uk": "allow",
        "once.fine0.co.uk": "allow",
        "new.fine1.co.uk": "allow",
        "new.fine2.co.uk": "allow",
        "unknown.test": "allow",
        "192.0.2.1": "allow",
    }
    with written_plans():
        pages = make_df(spark, enumerate(f"http://{host}/" for host in expected), PAGES)
        verdicts = UrlFilter(tolerated_rate=0.4).judge(pages, outcomes)
    assert_scalable_plan(verdicts)
    hosts = index_by("host", verdicts)
    assert {host: row.verdict for host, row in hosts.items()} == expected
    assert hosts["new.fine2.co.uk"].bad_rate < hosts["once.fine0.co.uk"].bad_rate < 0.3
    assert (
        hosts["new.farm.co.uk"].lower_bound
        < hosts["h0.farm.co.uk"].lower_bound
        < hosts["h0.farm.co.uk"].bad_rate
    )


def test_pages_are_labelled_by_their_content(spark):
    labels_by_html = {
        "<p>Hello! Be calm.</p>": False,
        "Best CASINO": True,
        "a%%% b### c!! d | ": True,
        "": None,
        None: None,
    }
    outcomes = label_pages_by_content(
        make_df(
            spark, [(page, page) for page in labels_by_html], "url string, html string"
        )
    )
    assert_same_rows(outcomes, labels_by_html.items())


def test_empty_input_returns_no_verdicts(spark):
    assert (
        UrlFilter()
        .judge(make_df(spark, [], PAGES), make_df(spark, [], OUTCOMES))
        .collect()
        == []
    )


def test_reputation_blocks_only_spam_hosts_in_sample(spark, large_sample):
    verdicts = url_verdicts(spark, large_sample)
    blocked = {
        row.host
        for row in verdicts.filter("rule IS NULL AND verdict = 'block'").collect()
    }
    assert blocked and all("-" in host for host in blocked)
