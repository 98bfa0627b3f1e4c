"""Tests that the Bloom cascade is exact on its key universe and URL verdicts match brute force."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from spendpanel.llm.bloom_cascade import build_cascade
from spendpanel.llm.urls import filter_urls
from tests.helpers import assert_same_rows, get_final_plan

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
    ("org", "/fr/", "allow"),
    ("a.example.com", "/", "allow"),
    ("a.example.com", "/", "block"),
    ("any.test", None, "allow"),
    (None, "/", "block"),
    ("com", "/", None),
]
VARIED_LENGTH_RULES = [
    ("a." * labels + "spam1.com", "/en/1/and/so/on/for/a/long/while"[:length], "block")
    for labels in range(14)
    for length in range(2, 33)
]
DOMAINS = [
    "bad.example.org",
    "test",
    None,
    "",
    *(f"spam{n}.com" for n in range(0, 400, 2)),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?/en/",
    "http://EXAMPLE.NET/en/#/x",
    "http://example.net/EN/",
    "http://Ä.İ.net:80/",
    "x?u=http://a.net/://b.org/fr/",
    "http://notexample.net/en/\nline",
    "http://..net./",
    "http://any.test",
    "http://" + "a." * 50_000 + "example.net/en/" + "b/" * 50_000,
]


def reference_verdict(url, rules, domains):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches_host(domain):
        return domain and f".{host}".endswith(f".{domain.lower()}")

    matching_rules = [
        (
            len(domain + (path_prefix or "")),
            verdict,
            domain.lower() + (path_prefix or ""),
        )
        for domain, path_prefix, verdict in rules
        if verdict and matches_host(domain) and path.startswith(path_prefix or "")
    ]
    blocked_domain = max(filter(matches_host, domains), key=len, default=None)
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if blocked_domain else "allow", None)
    )
    return host, path, rule, verdict, blocked_domain


def test_cascade_corrects_first_level_false_positives(spark):
    universe_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS key", "id % 100000 AS n"
    )
    is_member = col("n") % 10 == 0
    cascade = build_cascade(
        universe_df.filter(is_member)[["key"]], universe_df[["key"]], 1 << 20
    )
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(cascade.levels[0].passes(col("key")) != is_member).count()
        > 0
    )
    assert universe_df.filter(cascade.contains(col("key")) != is_member).count() == 0


@pytest.mark.parametrize(
    ("rules", "domains", "max_bytes"),
    [
        (RULES + VARIED_LENGTH_RULES, DOMAINS, 1 << 20),
        (RULES, DOMAINS, 200),
        ([], [], 64),
    ],
)
def test_verdicts_match_brute_force_reference(table, rules, domains, max_bytes):
    rng = random.Random(0)
    hosts = [
        "example.net",
        "example.com",
        "bad.example.org",
        "x.test",
        "net",
        "internet",
    ]
    urls = EDGE_CASE_URLS + [
        "https://"
        + rng.choice(["", "a.", "WWW.b."])
        + rng.choice([*hosts, *[f"spam{n % 500}.com"] * 4])
        + rng.choice(["", "/", "/en", "/en/1", "/de/?q", "/fr/x#y"])
        for n in range(3000)
    ]
    rows = [(n % 2900 or None, url) for n, url in enumerate(urls)]
    conflicting_columns = dict.fromkeys(["host", "path", "verdict", "key"], lit("x"))
    verdicts_df = filter_urls(
        table("page_id long, url string", rows).withColumns(conflicting_columns),
        table("host string, path string, verdict string", rules),
        table("domain string", zip(domains)),
        max_bytes,
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *reference_verdict(url, rules, domains)) for page_id, url in rows],
    )
    assert not re.search("Join|Exchange|Python", get_final_plan(verdicts_df))
