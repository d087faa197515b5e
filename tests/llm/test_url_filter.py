from __future__ import annotations

import random

import numpy as np
import pytest

from feedflow.llm.queries import URL_RULES
from feedflow.llm.url_filter import BloomFilterCascade, apply_url_rules
from tests.llm.corpus import collect, documents, sort_rows


def collect_verdicts(spark, urls, rules, **options):
    pages_df = documents(spark, list(enumerate(urls))).withColumnRenamed("text", "url")
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return collect(
        apply_url_rules(pages_df, rules_df, **options),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )


def test_bloom_filter_cascade_is_exact_for_known_keys():
    keys = np.random.default_rng(0).integers(0, 1 << 64, (60_000, 2), dtype=np.uint64)
    cascade = BloomFilterCascade.of(keys[:10_000], keys[10_000:])
    assert len(cascade.levels) > 3
    assert cascade.contains(keys).tolist() == [True] * 10_000 + [False] * 50_000


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/en/" + "x" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/a", "example.net", "", None, "allow"),
        ("http://example.net:80/a", "example.net:80", "/a", None, "allow"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://É.example.com/de/\n://b",
            "É.example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("example.net/a", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert collect_verdicts(
        spark, [row[0] for row in expected], URL_RULES
    ) == sort_rows(expected)


def test_edge_case_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        ("org", "/xy/", "block"),
        ("b.org", "/x", "allow"),
        (None, "/", "block"),
        ("c.org", "/", None),
    ]
    actual = collect_verdicts(
        spark, ["h://a.org", "h://b.org/xy/", "h://c.org/"], rules, default="review"
    )
    expected = [("a.org", "block"), ("b.org/x", "allow"), (None, "review")]
    assert [row[3:] for row in actual] == expected
    with pytest.raises(ValueError, match="deny"):
        collect_verdicts(spark, [], [("a.org", "/", "deny")])


@pytest.mark.parametrize("rules_per_cascade", [10_000, 600])
def test_large_rule_set_matches_brute_force(spark, rules_per_cascade):
    rng = random.Random(0)
    hosts = [f"site{n}.test" for n in range(3000)]
    verdicts = {
        (rng.choice(["", "m."]) + host, rng.choice(["/", "/a/"])): rng.choice(
            ["allow", "block"]
        )
        for host in rng.choices(hosts, k=1500)
    }
    expected = []
    for host in (prefix + host for host in hosts for prefix in ("", "m.")):
        path = rng.choice(["/a/1", "/b"])
        candidate_rules = [
            (h, p) for h in (host, host.removeprefix("m.")) for p in ("/", path[:3])
        ]
        matching_rules = [rule for rule in candidate_rules if rule in verdicts]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        row = (
            host,
            path,
            best_rule and "".join(best_rule),
            verdicts.get(best_rule, "allow"),
        )
        expected.append((f"https://{host}{path}", *row))
    rules = [(*rule, verdict) for rule, verdict in verdicts.items()]
    actual = collect_verdicts(
        spark, [row[0] for row in expected], rules, rules_per_cascade=rules_per_cascade
    )
    assert actual == sort_rows(expected)


def test_empty_tables(spark):
    assert collect_verdicts(spark, [], URL_RULES) == []
    assert collect_verdicts(spark, ["h://a.net/"], []) == [
        ("h://a.net/", "a.net", "/", None, "allow")
    ]
