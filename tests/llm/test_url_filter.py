"""Test the range join against brute-force matching of every rule to every URL. All hosts are fictitious."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pagetide.llm.queries import SCHEMAS
from pagetide.llm.url_filter import apply_url_rules
from tests.builders import to_dataframe
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
)

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def run_url_filter(spark, urls, rules, **options):
    return apply_url_rules(
        to_dataframe(spark, enumerate(urls), SCHEMAS["pages"]),
        to_dataframe(spark, rules, RULE_SCHEMA),
        **options,
    )


def test_nested_rule_verdicts_match_brute_force(spark):
    rng = random.Random(7)

    def generate_address(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(
                ["a", "a-", "ab", "b", "é", "\U0001f600", "ｚ"],
                k=rng.randint(1, max_labels),
            )
        )
        return host, rng.choice(["", "/", "/x", "/x/", "/xy", "/x/y", "/y"])

    addresses = [generate_address(4) for _ in range(3000)]
    rules = [(*generate_address(3), rng.choice(["allow", "block"])) for _ in range(120)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (page_id, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (page_id, None, "block")
        )
    result = run_url_filter(
        spark,
        [f"https://{host}{path}?q=/x" for host, path in addresses],
        rules,
        default="block",
    )
    assert sorted_rows(result, "page_id", "rule", "verdict") == expected


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 50_000 + "net"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "shop.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Été.NET/Én?x=http://b#c": ("www.Été.net", "/Én", "net/", "block"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "http://shop.net#/a": ("shop.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://shop.net:80/": ("shop.net:80", "/", None, "allow"),
        "://org": ("org", "", "org", "block"),
        "file:///a\nb": ("", "/a\nb", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    }
    rules = [
        ("NET", "/", "block"),
        ("org", None, "block"),
        (None, "", "block"),
        ("", "", "block"),
        ("net", "", None),
    ]
    actual = collect_rows(
        run_url_filter(spark, [*expected, *expected], rules),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert len(actual) == 2 * len(expected) and all(
        expected[url] == tuple(rest) for url, *rest in actual
    )


def test_skewed_host_is_split_across_partitions_with_rules_applied_in_each(spark):
    result = run_url_filter(
        spark, ["http://busy.example/a"] * 4000, [("example", "/", "block")]
    )
    partition_sizes = collect_rows(
        result.groupBy(F.spark_partition_id(), "verdict").count(), "verdict", "count"
    )
    assert len(partition_sizes) > 4 and all(
        verdict == "block" and count < 1000 for verdict, count in partition_sizes
    )


def test_preserves_extra_columns_and_allows_all_urls_without_rules(spark):
    pages = to_dataframe(spark, [(None, "http://a/b")] * 2, SCHEMAS["pages"])
    result = apply_url_rules(
        with_conflicting_columns(pages, "Host", "rule", "range"),
        to_dataframe(spark, [], RULE_SCHEMA),
    )
    assert_preserves_conflicting_columns(result)
    assert (
        collect_rows(result, "page_id", "host", "rule", "verdict")
        == [(None, "a", None, "allow")] * 2
    )
