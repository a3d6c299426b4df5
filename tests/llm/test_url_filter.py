"""Test the indexed URL filter against brute-force matching of every rule on every URL."""

import random
import re

import pytest

from creditcue.llm.url_filter import (
    RULE_SCHEMA,
    index_rules,
    apply_url_rules,
    site_pattern,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, plans_of_large_tables

PAGE_SCHEMA = "page_id long, url string"


def run_url_filter(spark, pages, rules, **options):
    input_dfs = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages)
    ), create_df(spark, RULE_SCHEMA, rules)
    return apply_url_rules(*input_dfs, **options)


def matches_pattern(pattern, target, host):
    """Match a pattern character by character, without a regular expression or an index."""

    def matches_from(pattern, pos):
        if pattern in ("", "|"):
            return not pattern or pos == len(target)
        if pattern[0] == "*":
            return any(
                matches_from(pattern[1:], next_pos)
                for next_pos in range(pos, len(target) + 1)
            )
        if pos == len(target):
            return pattern[0] == "^" and matches_from(pattern[1:], pos)
        is_separator = not target[pos].isalnum() and target[pos] not in "_.%-"
        char_matches = is_separator if pattern[0] == "^" else pattern[0] == target[pos]
        return char_matches and matches_from(pattern[1:], pos + 1)

    if pattern.startswith("||"):
        start_positions = [
            0,
            *(pos + 1 for pos, character in enumerate(host) if character == "."),
        ]
    else:
        start_positions = [0] if pattern.startswith("|") else range(len(target) + 1)
    return any(matches_from(pattern.lstrip("|"), pos) for pos in start_positions)


def compute_expected_match(page_id, url, rules):
    host, path, suffix = re.search(r"://([^/?#]*)([^?#]*)(.*)", url).groups()
    host = host.lower()
    matching_rules = [
        rule for rule in rules if matches_pattern(rule[0], host + path + suffix, host)
    ]
    best_rule = max(
        matching_rules,
        key=lambda r: (r[2], len(r[0]), r[1], r[0]),
        default=(None, "allow"),
    )
    return page_id, url, host, path, *best_rule[:2]


@pytest.mark.parametrize("large", [False, True])
def test_random_rules_and_urls(spark, large):
    rng = random.Random(1)

    def generate_segments(separators, max_parts):
        parts = [
            rng.choice(["a", "ab", "B", "b1"]) + rng.choice(separators)
            for _ in range(max_parts)
        ]
        return "".join(parts[: rng.randint(1, max_parts)])

    pages = [
        (n, f"http://{generate_segments('.-', 3)}{generate_segments('/?#.+', 4)}")
        for n in range(300)
    ]
    patterns = [
        rng.choice(["", "|", "||", "/"]) + generate_segments([*"./^*?+", ""], 3)
        for _ in range(150)
    ]
    rules = [
        (pattern + rng.choice(["", "", "|"]), rng.choice(["allow", "block"]), n % 2)
        for n, pattern in enumerate(patterns)
    ]
    expected = [compute_expected_match(*page, rules) for page in pages]
    assert len({row[4] for row in expected}) > 20
    if large:
        with plans_of_large_tables(spark):
            assert_same_rows(run_url_filter(spark, pages, rules), expected)
    else:
        assert_same_rows(run_url_filter(spark, pages, rules), expected)


def test_rule_is_indexed_by_rarest_delimited_token(spark):
    urls_df = create_df(
        spark,
        "url string",
        [("x://a.com/ads/1",), ("x://b.com/ads/",), ("x://b.com/",)],
    )
    token_by_pattern = {
        "||a.com/ads/": "a",
        "||com/ads/": "ads",
        "||com/zz*": "com",
        "banner": "",
    }
    rules_df = create_df(
        spark, RULE_SCHEMA, [(pattern, "block", 0) for pattern in token_by_pattern]
    )
    assert (
        dict(index_rules(rules_df, urls_df).select("pattern", "token").collect())
        == token_by_pattern
    )


def test_edge_case_rows_and_tied_rules(spark):
    net_pattern = site_pattern("net", "/")
    en_pattern = site_pattern("example.net", "/en/")
    rules = [
        (net_pattern, "block", None),
        (net_pattern, "allow", 0),
        (en_pattern, "allow", 0),
        (en_pattern, "allow", 0),
    ]
    rules += [(None, "block", 9), ("", "block", 9), ("*", None, 9)]
    long_path = "/en/" + "x/" * 100_000
    expected = [
        (1, None, "", "", None, "review"),
        (2, "", "", "", None, "review"),
        (3, "example.net/en/", "", "", None, "review"),
        (
            4,
            "HTTP://WWW.Example.NET/en/?q#r",
            "www.example.net",
            "/en/",
            en_pattern,
            "allow",
        ),
        (
            5,
            "http://badexample.net/en/",
            "badexample.net",
            "/en/",
            net_pattern,
            "block",
        ),
        (
            5,
            "http://badexample.net/en/",
            "badexample.net",
            "/en/",
            net_pattern,
            "block",
        ),
        (6, "http://example.net/EN/", "example.net", "/EN/", net_pattern, "block"),
        (7, "http://É.net?to=http://a.net/", "É.net", "", None, "review"),
        (
            None,
            f"://example.net{long_path}",
            "example.net",
            long_path,
            en_pattern,
            "allow",
        ),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[:2] for row in expected], rules, default="review"),
        expected,
    )


def test_no_pages_and_no_rules(spark):
    assert run_url_filter(spark, [], [("*", "block", 0)]).count() == 0
    assert run_url_filter(spark, [(1, "http://a.net/")], []).first().verdict == "allow"
