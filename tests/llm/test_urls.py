"""Tests for URL rule matching against a brute-force check of every rule on every URL."""

import re
from itertools import product
from random import Random

import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.urls import apply_url_rules, build_rule_table
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, get_executed_plan


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


def test_parses_urls_and_applies_rule_precedence(spark):
    cases = {
        "https://WWW.Example.COM/en/a?b/c#d": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/\nhttp://a.com/": (
            "net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        "://É.net/es/": ("É.net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"a://{'a.' * 50_000}net{'/es' * 50_000}": (
            f"{'a.' * 50_000}net",
            "/es" * 50_000,
            "net/es/",
            "block",
        ),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "http://m.example.com/en/")]
    verdicts_df = apply_url_rules(
        pages(spark, rows), build_rule_table(spark, queries.URL_RULES)
    )
    assert_rows(verdicts_df, [(page_id, *cases[url]) for page_id, url in rows])
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_resolves_hash_prefix_collisions_by_full_digest(spark, as_if_large):
    rng = Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(("a", "b", "cc"), repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("xy/", repeat=n)),
    ]
    rules = [
        (rng.choice(("allow", "block")), rng.choice(hosts), rng.choice(paths))
        for _ in range(300)
    ]
    host_paths = rng.sample(list(product(hosts, paths)), 600) + [("a.b", "/x/y")] * 300

    def find_best_rule(host, path):
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(
            ((len(h + p), len(h), v == "block", h + p, v) for v, h, p in matches),
            default=(None, "ask"),
        )[-2:]

    pages_df = pages(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)],
    )
    incomplete_rules = [(None, "a", "/"), ("block", None, "/")]
    rules_df = create_local_df(
        spark, rules + incomplete_rules, "verdict string, host string, path string"
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, default="ask", prefix_bytes=1)
    assert_rows(
        verdicts_df,
        [
            (n, *host_path, *find_best_rule(*host_path))
            for n, host_path in enumerate(host_paths)
        ],
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        apply_url_rules(pages(spark, []), build_rule_table(spark, queries.URL_RULES)),
        [],
    )
    assert_rows(
        apply_url_rules(pages(spark, [(1, "a://b/c")]), build_rule_table(spark, [])),
        [(1, "b", "/c", None, "allow")],
    )


def test_rejects_rule_exceeding_max_length(spark):
    with pytest.raises(ValueError, match="characters"):
        apply_url_rules(
            pages(spark, []), build_rule_table(spark, [("block", "a", "/" * 3_000)])
        )


def test_report_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_data),
        queries_sql.URL_VERDICTS_SQL,
        medium_data,
    )
