"""Tests that the URL rule index retrieves every matching rule. All URLs are synthetic."""

import itertools
from fnmatch import fnmatchcase

import pytest

from tests.comparing import assert_same_rows
from tests.llm.helpers import get_query_plan, run_sql, table
from touchline.functions.frames import create_local_dataframe
from touchline.llm import queries, queries_sql, url_filter
from touchline.llm.url_filter import RULES, index_rules, apply_url_rules

PAGES_SCHEMA = "page_id long, url string"


def test_url_verdicts_match_sql_and_use_broadcast_join(spark, medium_dir, capsys):
    verdicts = queries.url_verdicts(spark, medium_dir)
    assert_same_rows(verdicts, run_sql(medium_dir, "pages", queries_sql.URL_VERDICTS))
    plan = get_query_plan(verdicts, capsys)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "html" not in plan


def test_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://A.É.Example.COM/en/a?b#c": (
            "a.É.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://badexample.com/en/\n": ("badexample.com", "/en/\n", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://a.org?u=x://a.net/es/": ("a.org", "", None, "allow"),
        "://net/fr/"
        + "a/" * 50_000: ("net", "/fr/" + "a/" * 50_000, "net/fr/", "block"),
    }
    rules = create_local_dataframe(
        spark, [*queries.SITE_RULES, (None, "block"), ("org", None)], RULES
    )
    actual = apply_url_rules(
        table(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA), rules
    ).collect()
    assert sorted((row[1:] for row in actual), key=str) == sorted(
        [*expected.values()] * 2, key=str
    )
    assert apply_url_rules(table(spark, [], PAGES_SCHEMA), rules).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_wildcard_rules_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    hosts = ["ads.a.com", "adserver.b.org", "a.com", "xa.com", "a+b.net"]
    urls = list(
        itertools.product(hosts, ["", "/", "/ad", "/adx/1.gif", "/x/ad/y", "/(z)"])
    )
    rules = [
        ("*", "allow"),
        ("ads*.org", "block"),
        ("a.com/ad", "block"),
        ("a.com/ad", "allow"),
    ]
    rules += [("*/*.gif", "block"), ("com/*/ad/", "allow"), ("A+B.net/(z", "block")]

    def find_best_rule(host, path):
        def matches_url(rule):
            host_pattern, slash, path_pattern = rule.partition("/")
            return fnmatchcase(f".{host}", f"*.{host_pattern.lower()}") and fnmatchcase(
                path, f"{slash}{path_pattern}*"
            )

        matching_rules = [
            (rule, verdict) for rule, verdict in rules if matches_url(rule)
        ]
        return min(
            matching_rules,
            key=lambda match: (-len(match[0]), match[1] != "block", match[0]),
        )

    pages = table(
        spark, [(n, "x://" + "".join(url)) for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    actual = apply_url_rules(
        pages, create_local_dataframe(spark, rules, RULES)
    ).collect()
    assert sorted(actual) == [
        (n, *url, *find_best_rule(*url)) for n, url in enumerate(urls)
    ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    addresses = create_local_dataframe(
        spark, [("a.com/en/",), ("b.com/en/",), ("b.com/x",)], "address string"
    )
    rules = create_local_dataframe(
        spark, [(rule, "block") for rule in ("a.com/en/", "com/x", "a*")], RULES
    )
    index = index_rules(rules, addresses).select("rule", "token")
    assert dict(index.collect()) == {"a.com/en/": "a", "com/x": "com", "a*": ""}
