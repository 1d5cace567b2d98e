"""Tests that token-indexed URL filtering matches checking every rule against every URL. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tripmill.llm import queries, url_filter
from tripmill.llm.url_filter import filter_urls, pattern_rules, site_rules
from tripmill.sources.literals import create_literal_df


def make_pages(spark, urls):
    return create_literal_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def make_pattern_rules(spark, rows):
    return pattern_rules(
        create_literal_df(spark, rows, "pattern string, action string")
    )


def test_longest_site_rule_takes_precedence_over_patterns(spark, tmp_path):
    cases = {
        "HTTP://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
            None,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
            None,
        ),
        "http://xwww.example.com/en/": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
            None,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow", None),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow", None),
        "http://casino.com/": ("casino.com", "/", "com/", "allow", None),
        "http://casino.com?/": ("casino.com", "", None, "block", "^casino^"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow", None),
        "://net/es/\n"
        + "x/" * 50_000: ("net", "/es/\n" + "x/" * 50_000, "net/es/", "block", None),
        "a://É.org/b://x.net/fr/": ("É.org", "/b://x.net/fr/", None, "allow", None),
        "example.com/en/": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    make_pages(spark, cases).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert_same_rows(collect_rows(queries.url_filter(spark, str(tmp_path))), expected)


def matches_pattern(pattern, address):
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(
        {"*": ".*", "^": r"(^|[^a-z0-9]|$)"}.get(character, re.escape(character))
        for character in body
    )
    regex = (
        (r"^([^/?]*\.)?" if pattern.startswith("||") else "")
        + regex
        + ("$" if pattern.endswith("|") else "")
    )
    return re.search(regex, address, re.IGNORECASE)


def test_random_patterns_match_brute_force(spark, as_if_large):
    rng = random.Random(4)
    parts = ["ad", "Ads", "x1", "shop", ".", ".", "/", "/", "-", "?", "(", "$"]
    urls = [
        "http://" + "".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)
    ] + ["http://ad."] * 99
    bodies = [
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 5)))
        for _ in range(150)
    ]
    rules = [
        (
            rng.choice(["", "||"]) + body + rng.choice(["", "", "|"]),
            rng.choice(["allow", "block"]),
        )
        for body in bodies
    ]

    def reference_verdict(url):
        matching_rules = [
            (len(pattern), action, pattern)
            for pattern, action in rules
            if matches_pattern(pattern, url[7:])
        ]
        return max(matching_rules, default=(0, "unjudged", None))[1:]

    pages_df = make_pages(spark, urls).withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "address", "HOST"]}
    )
    result_df = filter_urls(
        pages_df,
        make_pattern_rules(spark, [*rules, *rules, (None, "block"), ("ad", None)]),
        default="unjudged",
    )
    expected = [
        (page_id, *reference_verdict(url), "mine", "mine")
        for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        collect_rows(
            result_df.select("page_id", "verdict", "rule", "address", "token")
        ),
        expected,
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = make_pattern_rules(
        spark, [("||common.rare.org/unseen", "block"), ("track*", "block")]
    )
    tokens_df = create_literal_df(
        spark,
        [(token,) for token in [*["", "common", "org"] * 3, "rare"]],
        "token string",
    )
    index_df = url_filter._build_rule_index(rules_df, tokens_df)
    assert dict(collect_rows(index_df.select("rule", "token"))) == {
        "||common.rare.org/unseen": "rare",
        "track*": "",
    }


def test_handles_empty_tables_and_rejects_unknown_actions(spark):
    assert (
        filter_urls(
            make_pages(spark, []), make_pattern_rules(spark, [("a", "block")])
        ).collect()
        == []
    )
    assert (
        filter_urls(make_pages(spark, ["http://a/"]), make_pattern_rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(Exception, match="allow or block"):
        site_rules(
            create_literal_df(
                spark, [("a", None, "deny")], "host string, path string, action string"
            )
        ).collect()
