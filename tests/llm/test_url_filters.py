import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.url_filters import BLOCK, GlobAutomaton, SiteRule, classify_urls
from ordermill.session import create_small_df
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.plans import physical_plan

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    "*?": "[^/]+",
    "[a-b.]": "[ab.]",
    "\\*": r"\*",
}
GLOBS = st.lists(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6), max_size=60
)


@settings(deadline=None)
@given(GLOBS, st.integers(0, 130), st.lists(st.text("abé😀/*", max_size=7), min_size=1))
def test_glob_automaton_matches_equivalent_regexes(globs, padding, texts):
    globs = [["a"] * padding, *globs]
    patterns = [re.compile("".join(map(GLOB_TO_REGEX.get, glob))) for glob in globs]
    texts = [*texts, "a" * padding]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in texts
    ]
    actual = (
        GlobAutomaton(list(map("".join, globs))).first_match(pa.array(texts)).tolist()
    )
    assert actual == expected


def test_applies_longest_site_rule_then_falls_back_to_globs(session):
    # Synthetic URLs.
    cases = [
        (
            "http://Example.COM/en/1?x=/de/",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/#top",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "http://x.org/a.example.com/en/",
            "x.org",
            "/a.example.com/en/",
            None,
            "allow",
        ),
        (
            "ftp://É.net/es/\nhttp://a.com/",
            "É.net",
            "/es/\nhttp://a.com/",
            "net/es/",
            "block",
        ),
        ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
        (
            "http://me@Big-Casino.example.org.:80",
            "me@big-casino.example.org.:80",
            "",
            None,
            "block",
        ),
        (
            "http://alphabets.example.org/casino.x/",
            "alphabets.example.org",
            "/casino.x/",
            None,
            "allow",
        ),
        ("http://example.org//./%4Cogin", "example.org", "//./%4Cogin", None, "block"),
        (
            "http://example.org/%" + "x" * 20_000 + ".exe",
            "example.org",
            "/%" + "x" * 20_000 + ".exe",
            None,
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_small_df(
        session,
        [(i, case[0]) for i, case in enumerate(cases)],
        "page_id bigint, url string",
    )
    input_df = with_conflicting_columns(pages_df).withColumn("host", F.lit(1))
    actual = classify_urls(input_df, queries.SITE_RULES).sort("page_id").collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ] == cases
    assert actual[
        10
    ].canonical_url == "example.org/login" and preserves_conflicting_columns(actual)
    assert classify_urls(pages_df.limit(0)).collect() == []


def test_site_rules_match_literally(session):
    pages_df = create_small_df(
        session, [("http://a.org/*[x]",), ("http://a.org/bx",)], "url string"
    )
    classified_df = classify_urls(
        pages_df, [SiteRule(BLOCK, "a.org", "/*[x]")], globs=[]
    )
    assert collect_sorted_rows(classified_df, "url", "verdict") == [
        ("http://a.org/*[x]", "block"),
        ("http://a.org/bx", "allow"),
    ]


def test_query_matches_brute_force_without_shuffling_or_reading_html(spark, samples):
    classified_df = queries.url_filters(spark, str(samples / "sf0.1"))
    assert not re.search("Exchange|html:", physical_plan(classified_df))
    for row in classified_df.collect():
        matching_rules = [
            rule
            for rule in queries.SITE_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        longest = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert (row.rule, row.verdict) == (
            (longest.name, longest.verdict)
            if longest
            else (None, "block" if row.glob else "allow")
        )
