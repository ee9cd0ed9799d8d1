"""Tests for URL filter rules and path templates, using synthetic URLs."""

import pytest
from pyspark.sql.functions import col

from barotick.llm.queries import URL_RULES
from barotick.llm.url_filter import Rule, TemplateTree, classify_urls
from tests.builders import collect_multiset, create_file_backed_df, collect_tuples
from tests.llm.builders import (
    assert_other_columns_unchanged,
    get_physical_plan,
    with_conflicting_columns,
)

PAGE_SCHEMA = "url string, bad boolean"
LONG_PATH = "/deep" * 20_000
URL_PARSE_CASES = {
    "https://WWW.Example.com/en/1?x=/fr/#top": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://xwww.example.com/en/2": (
        "xwww.example.com",
        "/en/2",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/2": ("example.com", "/EN/2", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
    "ftp://PLANÉT/fr/": ("planÉt", "/fr/", None, "allow"),
    f"http://long.org{LONG_PATH}": ("long.org", LONG_PATH, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parses_edge_case_urls_and_matches_rules(spark):
    pages_df = with_conflicting_columns(
        create_file_backed_df(
            spark, [(url, None) for url in URL_PARSE_CASES] * 2, PAGE_SCHEMA
        )
    )
    classified_df = classify_urls(
        pages_df, col("bad"), URL_RULES, TemplateTree(max_depth=2)
    )
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == {(url, *expected): 2 for url, expected in URL_PARSE_CASES.items()}
    assert_other_columns_unchanged(classified_df, "host", "rule", "verdict", "template")
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


@pytest.fixture(scope="module")
def learned(spark):
    bad_counts = {"news": 0, "sport": 1, "ads": 20, "promo": 19, "forum": 10}
    rows = [
        (f"http://a.org/{name}/{n}", n < bad_count)
        for name, bad_count in bad_counts.items()
        for n in range(20)
    ]
    rows += [
        (f"http://a.org/{name}/{n}", None)
        for name in (*bad_counts, "help")
        for n in range(100, 106)
    ]
    rows += [(f"http://b.org/user/{name}/spam", True) for name in "abcdefghijkl"]
    rows += [(f"http://b.org/user/{name}/home", False) for name in "abcdefghijkl"]
    rows += [
        ("http://b.org/user/z/spam", None),
        ("http://c.org/ads/1", True),
        ("http://c.org/ads/2", None),
    ]
    classified_df = classify_urls(
        create_file_backed_df(spark, rows, PAGE_SCHEMA), col("bad")
    )
    return {
        url: rest
        for url, *rest in collect_tuples(
            classified_df, "url", "template", "verdict", "purity"
        )
    }


def test_merges_similar_branches_and_blocks_high_purity_templates(learned):
    assert learned["http://a.org/ads/100"] == [
        "/{ads|promo}/{n}",
        "block",
        pytest.approx(39.2 / 42),
    ]
    assert learned["http://a.org/news/100"] == [
        "/{news|sport}/{n}",
        "allow",
        pytest.approx(1.2 / 42),
    ]
    assert learned["http://a.org/forum/100"] == [
        "/forum/{n}",
        "allow",
        pytest.approx(10.2 / 22),
    ]


def test_unlabelled_branch_is_not_merged(learned):
    assert learned["http://a.org/help/100"] == [
        "/help/{n}",
        "allow",
        pytest.approx(0.1),
    ]


def test_rare_segments_become_wildcard_matching_unseen_segments(learned):
    assert learned["http://b.org/user/z/spam"][:2] == ["/user/*/spam", "block"]
    assert learned["http://b.org/user/a/home"][:2] == ["/user/*/home", "allow"]


def test_templates_are_per_host_and_not_blocked_by_single_label(learned):
    assert learned["http://c.org/ads/2"] == ["/*/*", "allow", pytest.approx(0.4)]


def test_rule_tie_breaking(spark):
    rules = [Rule("block", "org", "/ab"), Rule("allow", "a.org", "/")]
    rules += [Rule("allow", "net", ""), Rule("block", "net", "")]
    classified_df = classify_urls(
        create_file_backed_df(
            spark, [("x://a.org/ab", None), ("x://net", None)], PAGE_SCHEMA
        ),
        col("bad"),
        rules,
    )
    assert sorted(collect_tuples(classified_df, "rule", "verdict")) == [
        ("a.org/", "allow"),
        ("net", "block"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            classify_urls(
                create_file_backed_df(spark, [], PAGE_SCHEMA), col("bad"), URL_RULES
            )
        )
        == []
    )
