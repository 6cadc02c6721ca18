"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import pytest

from pitchledger.llm.bloom import BloomFilter
from pitchledger.llm.url_filter import SiteRule, canonical_url, classify_urls
from tests.llm.corpus import PYTHON_OPERATORS, add_conflicting_columns
from tests.support import assert_rows, get_final_plan, make_df

RULES = [
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("allow", "a.example.org", "/es/1"),
]


def pages(spark, urls):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string", enumerate(urls))
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "a/" * 200_000
    cases = [
        (
            "HTTP://B.Example.ORG/es/1?x#y",
            "b.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://x.a.example.org/es/12",
            "x.a.example.org",
            "/es/12",
            "a.example.org/es/1",
            "allow",
        ),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/listed", "example.org", "/listed", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:8080/es/", "example.org:8080", "/es/", None, "allow"),
        (
            "https://www.example.net/listed/#top",
            "www.example.net",
            "/listed/",
            None,
            "block",
        ),
        ("https://example.net/Listed", "example.net", "/Listed", None, "allow"),
        (
            "a/b?c://É.example.net/to://x\ny",
            "É.example.net",
            "/to://x\ny",
            None,
            "allow",
        ),
        ("http://example.net" + long_path, "example.net", long_path, None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None)),
    ]
    blocklist = [
        "http://example.net/listed",
        "http://example.net/listed",
        "http://example.org/listed",
        "",
        None,
    ]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), pages(spark, blocklist), RULES
    )
    assert_rows(
        classified_df.drop("listed"),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )
    assert not PYTHON_OPERATORS.search(get_final_plan(classified_df))


def test_url_variants_normalize_to_same_canonical_url(spark):
    urls = [
        "http://example.com/a?p=1&q=2",
        "HTTPS://me@WWW.example.com.:443/a//?utm_source=x&q=2&&p=1#top",
    ]
    assert_rows(
        pages(spark, urls).select(canonical_url("url")).distinct(),
        [("example.com/a?p=1&q=2",)],
    )


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_exact_join_removes_false_positives_even_when_bloom_filter_is_saturated(
    spark, max_blocks
):
    urls = [f"http://example.com/{page_id}" for page_id in range(3000)]
    skewed_df = make_df(
        spark,
        "page_id bigint, url string",
        [*enumerate(urls), *[(None, urls[0])] * 1500],
    )
    blocked_df = classify_urls(
        skewed_df, pages(spark, urls[::3]), max_blocks=max_blocks
    ).filter("verdict = 'block'")
    assert_rows(
        blocked_df.select("page_id"),
        [(page_id,) for page_id in [*range(0, 3000, 3), *[None] * 1500]],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, non_members_df = BloomFilter(spark.range(5000), "id").split(
        spark.range(55_000), "id"
    )
    assert non_members_df.filter("id < 5000").count() == 0
    assert (
        5000
        <= candidates_df.count()
        == 55_000 - non_members_df.count()
        < 5000 + 0.005 * 50_000
    )


def test_empty_tables(spark):
    non_empty_df = pages(spark, ["http://example.com/"])
    empty_df = pages(spark, [])
    assert classify_urls(empty_df, non_empty_df, RULES).collect() == []
    assert [row.verdict for row in classify_urls(non_empty_df, empty_df).collect()] == [
        "allow"
    ]
