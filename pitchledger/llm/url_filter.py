"""URL filtering: apply a small set of manual site rules first, then a blocklist of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.bloom import MAX_BLOCKS, BloomFilter
from pitchledger.llm.text import ascii_lower, null_to_empty
from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Host parts that do not identify the site: credentials, "www.", a trailing dot and a default port.
HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETER_PATTERN = r"^(?:utm_\w+|fbclid|gclid|ref)="


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase `host` and its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, including any port. Returns an empty string if `url` is null or lacks `://`."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding query and fragment. Returns an empty string if `url` is null or lacks `://`."""
    return F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, redundant host parts, trailing slashes, tracking parameters and fragment, and sorts the
    remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), HOST_STRIP_PATTERN, "")
    params = F.split(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 3), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(content_params), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws("?", F.concat(host, F.rtrim(url_path(url), F.lit("/"))), query),
    )


def _best_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Select the longest matching rule. Break ties by longer host, then by block over allow."""
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page (`page_id`, `url`), returning its `host`, `path`, matched `rule`, `verdict` and `listed` flag.

    A matching rule takes precedence. Otherwise a page is blocked if its canonical URL matches that of a `url` in
    `blocklist`. A Bloom filter of at most `max_blocks` blocks rules out most pages map-side. Only candidate
    matches are shuffled into the exact join that removes false positives.

    Null or hostless URLs never match the blocklist, so they are allowed. Duplicate pages are classified separately,
    duplicate blocklist entries and extra columns are ignored, an empty blocklist blocks nothing, and empty `pages`
    produces empty output.
    """
    canonical = canonical_url("url").alias("canonical")
    blocked_urls = checkpoint(blocklist.select(canonical).distinct()).filter(
        "canonical IS NOT NULL"
    )
    bloom = BloomFilter(blocked_urls, "canonical", max_blocks=max_blocks)
    candidates, non_matches = bloom.split(
        pages.select("page_id", "url", canonical), "canonical"
    )
    joined = lookup(
        candidates,
        blocked_urls.selectExpr("*", "true AS listed").hint("shuffle_hash"),
        "canonical",
    )
    return (
        joined.unionByName(non_matches, allowMissingColumns=True)
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("best", _best_matching_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "best.name AS rule",
            "coalesce(best.verdict, if(listed, 'block', 'allow')) AS verdict",
            "listed IS NOT NULL AS listed",
        )
    )
