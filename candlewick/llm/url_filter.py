"""Allow or block URLs based on host and path rules and a URL blocklist, using only SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    when,
)

from candlewick.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from candlewick.llm.corpus import lower_ascii
from candlewick.operators.skew import salted_join
from candlewick.runtime import checkpoint

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which do not affect which page a URL refers to.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|ref|gclid|fbclid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` URLs with the prefix ``path`` on a lowercase ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, leading ``www.``, trailing dots and slashes, tracking parameters and
    fragment. Lowercases the host and sorts the remaining query parameters.
    """
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(lower_ascii(host), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(nullif(host, lit("")), rtrim(path, lit("/")))
    return rtrim(
        concat(base_url, lit("?"), array_join(sort_array(query_params), "&")), lit("?")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page's ``url`` and return ``page_id, host, path, rule, verdict, canonical_url, listed``.

    The longest matching rule applies, and ``block`` takes precedence on ties. A page with no matching rule is blocked
    if its canonical URL matches that of a blocklist ``url``, and allowed otherwise. A Bloom filter on the blocklist
    rules out almost all pages map-side. Only possible hits are shuffled into a salted hash join with the blocklist,
    which removes the false positives.

    Returns one row per input row, including duplicates and rows with a null id. A URL that is null or lacks ``://``
    has an empty host and path and is never listed. Such URLs and duplicates in the blocklist have no effect. URL
    length is unlimited, extra columns are ignored, and empty input produces empty output.
    """
    blocked_urls = blocklist.select(
        canonical_url("url").alias("canonical_url")
    ).distinct()
    blocked_urls = checkpoint(blocked_urls).dropna().withColumn("listed", lit(True))
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _URL_PARTS_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    probed = BlockedBloomFilter.of(
        blocked_urls, "canonical_url", bits_per_url, max_blocks
    ).probe(parsed, "canonical_url")
    build_side = blocked_urls.hint("shuffle_hash")
    joined = salted_join(
        probed.filter("possible_hit"), build_side, ["canonical_url"], "left", "page_id"
    )
    with_rules = (
        probed.filter("NOT possible_hit")
        .unionByName(joined, True)
        .withColumn("fit", _longest_matching_rule(rules))
    )
    return with_rules.selectExpr(
        "page_id",
        "host",
        "path",
        "fit[0] AS rule",
        "coalesce(fit[1], if(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "listed IS NOT NULL AS listed",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``[name, verdict]`` for the longest matching rule, or null if no rule matches."""
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(*match_exprs, lit(None).cast("array<string>"))
