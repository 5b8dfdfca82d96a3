"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import lit

from candlewick.llm.bloom import BlockedBloomFilter
from candlewick.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.llm.corpora import collect_by_id, make_documents_df, with_conflicting_columns


def make_urls_df(spark, rows):
    return with_conflicting_columns(
        make_documents_df(spark, rows, "page_id", "url")
    ).withColumn("host", lit("extra"))


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.ORG.:443/A/b/?z=1&utm_source=x&&a=2&REF=y#top": "example.org/A/b?a=2&z=1",
        "http://example.org:8080": "example.org:8080",
        "http://example.org/?referrer=1": "example.org?referrer=1",
        "http://example.org#a?b": "example.org",
        "file:///etc": None,
        "example.org/a": None,
    }
    assert (
        dict(
            make_urls_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark, sql_only):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
    ]
    rules += [UrlRule("allow", "tie.org"), UrlRule("block", "tie.org")]
    expected = {
        "http://A.Example.COM/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://b/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "https://www.bad.org/page/?utm_id=1": ("www.bad.org", "/page/", None, "block"),
        "https://bad.org/other": ("bad.org", "/other", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark,
        [
            "http://bad.org/page",
            "http://bad.org/page#again",
            "http://notexample.com/en/",
            None,
            "",
        ],
    )
    classified_df = sql_only(
        classify_urls(make_urls_df(spark, expected), blocklist_df, rules)
    )
    assert collect_by_id(classified_df.drop("canonical_url", "listed")) == dict(
        enumerate(expected.values())
    )


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_bloom_false_positives_are_not_blocked_even_with_skewed_urls(spark, max_blocks):
    def make_pages_df(ids_df):
        return ids_df.selectExpr(
            "id AS page_id", "concat('http://site.org/', if(id % 3 = 0, 0, id)) AS url"
        )

    classified_df = classify_urls(
        make_pages_df(spark.range(45_000)),
        make_pages_df(spark.range(0, 45_000, 10)),
        max_blocks=max_blocks,
    )
    should_block = "page_id % 3 = 0 OR page_id % 10 = 0"
    assert classified_df.selectExpr(
        "count(*)", f"count_if((verdict = 'block') != ({should_block}))"
    ).first() == (45_000, 0)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits_df = (
        BlockedBloomFilter.of(spark.range(20_000), "id")
        .probe(spark.range(220_000), "id")
        .filter("possible_hit")
    )
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 600


def test_handles_edge_cases_and_empty_input(spark):
    long_url = (
        "http://" + "a." * 100_000 + "org" + "/" * 100_000 + "b?" + "k=v&" * 20_000
    )
    pages_df = make_urls_df(
        spark, [(None, long_url), (1, long_url), (1, long_url), (2, "")]
    )
    assert (
        sorted(
            row.verdict
            for row in classify_urls(
                pages_df, make_urls_df(spark, [long_url])
            ).collect()
        )
        == ["allow"] + ["block"] * 3
    )
    assert [
        row.verdict
        for row in classify_urls(pages_df, make_urls_df(spark, [])).collect()
    ] == ["allow"] * 4
    assert classify_urls(make_urls_df(spark, []), pages_df).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org")
