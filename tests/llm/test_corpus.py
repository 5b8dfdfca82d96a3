"""Test filtering documents by id, with id lists below and above the broadcast limit."""

from collections import Counter

import pytest

from candlewick.llm.bloom import BlockedBloomFilter
from candlewick.llm.corpus import with_ids, without_ids
from tests.llm import corpora

ROWS = [*corpora.EDGE_CASE_ROWS, *((i, f"text {i}") for i in range(100, 1100))]
LISTED_DOC_IDS = [1, 4, 6, 6, -8, 5000, *range(100, 400)]


@pytest.mark.parametrize("max_broadcast", [1000, 10], ids=["broadcast", "filtered"])
def test_with_ids_and_without_ids_are_complementary(
    spark, monkeypatch, sql_only, max_broadcast
):
    # With a single-block Bloom filter, most unlisted ids are false positives that the exact join must reject.
    build_filter = BlockedBloomFilter.of
    monkeypatch.setattr(
        BlockedBloomFilter, "of", lambda df, key: build_filter(df, key, max_blocks=1)
    )
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, ROWS)
    ).selectExpr("*", "1 AS possible_hit")
    ids_df = corpora.make_documents_df(
        spark, [(doc_id, "") for doc_id in [None, *LISTED_DOC_IDS]]
    ).selectExpr("int(doc_id) AS doc_id")
    for filter_fn, keep_listed in ((with_ids, True), (without_ids, False)):
        filtered_df = sql_only(filter_fn(docs_df, ids_df, max_broadcast))
        assert filtered_df.dtypes == docs_df.dtypes
        expected = Counter(
            row for row in ROWS if (row[0] in LISTED_DOC_IDS) == keep_listed
        )
        assert Counter(row[:2] for row in filtered_df.collect()) == expected


@pytest.mark.parametrize("pick", [with_ids, without_ids])
def test_bloom_filter_runs_before_exact_join(spark, pick):
    filtered_df = pick(
        corpora.make_documents_df(spark, ROWS),
        spark.range(50).toDF("doc_id"),
        max_broadcast=10,
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    exact_join, *upstream_joins = [line for line in plan.splitlines() if "Join" in line]
    assert (
        "bloom_block" not in exact_join
        and upstream_joins
        and all("bloom_block" in line for line in upstream_joins)
    )
