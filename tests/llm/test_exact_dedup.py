"""Test exact deduplication, including perfect hashing, persisted history and digest collisions."""

import numpy as np
import pytest
from pyspark.sql.functions import length, sha2, unhex

from candlewick.llm import exact_dedup, queries, queries_sql
from candlewick.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    extend_index,
    find_exact_duplicates,
)
from candlewick.llm.perfect_hash import PerfectHash
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df


def collect_dedup_results(result_df):
    return collect_by_id(result_df.drop("digest"))


def test_query_matches_sql(spark, sample_dir):
    corpora.assert_equals_sql(
        queries.exact_dedup(spark, sample_dir), sample_dir, queries_sql.EXACT_DEDUP_SQL
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bitmap) <= 3.5 * count + 400


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 4), np.uint64))


def test_deduplicates_against_persisted_index_and_within_batch(spark, tmp_path):
    history_df = make_documents_df(
        spark,
        [
            (1, "old"),
            (2, "OLD"),
            (3, "other"),
            *((100 + n, f"filler {n}") for n in range(20)),
        ],
    )
    build_index(history_df, slots_per_shard=4).write.parquet(str(tmp_path / "index"))
    incoming_df = make_documents_df(
        spark,
        [
            (3, "other"),
            (10, "Old"),
            (11, "old"),
            (12, "new"),
            (13, "NEW"),
            (14, "É"),
            (15, "é"),
        ],
    )
    assert collect_dedup_results(
        find_exact_duplicates(
            incoming_df, history_df, spark.read.parquet(str(tmp_path / "index"))
        )
    ) == {
        3: (3, 1, True),
        10: (2, 2, False),
        11: (2, 2, False),
        12: (13, 2, False),
        13: (13, 2, True),
        14: (14, 1, True),
        15: (15, 1, True),
    }


def test_large_skewed_batch_against_small_history(spark):
    incoming_df = make_documents_df(
        spark, ["hot" if i % 3 == 0 else f"text {i}" for i in range(3000)]
    )
    actual = collect_dedup_results(
        find_exact_duplicates(
            incoming_df, make_documents_df(spark, [(-1, "HOT")]), slots_per_shard=100
        )
    )
    assert actual == {
        i: (-1, 1000, False) if i % 3 == 0 else (i, 1, True) for i in range(3000)
    }


def test_digest_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "text_digest",
        lambda text: unhex(sha2(length(text).cast("string"), 256)),
    )
    docs_df = make_documents_df(spark, ["aa", "bb", "AA", "cc", "bb", "ddd"])
    expected = {
        0: (2, 2, False),
        1: (4, 2, False),
        2: (2, 2, True),
        3: (3, 1, True),
        4: (4, 2, True),
        5: (5, 1, True),
    }
    assert collect_dedup_results(find_exact_duplicates(docs_df)) == expected
    assert collect_dedup_results(
        find_exact_duplicates(docs_df, make_documents_df(spark, [(9, "cc")]))
    ) == expected | {3: (9, 1, False)}


def test_edge_cases(spark):
    docs_df = corpora.make_edge_case_df(spark)
    expected = {doc_id: (doc_id, 1, True) for doc_id in corpora.EDGE_CASE_DOCUMENTS} | {
        1: (2, 2, False),
        2: (2, 2, True),
    }
    assert collect_dedup_results(find_exact_duplicates(docs_df)) == expected
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert (
        dict(deduped_df.select("doc_id", "text").collect()) | {1: ""}
        == corpora.EDGE_CASE_DOCUMENTS
    )
    assert set(collect_by_id(deduped_df)) == set(expected) - {1}


def test_empty_tables(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    assert collect_dedup_results(
        find_exact_duplicates(
            make_documents_df(spark, ["a", "a"]), make_documents_df(spark, [])
        )
    ) == {0: (1, 2, False), 1: (1, 2, True)}
    with pytest.raises(ValueError, match="history"):
        find_exact_duplicates(
            make_documents_df(spark, []), index=make_documents_df(spark, [])
        )


def test_extend_index_preserves_existing_keep_ids_and_adds_shards(spark):
    existing_rows = [(i, f"text {i}") for i in range(20)]
    new_rows = [
        (100, "TEXT 3"),
        (101, None),
        (102, ""),
        *((i, f"text {i}") for i in range(20, 39)),
    ]
    index_df = extend_index(
        build_index(make_documents_df(spark, [])),
        make_documents_df(spark, existing_rows),
        slots_per_shard=10,
    )
    index_df = extend_index(
        index_df,
        corpora.with_conflicting_columns(make_documents_df(spark, new_rows)),
        slots_per_shard=10,
    ).checkpoint()
    assert {row.shard_count for row in index_df.collect()} == {4}
    incoming_df = make_documents_df(
        spark, [(200, "text 3"), (201, "text 38"), (202, None), (203, "unseen")]
    )
    result_df = find_exact_duplicates(
        incoming_df, make_documents_df(spark, existing_rows + new_rows), index_df
    ).select("doc_id", "keep_id")
    assert dict(result_df.collect()) == {200: 3, 201: 38, 202: 102, 203: 203}
