"""Test benchmark decontamination against SQL, a brute-force reference and hand-computed cases."""

import random
import re

import pytest

from candlewick.llm import queries, queries_sql
from candlewick.llm.decontamination import find_contamination, drop_contaminated
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df


def brute_force(documents, items, window=10):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(corpora.LOWER_ASCII),
        )

    report = {}
    for doc_id, text in documents.items():
        doc_words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, item in (
            (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
        ):
            size = min(window, len(item))
            ngrams = {
                tuple(item[start : start + size])
                for start in range(len(item) - size + 1)
            }
            for start in (
                start
                for start in range(len(doc_words))
                if tuple(doc_words[start : start + size]) in ngrams
            ):
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
        report[doc_id] = (
            len(doc_words),
            sorted(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )
    return report


def test_query_matches_sql_without_python_udfs(spark, sample_dir, sql_only):
    result_df = sql_only(queries.benchmark_decontamination(spark, sample_dir))
    corpora.assert_equals_sql(
        result_df, sample_dir, queries_sql.BENCHMARK_DECONTAMINATION_SQL
    )


def test_matches_hand_computed_example(spark):
    items = [
        (9, "a b c d e f g h i j k"),
        (10, "Short, ÉTÉ item"),
        (11, "B c d e f g h i j k"),
    ]
    docs = ["x A-b c d e f g h i j_k y", "a b c d e f g h i", "j i h g f e d c b a"]
    docs += ["short ÉTÉ item!", "short été item"]
    assert collect_by_id(
        find_contamination(
            make_documents_df(spark, docs), make_documents_df(spark, items, "item_id")
        )
    ) == {
        0: (13, list(range(1, 12)), ["11", "9"]),
        1: (9, [], []),
        2: (10, [], []),
        3: (3, [0, 1, 2], ["10"]),
        4: (3, [], []),
    }


@pytest.mark.parametrize(("window", "shingle"), [(6, 4), (5, 1), (3, 7)])
def test_small_vocabulary_matches_brute_force(spark, window, shingle):
    rng = random.Random(window)
    documents = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(40)))
        for doc_id in range(60)
    }
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(2, 12))))
        for item_id in range(12)
    ]
    result_df = find_contamination(
        make_documents_df(spark, documents.items()),
        make_documents_df(spark, items, "item_id"),
        window,
        shingle,
    )
    assert collect_by_id(result_df) == brute_force(documents, items, window)


def test_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(corpora.LONG_TEXT.split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, suffix),
        (3, suffix),
        (None, "same row"),
        (4, "lesser"),
        (5, "🙂"),
    ]
    docs_df = corpora.make_edge_case_df(spark)
    benchmark_df = corpora.with_conflicting_columns(
        make_documents_df(spark, items, "item_id")
    )
    assert collect_by_id(find_contamination(docs_df, benchmark_df)) == brute_force(
        corpora.EDGE_CASE_DOCUMENTS, items
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, sorted(collect_by_id(clean_df))) == (
        docs_df.columns,
        [1, 2, 3, 5, 7],
    )


def test_empty_tables(spark):
    assert collect_by_id(
        find_contamination(
            make_documents_df(spark, ["two words"]),
            make_documents_df(spark, [], "item_id"),
        )
    ) == {0: (2, [], [])}
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_documents_df(spark, ["an item"], "item_id"),
        ).collect()
        == []
    )
