"""Test template-based line deduplication against a brute-force reference and hand-computed cases."""

import math
import re
from collections import Counter, defaultdict

from candlewick.llm import queries
from candlewick.llm.line_templates import (
    MASK,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df, prose


def brute_force(documents, least=5):
    def to_pattern(line):
        return tuple(
            MASK if re.search("[0-9]", token) else token
            for token in re.findall(r"\S+", line, re.ASCII)
        )

    def get_token_keys(pattern):
        return [
            (len(pattern), pattern[:3], *indexed_token)
            for indexed_token in enumerate(pattern)
        ]

    docs_by_pattern = defaultdict(set)
    support = Counter()
    templates = {}
    docs_by_template = defaultdict(set)
    for doc_id, text in documents.items():
        for pattern in filter(None, map(to_pattern, text.split("\n"))):
            docs_by_pattern[pattern].add(doc_id)
    for pattern, doc_ids in docs_by_pattern.items():
        support.update(dict.fromkeys(get_token_keys(pattern), len(doc_ids)))
    for pattern, doc_ids in docs_by_pattern.items():
        counts = [support[key] for key in get_token_keys(pattern)]
        support_cutoff = sorted(counts, reverse=True)[
            math.ceil(7 * len(pattern) / 10) - 1
        ]
        if support_cutoff >= least:
            templates[pattern] = tuple(
                token if n >= least and 2 * n > support_cutoff else MASK
                for token, n in zip(pattern, counts)
            )
            docs_by_template[templates[pattern]] |= doc_ids
    result = {}
    for doc_id, text in documents.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(docs_by_template[templates.get(to_pattern(line))]) < least
        ]
        result[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return result


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, sql_only):
    actual = collect_by_id(sql_only(queries.line_dedup(spark, sample_dir)))
    assert actual == brute_force(corpora.read_sample_texts(sample_dir))
    assert (
        0
        < sum(row[2] for row in actual.values())
        < 0.3 * sum(row[1] for row in actual.values())
    )


def test_masks_variable_fields_and_preserves_prose_in_same_leaf(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo"]
    bodies = [f"This page was {prose(i, 5)}" for i in range(6)]
    footers = [
        f"This page was  edited by {name} on 0{i}/May" for i, name in enumerate(names)
    ]
    docs_df = make_documents_df(
        spark, [f"{body}\n\n{footer}" for body, footer in zip(bodies, footers)]
    )
    assert collect_by_id(find_recurring_lines(docs_df)) == dict.fromkeys(
        range(6), (2, "This page was edited by <*> on <*>")
    )
    assert collect_by_id(drop_recurring_lines(docs_df)) == {
        i: (f"{body}\n", 3, 1) for i, body in enumerate(bodies)
    }


def test_threshold_counts_distinct_documents_not_lines(spark):
    docs_df = make_documents_df(
        spark, ["again\n" * 50 + "thrice", "again\nthrice", "thrice"]
    )
    expected = {0: ("again\n" * 49 + "again", 51, 1), 1: ("again", 2, 1), 2: ("", 1, 1)}
    assert collect_by_id(drop_recurring_lines(docs_df, min_documents=3)) == expected


def test_edge_cases_and_empty_input(spark):
    duplicate_line_doc = (9, f"start\n{corpora.LONG_TEXT}")
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [*corpora.EDGE_CASE_ROWS, duplicate_line_doc])
    )
    actual = collect_by_id(drop_recurring_lines(docs_df, min_documents=2))
    assert actual == brute_force(
        corpora.EDGE_CASE_DOCUMENTS | dict([duplicate_line_doc]), least=2
    )
    assert (actual[1], actual[9]) == (("", 1, 0), ("start", 2, 1))
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
