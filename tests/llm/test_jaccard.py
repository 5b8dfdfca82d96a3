"""Test the Jaccard similarity join, count tree and connected components against brute-force references."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import queries
from candlewick.llm.components import connected_components
from candlewick.llm.count_tree import CountTree, build_count_vectors
from candlewick.llm.jaccard import drop_near_duplicates, find_near_duplicates
from candlewick.llm.shingles import build_shingle_sets
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df, prose


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sets_of(documents, width):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words_by_id = {
        doc_id: word_pattern.findall(text.translate(corpora.LOWER_ASCII))
        for doc_id, text in documents.items()
    }
    return {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }


def find_similar_pairs(shingles, threshold_pct):
    pairs = itertools.combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    )
    candidates = (
        (a, b)
        for a, b in pairs
        if shingles[a] and 100 * len(shingles[a]) >= threshold_pct * len(shingles[b])
    )
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in candidates)
    return [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]


def brute_force(documents, threshold_pct=80, width=5):
    shingles = sets_of(documents, width)
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(
            shingles, find_similar_pairs(shingles, threshold_pct)
        ).items()
    }


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_clusters():
    """Generate two overlapping near-duplicate clusters with many members on either side of the similarity threshold."""
    rng, base_text = random.Random(3), prose(5, 90)
    seed_texts = base_text, apply_random_edits(base_text, rng, 3)
    texts = [
        apply_random_edits(seed_text, rng, rng.randint(0, 3))
        for seed_text in seed_texts
        for _ in range(90)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_query_matches_brute_force(spark, sample_dir):
    result_df = queries.jaccard_join(spark, sample_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert collect_by_id(result_df) == brute_force(
        corpora.read_sample_texts(sample_dir)
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(30)]
    sizes = {10: 8, 11: 9, 12: 10, 13: 12, 14: 4, 15: 3}
    documents = {doc_id: " ".join(words[:size]) for doc_id, size in sizes.items()} | {
        16: "W0\tw1\n w2 ",
        17: "w0 w1 w2",
    }
    expected = {
        10: (4, 10),
        11: (5, 10),
        12: (6, 10),
        13: (8, 13),
        14: (1, 14),
        15: (1, 15),
        16: (1, 15),
        17: (1, 17),
    }
    assert (
        collect_by_id(find_near_duplicates(make_documents_df(spark, documents.items())))
        == expected
    )


def test_clusters_larger_than_a_tile_stay_connected(spark):
    documents = make_near_duplicate_clusters()
    expected = brute_force(documents)
    assert 5 < len({root for _, root in expected.values()}) < 120
    assert (
        collect_by_id(
            find_near_duplicates(
                make_documents_df(spark, documents.items()),
                tile_shingles=4_000,
                rarity_counters=1,
            )
        )
        == expected
    )


@pytest.mark.parametrize(("percent", "width"), [(50, 2), (90, 1)])
def test_custom_thresholds_and_shingle_widths(spark, percent, width):
    rng = random.Random(percent)
    documents = {
        doc_id: " ".join(rng.choices("abcdefghijkl", k=rng.randrange(14)))
        for doc_id in range(150)
    }
    result_df = find_near_duplicates(
        make_documents_df(spark, documents.items()), percent / 100, width
    )
    assert collect_by_id(result_df) == brute_force(documents, percent, width)


def test_edge_cases_and_empty_input(spark):
    near_duplicate = (9, corpora.LONG_TEXT + " and an ending")
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [*corpora.EDGE_CASE_ROWS, near_duplicate])
    )
    assert collect_by_id(find_near_duplicates(docs_df)) == brute_force(
        corpora.EDGE_CASE_DOCUMENTS | dict([near_duplicate])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, set(collect_by_id(deduped_df))) == (
        docs_df.columns,
        set(corpora.EDGE_CASE_DOCUMENTS),
    )
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_count_tree_finds_all_similar_sets_and_prunes_unrelated_sets():
    rng = random.Random(1)
    texts = [apply_random_edits(prose(i % 100, 80), rng, i % 3) for i in range(600)]
    vectors = build_count_vectors(*build_shingle_sets(pa.array(texts), 5))
    tree = CountTree(vectors)
    eligible_mask = np.ones(len(texts), bool)
    hits = [
        tree.search(vector, Fraction(4, 5), eligible_mask).tolist()
        for vector in vectors
    ]
    candidate_pairs = {
        (probe, hit) for probe, probe_hits in enumerate(hits) for hit in probe_hits
    }
    assert (
        set(find_similar_pairs(sets_of(dict(enumerate(texts)), 5), 80))
        <= candidate_pairs
    )
    assert all(probe % 100 == hit % 100 for probe, hit in candidate_pairs)


def test_connected_components_of_long_chain_and_random_graph(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1100))
    rng.shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *((rng.randrange(120), rng.randrange(120)) for _ in range(80)),
        (5, 5),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_by_id(result_df) == {
        node: (root,) for node, root in roots.items() if node != root
    }
