"""Tests for sequence packing: the NNLS solver, the packing plan and chunk placement."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewick.llm import queries
from candlewick.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from candlewick.llm.packing_plan import non_negative_least_squares, plan_sequences
from candlewick.llm.tokens import Encoder, get_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import checksum, make_documents_df, reference_token_ids


def count_sequences(rows, capacity):
    """Assert that chunks are packed without gaps, overlaps or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def expected_pieces(texts, capacity):
    documents = reference_token_ids(texts, queries.PACKING_VOCABULARY, 1).items()
    chunk_starts = (
        (doc_id, ids, start)
        for doc_id, ids in documents
        for start in range(0, len(ids), capacity)
    )
    return {
        (doc_id, start // capacity): ids[start : start + capacity]
        for doc_id, ids, start in chunk_starts
    }


def test_query_packs_all_chunks_with_near_optimal_sequence_count(spark, sample_dir):
    result_df = queries.best_fit_packing(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    rows = result_df.collect()
    chunks = expected_pieces(corpora.read_sample_texts(sample_dir), 4096)
    expected = (
        (*key, 4096 * key[1], len(ids), checksum(ids)) for key, ids in chunks.items()
    )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_sequences(rows, 4096) <= 1.005 * sum(map(len, chunks.values())) / 4096 + 1
    )


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for shape in [(12, 5), (8, 60), (30, 30)]:
        matrix = rng.random(shape)
        target = rng.normal(size=shape[0]) + 1
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-8
            and np.abs(neg_gradient[solution > 0]).max() < 1e-8
        )


def test_pattern_packing_finds_optimum_missed_by_best_fit():
    # Best-fit decreasing needs 11,000 sequences here: it pairs 51 with 27 and leaves no room for a 23.
    layouts = plan_sequences({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert sum(layout.repeats for layout in layouts) == 9_000


@pytest.mark.parametrize(
    ("capacity", "pieces", "scale"), [(7, 30, 1), (500, 300, 1), (4096, 50_000, 10**6)]
)
def test_plan_allocates_exactly_one_slot_per_chunk(capacity, pieces, scale):
    lengths = (
        np.random.default_rng(pieces)
        .lognormal(np.log(capacity / 5), 1, pieces)
        .astype(int)
        % capacity
        + 1
    )
    histogram = {
        length: count * scale for length, count in Counter(lengths.tolist()).items()
    }
    layouts = plan_sequences(histogram, capacity)
    slot_counts = Counter()
    for layout in layouts:
        assert 0 < layout.used <= capacity
        for length, num_slots in layout.runs:
            slot_counts[length] += num_slots * layout.repeats
    assert slot_counts == histogram
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(layout.repeats for layout in layouts) <= 1.002 * total_tokens / capacity + 2
    )


def test_handles_skewed_chunk_lengths(spark):
    length_expr = "if(id % 3 = 0, 5, id % 40 + 1) AS length"
    chunks_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "-1 AS offset"
    )
    rows = pack_chunks(chunks_df, 64).collect()
    assert sorted(row.doc_id for row in rows) == list(range(6_000))
    assert count_sequences(rows, 64) <= 1.01 * sum(row.length for row in rows) / 64


def test_edge_case_rows_round_trip_through_sequences(spark):
    encoder = Encoder(spark, get_tokenizer_path(queries.PACKING_VOCABULARY), 1)
    packed_df = pack_chunks(
        chunk_documents(corpora.make_edge_case_df(spark), encoder, 512), 512
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(rows, 512) == len(sequences)
    actual = {
        (row.doc_id, row.piece): sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
        for row in rows
    }
    assert actual == expected_pieces(corpora.EDGE_CASE_DOCUMENTS, 512) and len(
        actual
    ) == len(rows)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.pack_documents(make_documents_df(spark, [])).collect() == []
    for length in ("9", "NULL"):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack_chunks(
                spark.sql(
                    f"SELECT 1 AS doc_id, 0 AS piece, CAST({length} AS INT) AS length"
                ),
                8,
            )
