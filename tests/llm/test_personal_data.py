"""Tests for PII detection: regex patterns, the tagger and span merging. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import chains, queries, tagger
from candlewick.llm.personal_data import (
    PII_TYPES,
    find_pii,
    fit_tagger,
    masked_text,
    find_pattern_spans,
    find_tagger_spans,
)
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df, prose

REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def brute_force(text):
    spans = []
    for kind, pattern in zip(PII_TYPES, REFERENCE_PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((*match.span(), kind))
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_tagger(
        queries.read_table(spark, sample_dir, "documents").filter("doc_id < 700")
    )


def test_query_reports_pattern_spans_and_none_for_clean_documents(spark, sample_dir):
    actual = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    texts = corpora.read_sample_texts(sample_dir)
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, reported_spans, _) in actual.items():
        spans = brute_force(texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert counts == [sum(span[2] == kind for span in spans) for kind in PII_TYPES]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert (
            set(expected_spans) <= set(reported_spans.split(","))
            if expected_spans
            else reported_spans == ""
        )


def test_patterns_match_reference_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [
        *"a_@.. -+()1é",
        "25",
        "256",
        "0007",
        "x.org",
        "1.2.3",
        "4111111111111111",
        "+1 555 0100 99",
    ]
    for _ in range(4_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert [span[:3] for span in find_pattern_spans(text)] == brute_force(text)


def test_patterns_handle_very_long_character_runs():
    assert find_pattern_spans("a" * 300_000 + " @ " + "7" * 300_000) == []
    assert [span.kind for span in find_pattern_spans("0" * 9_000 + "1.2.3.4")] == ["ip"]


def test_tagger_precision_and_recall_on_held_out_documents(sample_dir, weights):
    texts = [
        text
        for doc_id, text in corpora.read_sample_texts(sample_dir).items()
        if doc_id >= 700
    ]
    expected = {
        (index, *span) for index, text in enumerate(texts) for span in brute_force(text)
    }
    actual = {
        (index, *span[:3])
        for index, spans in enumerate(find_tagger_spans(weights, texts))
        for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(expected), len(actual)) > 20


def test_tagger_detects_format_variants_across_window_boundaries(spark, weights):
    variants = {
        "email": "annlee.42 [at] mail3.example [dot] com",
        "phone": "(212) 555-0147",
        "ip": "10[.]22[.]133[.]4",
    }
    cases = [
        (f"{'the é ' * 100}"[-shift:], *pair)
        for pair in variants.items()
        for shift in range(235, 280, 4)
    ]
    docs_df = make_documents_df(
        spark, [f"{prefix}{value} and so on" for prefix, _, value in cases]
    )
    assert collect_by_id(find_pii(docs_df, weights, mask=True)) == {
        doc_id: (
            [(len(prefix), len(prefix + value), kind, "tagger")],
            f"{prefix}<{kind.upper()}> and so on",
        )
        for doc_id, (prefix, kind, value) in enumerate(cases)
    }


def test_tagger_learns_new_format_from_labelled_spans(spark):
    def make_labelled_row(seed):
        prefix = prose(seed, 12)
        phone = "0{}/{}".format(*random.Random(seed).sample(range(10_000, 99_999), 2))
        return (
            seed,
            f"{prefix} {phone} {prose(-seed, 12)}",
            [(len(prefix) + 1, len(prefix) + 13, "phone")],
        )

    rows = [*map(make_labelled_row, range(60)), (60, None, None)]
    spans_type = "array<struct<start: int, end: int, kind: string>>"
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, marks {spans_type}"
    )
    held_out_row = make_labelled_row(100)
    result_df = find_pii(
        make_documents_df(spark, [held_out_row[:2]]),
        fit_tagger(docs_df, "marks", steps=100),
    )
    assert collect_by_id(result_df) == {100: ([(*held_out_row[2][0], "tagger")],)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in tagger.init_weights(rng, 3).items()
    }
    windows = rng.integers(130, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))

    def compute_loss(weights):
        emissions = tagger.compute_emissions(weights, windows)
        transitions = weights["transitions"]
        log_alpha = emissions[0]
        for emission in emissions[1:]:
            log_alpha = emission + np.logaddexp.reduce(
                log_alpha[:, None] + transitions[:, :, None]
            )
        gold_score = (
            np.take_along_axis(emissions, tags[:, None], axis=1).sum()
            + transitions[tags[:-1], tags[1:]].sum()
        )
        return (np.logaddexp.reduce(log_alpha).sum() - gold_score) / tags.size

    for name, gradient in tagger.compute_gradients(weights, windows, tags).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            weights | {name: weights[name] + perturbation}
        ) - compute_loss(weights)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windowed_decoding_matches_full_text_decoding(weights):
    text = " ".join(f"the and of {octet}.20.30.41 to the in" for octet in range(10, 90))
    symbols, offsets = tagger.encode_symbols(pa.array([text]))
    expected = chains.viterbi_decode(
        tagger.compute_emissions(weights, symbols[:, None]), weights["transitions"]
    )[:, 0]
    windowed = np.zeros_like(expected)
    for _, tag, start, end in tagger.predict_spans(weights, symbols, offsets):
        windowed[start:end] = tag
    assert expected.any() and (windowed == expected).all()


def test_overlapping_spans_share_one_mask():
    text = "call +4111 1111 1117 now"
    assert [span.kind for span in find_pattern_spans(text)] == ["phone", "card"]
    assert masked_text(text, find_pattern_spans(text)) == "call <PHONE> now"


def test_handles_edge_cases_and_empty_input(spark, weights):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(
            spark, [*corpora.EDGE_CASE_ROWS, (9, f"{corpora.LONG_TEXT} 🙂 10.0.0.1")]
        )
    )
    rows = find_pii(docs_df, weights).collect()
    start = len(corpora.LONG_TEXT) + 3
    assert len(rows) == len(corpora.EDGE_CASE_ROWS) + 1
    assert [(row.doc_id, *span[:3]) for row in rows for span in row.spans] == [
        (9, start, start + 8, "ip")
    ]
    assert find_pii(make_documents_df(spark, []), weights).collect() == []
    assert fit_tagger(corpora.make_edge_case_df(spark)) is None
    assert collect_by_id(find_pii(make_documents_df(spark, ["a@b.org"]), None)) == {
        0: ([(0, 7, "email", "pattern")],)
    }
