"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A character-level tagger (see ``tagger``) also runs on every text to catch what
the regexes miss, such as ``ann [at] example [dot] org`` or a phone number without its country code.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from candlewick.llm import tagger
from candlewick.llm.arrays import split_batches
from candlewick.llm.corpus import select_texts
from candlewick.llm.learning import Adam, Weights, draw_stratified_sample

# A match cannot start later in a run where it has just failed, so (*SKIP) does not change the results. It only avoids
# quadratic time on long runs.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PII_TYPES = tuple(_PATTERNS)

_DIGITS = regex.compile("[0-9]+")
_ALPHANUMERIC_RUN = regex.compile("[0-9]+|[a-z]+")
_EMAIL_LIKE = regex.compile(
    r"\w\W{0,2}(?:@|\bat\b)\W{0,2}\w.*(?:\.|\bdot\b)\W{0,2}\w", regex.IGNORECASE
)

# Regex substitutions that produce alternative formats of each PII type, used to augment labelled spans in training.
_OBFUSCATIONS = {
    "email": (
        {"@": " [at] ", r"\.(?=\w+$)": " [dot] "},
        {"@": "(at)", r"\.(?=\w+$)": "(dot)"},
        {"@": "[at]"},
        {"@": " @ "},
    ),
    "ip": ({r"\.": "[.]"}, {r"\.": "(.)"}),
    "card": (
        {r"(\d{4})\D?(?=\d)": r"\1 "},
        {r"(\d{4})\D?(?=\d)": r"\1."},
        {r"(\d{4})\D?(?=\d)": r"\1/"},
    ),
    "phone": (
        {r"^\+\d{1,3} ": ""},
        {r"^\+\d{1,3} \(?": "", r"\)? ": "-"},
        {r"^\+": "00"},
    ),
}

# Templates for non-PII text that resembles PII, used as negative examples. Each # is replaced with a random digit.
_HARD_NEGATIVES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "1#:##:##",
    "#,###.##",
    "v#.##.#",
    "####",
    "######",
    "(19##)",
    "[##]",
    "at",
)

# Text windows per training step, and characters per window.
_STEP_WINDOWS, _STEP_CHARACTERS = 48, 72

_SPAN_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("kind", pa.string()),
        ("found_by", pa.string()),
    ]
)
_RESULT_SCHEMA = "doc_id long, spans array<struct<start: long, end: long, kind: string, found_by: string>>"


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``found_by`` is ``pattern``, ``tagger`` or ``both``."""

    start: int
    end: int
    kind: str
    found_by: str = "pattern"


def find_pattern_spans(text: str) -> list[Span]:
    """Return each type's leftmost non-overlapping matches that pass validation, sorted by start, then ``PII_TYPES``."""
    kinds = PII_TYPES[:1] * ("@" in text) + PII_TYPES[1:] * bool(_DIGITS.search(text))
    matches = (
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(text)
    )
    return _sort_spans(
        [
            Span(*match.span(), kind)
            for kind, match in matches
            if _is_valid(kind, match[0])
        ]
    )


def find_tagger_spans(weights: Weights, texts: Sequence[str]) -> list[list[Span]]:
    """Return each text's predicted spans, filtered by type-specific validation that the network cannot perform."""
    spans = [[] for _ in texts]
    for doc_index, tag, start, end in tagger.predict_spans(
        weights, *tagger.encode_symbols(pa.array(texts, pa.string()))
    ):
        kind = PII_TYPES[tag - 1]
        span_text = texts[doc_index][start:end]
        if (
            _EMAIL_LIKE.search(span_text)
            if kind == "email"
            else _is_valid(kind, span_text)
        ):
            spans[doc_index].append(Span(start, end, kind, "tagger"))
    return spans


def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    max_documents: int = 2_000,
    max_bytes: int = 1 << 23,
    steps: int = 600,
    seed: int = 0,
) -> Weights | None:
    """Train the tagger on a sample capped at ``max_documents`` and ``max_bytes``; return None if it has no spans.

    ``spans`` names a column of labelled spans (``start, end, kind``). If omitted, regex matches are used as labels.
    Half of the sample is drawn from documents that are likely to contain spans.
    """
    likely_pii_sql = (
        f"coalesce(size({spans}), 0) > 0"
        if spans
        else "coalesce(text RLIKE '[0-9@]', false)"
    )
    labelled = docs.selectExpr(
        "coalesce(text, '') AS text",
        f"{spans or 'NULL'} AS spans",
        f"{likely_pii_sql} AS label",
    )
    rows = draw_stratified_sample(labelled, max_documents, max_bytes).rows
    if spans:
        examples = [
            (
                row.text,
                [Span(span.start, span.end, span.kind) for span in row.spans or ()],
            )
            for row in rows
        ]
    else:
        examples = [(row.text, find_pattern_spans(row.text)) for row in rows]
    return train_tagger(examples, steps, seed)


def train_tagger(
    examples: Sequence[tuple[str, list[Span]]], steps: int = 600, seed: int = 0
) -> Weights | None:
    """Train on ``(text, spans)`` pairs. Most windows contain a plain span, an obfuscated span or a hard negative."""
    symbols, offsets = tagger.encode_symbols(
        pa.array([text for text, _ in examples], pa.string())
    )
    tagged_docs = np.split(
        np.stack([symbols, np.zeros_like(symbols)]), offsets[1:-1], axis=1
    )
    doc_spans = [
        (doc_index, span)
        for doc_index, (_, spans) in enumerate(examples)
        for span in spans
    ]
    if not doc_spans:
        return None
    for doc_index, span in doc_spans:
        tagged_docs[doc_index][1, span.start : span.end] = 1 + PII_TYPES.index(
            span.kind
        )
    rng = np.random.default_rng(seed)

    def sample_window() -> np.ndarray:
        if rng.random() < 0.25:
            random_doc = tagged_docs[rng.integers(len(tagged_docs))]
            return _extract_training_window(
                random_doc, rng.integers(-tagger.MARGIN, random_doc.shape[1])
            )
        doc_index, span = doc_spans[rng.integers(len(doc_spans))]
        augmented = _augment_span(
            examples[doc_index][0][span.start : span.end], span.kind, rng
        )
        before = _extract_training_window(
            tagged_docs[doc_index], span.start - _STEP_CHARACTERS
        )
        after = _extract_training_window(tagged_docs[doc_index], span.end)
        start = rng.integers(
            min(augmented.shape[1], _STEP_CHARACTERS), _STEP_CHARACTERS + 1
        )
        return _extract_training_window(np.hstack([before, augmented, after]), start)

    weights = tagger.init_weights(rng, 1 + len(PII_TYPES))
    optimiser = Adam(weights, 0.03, steps)
    for _ in range(steps):
        optimiser.step(
            tagger.compute_gradients(
                weights,
                *np.stack([sample_window() for _ in range(_STEP_WINDOWS)], axis=2),
            )
        )
    return weights


def find_pii(docs: DataFrame, weights: Weights | None, mask: bool = False) -> DataFrame:
    """Return ``doc_id, spans`` for every row without a shuffle, plus ``masked_text`` if ``mask`` is set.

    All spans from ``find_pattern_spans`` are kept, along with those from ``find_tagger_spans`` that overlap none of
    them. Without weights, only the regexes are used. Null or empty text has no spans, and texts are never truncated.
    Duplicate rows and rows with a null id are processed normally, other columns are ignored, and empty input returns
    no rows.
    """

    def detect_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            tagger_spans = (
                find_tagger_spans(weights, texts) if weights else [[]] * len(texts)
            )
            spans = list(map(_merge_spans, texts, tagger_spans))
            masked = (
                {"masked_text": list(map(masked_text, texts, spans))} if mask else {}
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                    **masked,
                }
            )

    return select_texts(docs).mapInArrow(
        detect_pii, _RESULT_SCHEMA + ", masked_text string" * mask
    )


def masked_text(text: str, spans: Sequence[Span]) -> str:
    """Replace sorted spans with placeholders such as ``<EMAIL>``. Overlapping spans share the first placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _merge_spans(text: str, proposed: list[Span]) -> list[Span]:
    spans = find_pattern_spans(text)
    if not proposed:
        return spans
    covered = np.zeros(len(text), bool)
    proposed_keys = {span[:3] for span in proposed}
    for span in spans:
        covered[span.start : span.end] = True
    spans = [
        span._replace(found_by="both") if span[:3] in proposed_keys else span
        for span in spans
    ]
    return _sort_spans(
        spans + [span for span in proposed if not covered[span.start : span.end].any()]
    )


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, PII_TYPES.index(span.kind)))


def _is_valid(kind: str, span_text: str) -> bool:
    """Validate a span's digits: four octets for IPs, length and Luhn checksum for cards, and length for phones."""
    groups = _DIGITS.findall(span_text)
    digits = "".join(groups)
    if kind == "ip":
        return len(groups) == 4 and all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255 for octet in groups
        )
    if kind == "card":
        weighted = (
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return (
            12 <= len(digits) <= 19
            and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
        )
    return kind != "phone" or 9 <= len(digits) <= 15


def _augment_span(span_text: str, kind: str, rng: np.random.Generator) -> np.ndarray:
    """Return the symbols and tags of a randomly augmented replacement for a labelled span."""
    tag = 1 + PII_TYPES.index(kind)
    draw = rng.random()
    span_text = _ALPHANUMERIC_RUN.sub(
        lambda match: _randomise_run(match[0], rng), span_text
    )
    if draw < 0.2:
        template = _HARD_NEGATIVES[rng.integers(len(_HARD_NEGATIVES))]
        span_text, tag = (
            "".join(
                str(rng.integers(10)) if char == "#" else char for char in template
            ),
            0,
        )
    elif draw < 0.65:
        for pattern, replacement in _OBFUSCATIONS[kind][
            rng.integers(len(_OBFUSCATIONS[kind]))
        ].items():
            span_text = regex.sub(pattern, replacement, span_text)
    symbols = np.frombuffer(span_text.encode("ascii", "replace"), np.uint8)
    return np.stack([symbols, np.full_like(symbols, tag)])


def _randomise_run(run: str, rng: np.random.Generator) -> str:
    """Randomise a run of digits or letters 40% of the time, so the model learns formats rather than values."""
    if rng.random() < 0.6:
        return run
    alphabet, length = (
        (string.digits, len(run))
        if run.isdigit()
        else (string.ascii_lowercase, rng.integers(2, 10))
    )
    return "".join(
        alphabet[index] for index in rng.integers(len(alphabet), size=length)
    )


def _extract_training_window(tagged_text: np.ndarray, start: int) -> np.ndarray:
    """Return a fixed-size window of symbols and tags, padded where it extends beyond the text."""
    window = np.zeros((2, _STEP_CHARACTERS), np.uint8)
    window[0] = tagger.PADDING
    segment = tagged_text[:, max(start, 0) : max(start + _STEP_CHARACTERS, 0)]
    window[:, max(-start, 0) :][:, : segment.shape[1]] = segment
    return window
