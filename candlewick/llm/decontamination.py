"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only SQL expressions.

Each window of a benchmark item is a set of word shingles. A document can contain the window only if it has all of
them, so with shingles ordered by ascending corpus frequency, the join prefix is just the rarest shingle.

1. Scan the corpus once for occurrences of benchmark shingles, discarding the rest with a bounded-size Bloom filter.
2. Count the occurrences and join them to each window's rarest shingle.
3. Derive the window's start position from the shingle's offset, and check that it fits within the document.
4. Extract the candidate passage at that position and verify it against the windows by exact match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
)

from candlewick.llm.bloom import BlockedBloomFilter
from candlewick.llm.corpus import (
    lower_ascii,
    deduplicate_by_id,
    select_texts,
    with_ids,
    without_ids,
)
from candlewick.operators.skew import salted_join
from candlewick.runtime import checkpoint

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW_WORDS = 10
SHINGLE_WORDS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's benchmark matches as ``doc_id, n_words, hit_words, item_ids``.

    A window is ``window_words`` consecutive words of an item (``item_id, text``), or all words of a shorter item.
    Matching is ASCII case-insensitive. ``hit_words`` holds the sorted, zero-based positions of the document's words
    covered by a matching window, and ``item_ids`` holds the ids of the matching items as sorted strings.
    ``shingle_words`` affects performance but not the result.

    Null and empty texts have no words, and texts are never truncated. Duplicate items count once; an item with a null
    id contributes to ``hit_words`` but not ``item_ids``. Documents are deduplicated with ``deduplicate_by_id``, and
    other columns are ignored. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    docs = select_texts(deduplicate_by_id(docs))
    word_counts = docs.select(
        "doc_id", regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    return word_counts.join(
        _find_hits(docs, benchmark, window_words, shingle_words), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return without_ids(
        docs, _find_hits(select_texts(docs), benchmark, window_words, shingle_words)
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles have at least one word")
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    spans = _find_candidates(docs, windows, shingle_words).groupBy("doc_id")
    spans = checkpoint(
        spans.agg(collect_set(struct("start", "length")).alias("places"))
    )

    candidate_docs = (
        with_ids(docs, spans)
        .join(spans, "doc_id")
        .select("doc_id", "places", _words("text"))
    )
    passages = candidate_docs.selectExpr(
        "doc_id", "words", "inline(places)"
    ).selectExpr(
        "doc_id", "start", "array_join(slice(words, start + 1, length), ' ') AS passage"
    )
    passages = checkpoint(
        passages.groupBy("doc_id", "passage").agg(collect_list("start").alias("starts"))
    )
    matches = salted_join(passages, windows, ["passage"], "inner", "doc_id").selectExpr(
        "doc_id",
        "flatten(transform(starts, start -> sequence(start, start + length - 1))) AS hit_words",
        "item_ids",
    )
    array_columns = ("hit_words", "item_ids")
    agg_exprs = (
        f"sort_array(array_distinct(flatten(collect_set({name})))) AS {name}"
        for name in array_columns
    )
    return matches.groupBy("doc_id").agg(*map(expr, agg_exprs))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``passage, length, item_ids`` for each distinct sliding window in the benchmark."""
    items = benchmark.select(col("item_id").cast("string"), _words("text")).filter(
        "size(words) > 0"
    )
    items = items.withColumn("length", least(size("words"), lit(window_words)))
    windows = items.selectExpr(
        "*", "explode(sequence(1, size(words) - length + 1)) AS start"
    ).selectExpr(
        "item_id", "length", "array_join(slice(words, start, length), ' ') AS passage"
    )
    return windows.groupBy("passage", "length").agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_candidates(
    docs: DataFrame, windows: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the spans (``doc_id, start, length``) that contain a window's rarest shingle at the expected offset."""
    shingles = windows.selectExpr(
        "*", "split(passage, ' ') AS words", f"least(length, {shingle_words}) AS width"
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        shingle_words
    ]
    shingles = shingles.selectExpr(
        "*", "explode(sequence(0, length - width)) AS offset"
    ).selectExpr(
        "passage",
        "length",
        "offset",
        "xxhash64(slice(words, offset + 1, width)) AS shingle",
    )
    probed = BlockedBloomFilter.of(shingles, "shingle").probe(
        _build_shingles(docs, widths), "shingle"
    )
    occurrences = checkpoint(probed.filter("possible_hit").drop("possible_hit"))
    frequencies = checkpoint(occurrences.groupBy("shingle").count())

    rarest = expr(
        "min(struct(coalesce(count, 0) AS count, shingle, offset, length)) AS rarest"
    )
    prefixes = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("passage")
        .agg(rarest)
        .select("rarest.*")
    )
    prefixes = prefixes.filter("count > 0").distinct()
    joined = salted_join(
        occurrences,
        prefixes,
        ["shingle"],
        "inner",
        "doc_id, position",
        sizes=frequencies,
    )
    spans = joined.withColumn("start", expr("position - offset"))
    return spans.filter("start >= 0 AND start + length <= n_words").select(
        "doc_id", "start", "length"
    )


def _build_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the shingle of each width at each position. ``xxhash64`` hashes separate words and their array alike."""
    hash_exprs = (
        f"xxhash64({', '.join(f'get(words, position + {i})' for i in range(width))})"
        for width in widths
    )
    # The outer variants stop Spark from inferring non-empty filters, which would evaluate the arrays a second time.
    positions = docs.select("doc_id", _words("text")).selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    )
    return positions.selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "position",
        f"explode_outer(array({', '.join(hash_exprs)})) AS shingle",
    )


def _words(text: str) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0).alias("words")
