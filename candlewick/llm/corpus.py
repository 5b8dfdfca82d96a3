"""Shared helpers for corpus operators: text normalization, deduplication by id, and filtering by id."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, max_by, translate

from candlewick.llm.bloom import BlockedBloomFilter
from candlewick.operators.skew import MAX_BROADCAST_ROWS
from candlewick.runtime import checkpoint

_DOC_ID_EXPR = "CAST(doc_id AS BIGINT) AS doc_id"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.selectExpr(_DOC_ID_EXPR, "coalesce(CAST(text AS STRING), '') AS text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` so that operators can use it as a unique key.

    Rows with a null id cannot be referenced and are dropped. For each duplicated id, one row with the maximum text
    is kept. Only rows with duplicated ids are shuffled; the rest pass through unchanged.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return docs
    duplicates = with_ids(docs, duplicate_ids).selectExpr(
        "doc_id", "coalesce(text, '') AS text", "struct(*) AS whole"
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(max_by("whole", "text").alias("whole"))
        .select("whole.*")
    )
    return without_ids(docs, duplicate_ids).union(deduplicated)


def with_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids`` (a semi join). Null ids never match.

    The ids are counted first. If there are at most ``max_broadcast``, they are broadcast and no text is shuffled.
    Otherwise a bounded-size Bloom filter is broadcast, and only the rows that pass it are shuffled for the exact join.
    """
    return _filter_by_ids(docs, ids, "semi", max_broadcast)


def without_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows that ``with_ids`` excludes (an anti join), shuffling no more text than it does."""
    return _filter_by_ids(docs, ids, "anti", max_broadcast)


def _filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: str, max_broadcast: int
) -> DataFrame:
    ids = checkpoint(ids.selectExpr(_DOC_ID_EXPR))
    id_count = ids.count()
    if id_count > max_broadcast:
        return _filter_by_large_id_set(docs, ids, how)
    lookup_ids = broadcast(ids) if id_count else ids.filter("false")
    return docs.alias("given").join(
        lookup_ids.alias("listed"), expr("given.doc_id = listed.doc_id"), how
    )


def _filter_by_large_id_set(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    probed = BlockedBloomFilter.of(ids, "doc_id").probe(
        docs.selectExpr(_DOC_ID_EXPR, "struct(*) AS whole"), "doc_id"
    )
    # Use an outer join: Spark would push a semi or anti join below the Bloom filter and shuffle every row.
    joined = probed.filter("possible_hit").join(
        ids.distinct().withColumn("listed", lit(True)), "doc_id", "left"
    )
    if how == "semi":
        return joined.filter("listed").select("whole.*")
    return (
        joined.filter("listed IS NULL")
        .select("whole.*")
        .union(probed.filter("NOT possible_hit").select("whole.*"))
    )
