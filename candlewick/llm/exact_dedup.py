"""Remove exact duplicates using a minimal perfect hash index of previously seen digests.

The index is a regular DataFrame with one row per shard, meant to be persisted as Parquet between batches. Each slot
stores a full digest and the id of its canonical document (``winner``). Only digests and ids are shuffled for all
documents; texts are shuffled only to verify candidate duplicates byte for byte against their canonical document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from candlewick.llm.corpus import (
    lower_ascii,
    deduplicate_by_id,
    select_texts,
    with_ids,
    without_ids,
)
from candlewick.llm.perfect_hash import PerfectHash
from candlewick.operators.skew import salted_join
from candlewick.runtime import checkpoint

# Each slot takes 40 bytes, so a shard row is about 2 MB.
SLOTS_PER_SHARD = 50_000

_TEXTS_PER_SALT = 500
_INDEX_SCHEMA = "shard long, shard_count long, level_sizes array<long>, bitmap binary, digests binary, winners binary"


def build_index(
    history: DataFrame, slots_per_shard: int = SLOTS_PER_SHARD
) -> DataFrame:
    """Index the distinct texts of previously accepted documents. The largest ``doc_id`` per text is canonical."""
    return _build_shards(
        checkpoint(
            _group_by_digest(_compute_digests(select_texts(deduplicate_by_id(history))))
        ),
        slots_per_shard,
    )


def extend_index(
    index: DataFrame, new_docs: DataFrame, slots_per_shard: int = SLOTS_PER_SHARD
) -> DataFrame:
    """Merge ``new_docs`` into the index, rebuilding it from the existing slots without reading historical texts.

    Texts that are already indexed keep their canonical id. The shard count grows with the number of slots.
    """
    existing = index.select("digests", "winners").mapInArrow(
        _unpack_shards, "digest binary, winner long"
    )
    merged = _group_by_digest(
        _compute_digests(select_texts(deduplicate_by_id(new_docs)))
    ).join(existing, "digest", "full")
    entries = merged.selectExpr("digest", "coalesce(winner, largest_id) AS largest_id")
    return _build_shards(checkpoint(entries), slots_per_shard)


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame | None = None,
    index: DataFrame | None = None,
    slots_per_shard: int = SLOTS_PER_SHARD,
) -> DataFrame:
    """Return each document's duplicate status as ``doc_id, keep_id, group_size, kept, digest``.

    Texts are compared after ASCII lowercasing, and ``digest`` is the SHA-256 of the normalized text. A text found in
    ``history`` maps to its canonical document there; ``index`` is an optional precomputed ``build_index`` of the
    history. The remaining documents are grouped by text, keeping the largest id. Without a history, ``docs`` is
    deduplicated against itself. ``group_size`` is the number of rows in ``docs`` with the same text.

    Null text is treated as empty, and texts are never truncated. Documents are keyed by id as in
    ``deduplicate_by_id``, so a document already in the history under the same id is its own canonical document. Other
    columns are ignored. An empty history matches nothing, and empty input returns no rows.
    """
    if history is None and index is not None:
        raise ValueError(
            "an index needs its history, which holds the texts to compare with"
        )
    docs = select_texts(deduplicate_by_id(docs))
    digests = checkpoint(_compute_digests(docs))
    groups = checkpoint(_group_by_digest(digests))
    if index is None:
        index = (
            _build_shards(groups, slots_per_shard)
            if history is None
            else build_index(history, slots_per_shard)
        )
        index = checkpoint(index)
    canonical_ids = _look_up(groups, index, slots_per_shard).selectExpr(
        "digest",
        "coalesce(winner, largest_id) AS keep_id",
        "count AS group_size",
        "winner IS NOT NULL AS member",
    )
    matches = checkpoint(
        salted_join(digests, canonical_ids, ["digest"], "inner", "doc_id", sizes=groups)
    )

    if history is None:
        collisions = _find_hash_collisions(
            matches.filter("keep_id != doc_id"), docs, docs
        )
    else:
        collisions = _find_hash_collisions(
            matches.filter("member"), docs, select_texts(deduplicate_by_id(history))
        )
        collisions = collisions.union(
            _find_hash_collisions(
                matches.filter("NOT member AND keep_id != doc_id"), docs, docs
            )
        )
    collisions = checkpoint(collisions)
    if collisions.count():
        matches = _resolve_hash_collisions(matches, collisions)
    return matches.selectExpr(
        "doc_id", "keep_id", "group_size", "keep_id = doc_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Drop the documents that ``find_exact_duplicates`` marks as duplicates, preserving all columns."""
    return without_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, history, index).filter("NOT kept"),
    )


def text_digest(text: str) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text, used as the lookup key."""
    return unhex(sha2(lower_ascii(text), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest("text").alias("digest"))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("largest_id"), count("*").alias("count")
    )


def _build_shards(groups: DataFrame, slots_per_shard: int) -> DataFrame:
    shard_count = max(math.ceil(groups.count() / slots_per_shard), 1)

    def build_shard(rows: pa.Table) -> pa.Table:
        keys = _digests_to_keys(b"".join(rows["digest"].to_pylist()))
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        shard = {
            "shard": rows["shard"][0].as_py(),
            "shard_count": shard_count,
            "level_sizes": perfect_hash.level_sizes,
            "bitmap": perfect_hash.bitmap,
            "digests": keys[slot_order].tobytes(),
            "winners": rows["largest_id"]
            .to_numpy()[slot_order]
            .astype("<i8")
            .tobytes(),
        }
        return pa.Table.from_pylist([shard])

    return (
        groups.withColumn("shard", _shard_id(shard_count))
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        for digests, canonical_ids in zip(shards["digests"], shards["winners"]):
            keys = [key.tobytes() for key in _digests_to_keys(digests.as_py())]
            yield pa.record_batch(
                {"digest": keys, "winner": np.frombuffer(canonical_ids.as_py(), "<i8")}
            )


def _look_up(groups: DataFrame, index: DataFrame, slots_per_shard: int) -> DataFrame:
    """Add each distinct digest's ``winner`` (null if absent). Shards are replicated to spread lookups across tasks."""
    shard_count = index.agg(F.max("shard_count")).first()[0] or 1
    replicas = max(math.ceil(groups.count() / shard_count / slots_per_shard), 1)
    queries = groups.withColumns(
        {"shard": _shard_id(shard_count), "copy": pmod(F.hash("digest"), lit(replicas))}
    )
    shards = index.withColumn("copy", explode(sequence(lit(0), lit(replicas - 1))))
    cogrouped = queries.groupBy("shard", "copy").cogroup(
        shards.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        _look_up_in_shard, "digest binary, largest_id long, count long, winner long"
    )


def _look_up_in_shard(asked: pa.Table, shards: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(asked), pa.int64())
    for shard in shards.to_pylist():
        keys = _digests_to_keys(b"".join(asked["digest"].to_pylist()))
        slots = PerfectHash(shard["level_sizes"], shard["bitmap"]).slots(keys)
        is_missing = (_digests_to_keys(shard["digests"])[slots] != keys).any(axis=1)
        canonical_ids = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots], mask=is_missing
        )
    return asked.select(["digest", "largest_id", "count"]).append_column(
        "winner", canonical_ids
    )


def _find_hash_collisions(
    matches: DataFrame, docs: DataFrame, winners: DataFrame
) -> DataFrame:
    """Return ``doc_id, digest, text`` for documents that match their canonical document's digest but not its text."""
    sizes = checkpoint(matches.groupBy("keep_id").count())
    winners = with_ids(winners, sizes.selectExpr("keep_id AS doc_id")).toDF(
        "keep_id", "winning_text"
    )
    candidates = with_ids(docs, matches).join(matches, "doc_id")
    pairs = salted_join(
        candidates, winners, ["keep_id"], "left", "doc_id", _TEXTS_PER_SALT, sizes
    )
    texts_equal = expr("text <=> winning_text") | lower_ascii("text").eqNullSafe(
        lower_ascii("winning_text")
    )
    return pairs.filter(~texts_equal).select(
        "doc_id", "digest", lower_ascii("text").alias("text")
    )


def _resolve_hash_collisions(matches: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup the colliding documents by full text and recompute all group sizes."""
    canonical_ids = collisions.groupBy("text").agg(F.max("doc_id").alias("keep_id"))
    regrouped = salted_join(
        collisions, canonical_ids, ["text"], "inner", "doc_id", _TEXTS_PER_SALT
    )
    regrouped = regrouped.withColumn("member", lit(False))
    keys = ["digest", "keep_id", "member"]
    matches = checkpoint(
        without_ids(matches, collisions)
        .select("doc_id", *keys)
        .union(regrouped.select("doc_id", *keys))
    )
    return salted_join(
        matches,
        matches.groupBy(*keys).agg(count("*").alias("group_size")),
        keys,
        "inner",
        "doc_id",
    )


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count))


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)
