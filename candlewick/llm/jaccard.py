"""Cluster near-duplicates by the Jaccard similarity of their word shingles, with no false negatives.

Candidate pairs come from count-vector R-trees (see ``count_tree``). A tree for the whole corpus would not fit in one
task, so documents are first assigned to overlapping blocks, or *cells*, such that every similar pair shares a cell:

1. Documents with identical shingle sets are collapsed to one representative.
2. Prefix filtering: the first few shingles that similar sets have in common fall within their rarest shingles, or
   *prefixes*. Documents with too little prefix overlap with the rest of the corpus are pruned, which removes most.
3. Each shared shingle is labeled with the smallest id containing it, and a document's most frequent label is its home
   cell. It is assigned to that cell and to every lower-numbered cell whose home documents share enough of its prefix.
4. Each task builds the tree for one *tile*, which is a cell or a bounded partition of it. It queries the tree for
   each document and verifies the candidate pairs, skipping those already known to be connected.
5. In a cell too large for one tile, step 4 connects most members. Those outside its largest component are then
   compared with all members, tile by tile, which avoids a self-join of a large near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr

from candlewick.functions.formulas import aggregate_by
from candlewick.llm.arrays import lengths_to_offsets, ranges, split_batches
from candlewick.llm.bloom import BlockedBloomFilter
from candlewick.llm.components import connected_components
from candlewick.llm.corpus import deduplicate_by_id, select_texts, with_ids, without_ids
from candlewick.llm.count_tree import CountTree, build_count_vectors
from candlewick.llm.shingles import ShingleFrequencySketch, build_shingle_sets
from candlewick.operators.skew import salted_join
from candlewick.runtime import checkpoint

TILE_SHINGLES = 500_000
RARITY_COUNTERS = 1 << 20

# Extend prefixes by a fixed number of shingles plus a small fraction of the set. Similar sets then share that many more
# prefix shingles, while random overlap, which also grows with document length, stays below the required minimum.
_EXTRA_SHINGLES, _EXTRA_PART = 8, 24

# Per-document overhead added to its shingle count, which limits the number of short documents in a tile.
_DOCUMENT_WEIGHT = 300


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_shingles: int = TILE_SHINGLES,
    rarity_counters: int = RARITY_COUNTERS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if the Jaccard similarity of their sets from ``build_shingle_sets`` is at least
    ``threshold``, and each connected component is labeled with its smallest id. Shingles are compared by their 64-bit
    hashes. ``tile_shingles`` bounds per-task memory, and raising ``rarity_counters`` produces smaller cells in a large
    corpus; neither affects the result.

    A text that is null or has no words has an empty set and matches nothing, not even another empty set. Texts are
    never truncated. Documents are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("need 0 < threshold <= 1 and at least one word per shingle")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    docs = select_texts(deduplicate_by_id(docs))
    profiles = checkpoint(
        _build_set_profiles(
            docs,
            shingle_words,
            min_jaccard,
            ShingleFrequencySketch(docs, shingle_words, rarity_counters),
        )
    )
    members = checkpoint(_with_representatives(profiles))
    distinct_profiles = without_ids(
        profiles, members.filter("doc_id != representative")
    )

    assignments = checkpoint(
        _with_tile_counts(
            _assign_cells(distinct_profiles).join(members, "doc_id"), tile_shingles
        )
    )
    candidates = checkpoint(with_ids(docs, assignments))
    components = connected_components(
        _link_tiles(
            _build_initial_tiles(assignments), candidates, shingle_words, min_jaccard
        )
    )
    oversized_cells = assignments.filter("tiles > 1")
    if oversized_cells.count():
        tiles = _build_remaining_tiles(oversized_cells, components, tile_shingles)
        remaining_edges = _link_tiles(
            tiles, with_ids(candidates, oversized_cells), shingle_words, min_jaccard
        )
        components = connected_components(components.union(remaining_edges))

    components = components.withColumnRenamed("doc_id", "representative")
    labeled = salted_join(members, components, ["representative"], "left", "doc_id")
    return labeled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, representative) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns."""
    clusters = find_near_duplicates(docs, threshold, shingle_words)
    return without_ids(
        deduplicate_by_id(docs), clusters.filter("doc_id != component_id")
    )


def cluster_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Assign each cluster of similar sets its smallest label. Sets that share an input label are already connected."""
    points = build_count_vectors(tokens, sizes)
    tree = CountTree(points)
    offsets = lengths_to_offsets(sizes)
    unique_labels, counts = np.unique(labels, return_counts=True)
    unvisited = np.ones(len(sizes), bool)
    labels = labels.copy()
    for probe in np.flatnonzero(labels != unique_labels[counts.argmax()]):
        unvisited[probe] = False
        mask = unvisited & (labels != labels[probe])
        if not mask.any() or not len(
            candidates := tree.search(points[probe], threshold, mask)
        ):
            continue
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        candidate_tokens = tokens[ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            probe_tokens.take(
                np.searchsorted(probe_tokens, candidate_tokens), mode="clip"
            )
            == candidate_tokens
        )
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[probe] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        labels_to_merge = labels[np.append(matches, probe)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _build_set_profiles(
    docs: DataFrame, width: int, threshold: Fraction, sketch: ShingleFrequencySketch
) -> DataFrame:
    """Compute each set's size, digest, extended prefix and minimum prefix overlap with a similar set (``needed``)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches):
            tokens, sizes = build_shingle_sets(rows["text"], width)
            sets = np.split(tokens, lengths_to_offsets(sizes)[1:-1])
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            # The smallest possible similar set has exactly min_overlap shingles, and thus the shortest prefix extension.
            min_prefix_overlap = np.minimum(
                min_overlap, 1 + _EXTRA_SHINGLES + min_overlap // _EXTRA_PART
            )
            lengths = np.minimum(
                sizes, sizes - min_overlap + 1 + _EXTRA_SHINGLES + sizes // _EXTRA_PART
            )
            prefixes = np.concatenate(
                [
                    sketch.rarest_first(shingles)[:length]
                    for shingles, length in zip(sets, lengths)
                ]
            )
            columns = {
                "doc_id": rows["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "needed": min_prefix_overlap,
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), prefixes.view(np.int64)
                ),
            }
            yield pa.record_batch(columns)

    return docs.mapInArrow(
        profile_batches,
        "doc_id long, n_shingles long, digest binary, needed long, prefix array<long>",
    )


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id, n_shingles`` and ``representative``, the smallest id with the same non-empty set."""
    members = profiles.select("doc_id", "n_shingles", "digest")
    groups = aggregate_by(
        members.filter("n_shingles > 0"),
        ["digest"],
        first="min(doc_id)",
        count="count(*)",
    )
    groups = checkpoint(groups.filter("count > 1"))
    joined = salted_join(members, groups, ["digest"], "left", "doc_id", sizes=groups)
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS representative"
    )


def _assign_cells(profiles: DataFrame) -> DataFrame:
    """Return ``cell, doc_id`` assignments that co-locate each similar pair in its lower-numbered home cell."""
    prefixes = profiles.selectExpr("doc_id", "needed", "explode(prefix) AS shingle")
    shared_shingles = checkpoint(
        prefixes.groupBy("shingle").count().filter("count > 1")
    )
    postings = _filter_by_min_postings(
        BlockedBloomFilter.of(shared_shingles, "shingle")
        .probe(prefixes, "shingle")
        .filter("possible_hit")
    )

    shingle_labels = aggregate_by(
        postings, ["shingle"], name="min(doc_id)", count="count(*)"
    ).filter("count > 1")
    labeled = salted_join(
        postings, shingle_labels, ["shingle"], "inner", "doc_id", sizes=shared_shingles
    )
    home_postings = _filter_by_min_postings(labeled, home="mode(name, true)")
    shingle_cells = home_postings.selectExpr("shingle", "home AS cell").distinct()
    candidates = salted_join(
        home_postings,
        shingle_cells,
        ["shingle"],
        "inner",
        "doc_id",
        sizes=shared_shingles,
    ).filter("cell <= home")
    return (
        candidates.groupBy("doc_id", "cell", "needed")
        .count()
        .filter("count >= needed")
        .select("cell", "doc_id")
    )


def _filter_by_min_postings(postings: DataFrame, **aggregates: str) -> DataFrame:
    """Keep postings of documents with at least ``needed`` of them, checkpointed compactly as one row per document."""
    documents = aggregate_by(
        postings, ["doc_id", "needed"], shingles="collect_list(shingle)", **aggregates
    )
    return checkpoint(documents.filter("size(shingles) >= needed")).withColumn(
        "shingle", explode("shingles")
    )


def _with_tile_counts(assignments: DataFrame, tile_shingles: int) -> DataFrame:
    """Return ``cell, doc_id, weight, tiles`` for the cells with more than one document."""
    assignments = checkpoint(
        assignments.selectExpr(
            "cell", "doc_id", f"n_shingles + {_DOCUMENT_WEIGHT} AS weight"
        )
    )
    tile_count = expr(
        f"least(ceil(sum(weight) / {tile_shingles}), ceil(count(*) / 2)) AS tiles"
    )
    cells = (
        assignments.groupBy("cell")
        .agg(tile_count, count("*").alias("count"))
        .filter("count > 1")
    )
    return salted_join(assignments, cells.drop("count"), ["cell"], "inner", "doc_id")


def _build_initial_tiles(assignments: DataFrame) -> DataFrame:
    """Hash-partition cells into tiles. Large cells get two independent partitionings so per-tile components merge."""
    replicated = assignments.selectExpr(
        "*", "explode(if(tiles > 1, array(0L, 1L), array(0L))) AS deal"
    )
    tile_expr = "array(cell, deal, pmod(xxhash64(doc_id, deal), tiles)) AS tile"
    return replicated.selectExpr(tile_expr, "doc_id", "doc_id AS label")


def _build_remaining_tiles(
    oversized_cells: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build a tile grid per cell: rows partition all members, columns partition those outside the largest component."""
    labeled = oversized_cells.join(components, "doc_id", "left").withColumn(
        "label", coalesce("component_id", "doc_id")
    )
    labeled = checkpoint(labeled)
    weights = labeled.groupBy("cell", "label").agg(F.sum("weight").alias("weight"))
    cells = weights.groupBy("cell").agg(
        expr("max(struct(weight, label)).label AS largest"),
        expr(f"ceil((sum(weight) - max(weight)) / {tile_shingles}) AS parts"),
    )
    members = salted_join(
        labeled, cells.filter("parts > 0"), ["cell"], "inner", "doc_id"
    )
    row_tiles = "transform(sequence(0L, parts - 1), part -> array(cell, pmod(xxhash64(doc_id, 2), tiles), part))"
    column_tiles = "transform(sequence(0L, tiles - 1), tile -> array(cell, tile, pmod(xxhash64(doc_id, 3), parts)))"
    grid_expr = (
        f"array_union({row_tiles}, if(label = largest, array(), {column_tiles}))"
    )
    return members.selectExpr(f"explode({grid_expr}) AS tile", "doc_id", "label")


def _link_tiles(
    tiles: DataFrame, docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return edges between the labels of similar documents, at most one per label per tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = cluster_similar_sets(
            *build_shingle_sets(tile["text"].combine_chunks(), width), labels, threshold
        )
        edges = np.unique(np.stack([labels, merged])[:, labels != merged], axis=1)
        return pa.table({"label": edges[0], "merged": edges[1]})

    return (
        tiles.join(docs, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, "label long, merged long")
    )
