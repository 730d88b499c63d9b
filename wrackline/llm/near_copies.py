"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Sketch every text in one pass and split each sketch into bands. Texts with identical shingle sets
   are linked immediately, and only one representative is processed further.
2. Texts that match in a band share a *bucket*. Buckets connected by shared texts form a *neighbourhood*.
3. Shuffle only the texts in shared buckets, partitioning them into *blocks* of bounded size. Each block
   compares full shingle sets and returns a spanning forest. Most neighbourhoods fit in one block.
4. Split larger neighbourhoods into several blocks. Each block also receives the *hub* (the text with
   the largest total bucket size) and the first text of each member's largest and smallest bucket. These
   connect groups of similar texts across blocks. A large group is a *core*, and its members are not
   compared with each other again.
5. Prune a text from a hot bucket if too many of its shingles are unique to its group for another match.
   This bound is exact, and empties the buckets caused by shared boilerplate.
6. Compare each text with every other block that it still shares a bucket with, so no edge is lost.

Candidate pairs are never materialized as rows. Identical sets, cores and boilerplate take linear time.
Only texts that have almost no unique content, yet are dissimilar to each other, take quadratic time,
and that work is distributed over tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.llm.arrays import list_sums, mix64
from wrackline.llm.corpus import Corpus, filter_serials
from wrackline.llm.sketches import ShingleSets
from wrackline.llm.texts import split_batches
from wrackline.operators.components import connected_components
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

# Approximate block capacity in shingles or texts, whichever limit is reached first.
BLOCK_SHINGLES = 1 << 18
BLOCK_TEXTS = 1 << 10
# A bucket is hot if each text would be compared with more blocks than this. Counting shingles is then cheaper.
BUSY_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``percent`` over shingles of ``words`` words.

    The number of bands, each of ``band_bins`` values, is chosen so that a pair exactly at the threshold
    is missed with probability at most ``miss_chance``. That probability drops sharply for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    band_bins: int = 5
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )
        if self.n_bands * self.band_bins > 1 << 14:
            raise ValueError("so low a percentage needs fewer band_bins")

    @property
    def n_bands(self) -> int:
        """The number of LSH bands, and therefore of buckets per text."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_bins
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component of the similarity graph is identified by its smallest id, and that document
    is kept. A text shorter than a shingle counts as one shingle; texts that are null or have no words
    never match. Null ids sort last, and at most one of any rows with the same id in a component is
    kept. Other columns are ignored, and empty input gives empty output.
    """
    corpus = Corpus(documents)
    sketches = _compute_sketches(corpus, similarity)
    groups = sketches.join(
        _find_near_duplicates(corpus, sketches, similarity), "serial", "left"
    )
    component_expr = "coalesce(first, serial) AS component_id"
    groups = groups.selectExpr(
        "doc_id", "n_shingles", component_expr, "first IS NULL AS kept"
    )
    return corpus.serials_to_ids(groups, "component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`group_near_duplicates`, preserving all columns."""
    corpus = Corpus(documents)
    return corpus.without(
        _find_near_duplicates(corpus, _compute_sketches(corpus, similarity), similarity)
    )


def _compute_sketches(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    id_type = dict(corpus.texts.dtypes)["doc_id"]
    schema = f"serial bigint, doc_id {id_type}, n_shingles bigint, low bigint, high bigint, buckets array<bigint>"
    return materialize(
        corpus.texts.mapInArrow(partial(_sketch_batches, similarity), schema)
    )


def _find_near_duplicates(
    corpus: Corpus, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``serial`` of every duplicate to drop, with the ``first`` serial of its component."""
    non_empty = sketches.filter("n_shingles > 0")
    digest_cols = ["n_shingles", "low", "high"]
    duplicate_sets = (
        non_empty.groupBy(*digest_cols)
        .agg(F.min("serial").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    exact_edges = materialize(
        lookup_join(non_empty, duplicate_sets, digest_cols, "inner")
        .filter("serial != b")
        .selectExpr("serial AS a", "b")
    )

    members = _find_candidate_buckets(
        filter_serials(non_empty, exact_edges.selectExpr("a AS serial"), keep=False)
    )
    components = connected_components(
        exact_edges.unionByName(_find_verified_edges(corpus, members, similarity))
    )
    return components.filter("node != component").selectExpr(
        "node AS serial", "component AS first"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-member buckets, with the bucket's size (``load``) and smallest serial (``leader``)."""
    members = sketches.select(
        "serial", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("load"), F.min("serial").alias("leader")
    )
    return materialize(
        lookup_join(members, bucket_stats.filter("load > 1"), ["bucket"], "inner")
    )


def _find_verified_edges(
    corpus: Corpus, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    neighbourhoods = connected_components(
        members.filter("serial != leader")
        .selectExpr("serial AS a", "leader AS b")
        .distinct()
    )
    effective_size = F.greatest(
        F.max("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)
    ).alias("fill")
    largest_bucket_leader = F.max(F.struct("load", "leader"))["leader"].alias("leader")
    smallest_bucket_leader = F.expr(
        "coalesce(min(IF(serial = leader, NULL, struct(load, leader))).leader, serial) AS nearest"
    )
    candidates = members.groupBy("serial").agg(
        effective_size,
        largest_bucket_leader,
        smallest_bucket_leader,
        F.sum("load").alias("pull"),
    )
    candidates = materialize(
        candidates.join(neighbourhoods.toDF("serial", "area"), "serial")
    )
    texts = materialize(
        filter_serials(corpus.texts, candidates).select("serial", "text")
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = lookup_join(
            assignments, texts, ["serial"], "inner", stored=True
        ).groupBy("tile")
        return materialize(
            tiles.applyInArrow(
                lambda tile: _find_tile_edges(similarity, tile), "a bigint, b bigint"
            )
        )

    blocked = _assign_blocks(
        candidates, ["area"], F.max(F.struct("pull", "serial"))["serial"].alias("hub")
    )
    assignments = blocked.selectExpr(
        "block AS tile", "explode(array(serial, hub, leader, nearest)) AS serial"
    ).distinct()
    edges = verify_tiles(assignments.withColumn("label", F.col("serial")))
    multi_block = blocked.filter("n_blocks > 1")
    if multi_block.count() == 0:
        return edges
    unresolved = _find_unresolved_members(
        multi_block, members, connected_components(edges)
    )
    return edges.unionByName(
        verify_tiles(
            _visits_across_blocks(_prune_hot_buckets(unresolved, texts, similarity))
        )
    )


def _assign_blocks(
    candidates: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Hash-partition each group's texts into ``n_blocks`` blocks, and add any per-group ``extra_aggs``."""
    groups = candidates.groupBy(*group_cols).agg(
        F.ceil(F.sum("fill") / BLOCK_SHINGLES).alias("n_blocks"), *extra_aggs
    )
    block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("serial"), "n_blocks"))
    return materialize(
        lookup_join(candidates, groups, group_cols, "inner").withColumn(
            "block", block_id
        )
    )


def _find_unresolved_members(
    crowded: DataFrame, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that still span multiple groups, with their ``label``, ``core`` and ``block``."""
    labelled = crowded.join(components.toDF("serial", "label"), "serial", "left")
    labelled = materialize(
        labelled.selectExpr(
            "serial", "area", "fill", "coalesce(label, serial) AS label"
        )
    )
    cores = (
        labelled.groupBy("label")
        .agg(F.sum("fill").alias("fill"))
        .filter(F.col("fill") > BLOCK_SHINGLES)
    )
    # Wrap the core id in a struct so that grouping and joining are null-safe for texts outside any core.
    labelled = lookup_join(
        labelled, cores.selectExpr("label", "label AS id"), ["label"]
    ).withColumn("core", F.struct("id"))
    blocked = _assign_blocks(labelled, ["area", "core"])

    labelled_members = members.join(blocked, "serial").select(
        "bucket", "serial", "n_shingles", "label", "block", "core"
    )
    return materialize(
        _filter_cross_group_keys(materialize(labelled_members), "bucket")
    )


def _filter_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs with more than one ``label``."""
    shared_keys = (
        df.groupBy(key)
        .agg(F.expr("min(label) < max(label) AS is_mixed"))
        .filter("is_mixed")
        .select(key)
    )
    return lookup_join(df, materialize(shared_keys), [key], "left_semi", stored=True)


def _prune_hot_buckets(
    placed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove texts from hot buckets where they cannot match a text from another group.

    Texts from different groups can only intersect on shingles that occur in multiple groups. All other
    shingles add only to the union, which gives an upper bound on similarity without a pairwise comparison.
    """
    blocks_per_core = placed.groupBy("bucket", "core").agg(
        F.count_distinct("block").alias("n")
    )
    fanout = F.expr("sum(n) - max(IF(core.id IS NULL, 0, n)) AS n_met")
    hot_buckets = materialize(
        blocks_per_core.groupBy("bucket")
        .agg(fanout)
        .filter(F.col("n_met") > BUSY_BLOCKS)
        .select("bucket")
    )
    if hot_buckets.count() == 0:
        return placed
    hot_members, other_members = (
        lookup_join(placed, hot_buckets, ["bucket"], how, stored=True)
        for how in ("left_semi", "left_anti")
    )

    labelled = materialize(
        texts.join(hot_members.select("serial", "label").distinct(), "serial")
    )
    shingle_sets = labelled.mapInArrow(
        partial(_extract_shingles, similarity),
        "serial bigint, label bigint, set array<bigint>",
    )
    shared_shingles = _filter_cross_group_keys(
        shingle_sets.select("serial", "label", F.explode("set").alias("shingle")),
        "shingle",
    )
    candidates = hot_members.join(
        shared_shingles.groupBy("serial").agg(F.count("*").alias("n_common")), "serial"
    )
    candidates = materialize(
        candidates.filter(f"100 * n_common >= {similarity.percent} * n_shingles")
    )

    min_unique_counts = candidates.groupBy("bucket").agg(
        F.expr("min(n_shingles - n_common) AS least_own")
    )
    can_match = f"100 * n_common >= {similarity.percent} * (n_shingles + least_own)"
    remaining = lookup_join(candidates, min_unique_counts, ["bucket"], "inner").filter(
        can_match
    )
    return materialize(other_members.unionByName(remaining.select(*placed.columns)))


def _visits_across_blocks(placed: DataFrame) -> DataFrame:
    """Assign texts to tiles. A ``tile`` is a pair of blocks that share a bucket and are not in the same core."""
    blocks = materialize(
        placed.selectExpr("bucket", "block AS other", "core AS other_core").distinct()
    )
    target_blocks = lookup_join(
        blocks,
        blocks.selectExpr("bucket", "other_core AS core").distinct(),
        ["bucket"],
        "inner",
    )
    assignments = lookup_join(
        placed,
        target_blocks.filter("core.id IS NULL OR core != other_core"),
        ["bucket", "core"],
        "inner",
    )
    tile_id = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    return materialize(assignments.select(tile_id, "serial", "label").distinct())


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's size, 128-bit digest (as two 64-bit halves) and LSH buckets."""
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.words)
        bands = mix64(
            shingle_sets.sketches(similarity.n_bands * similarity.band_bins)
        ).reshape(-1, similarity.band_bins)
        offsets = np.arange(len(batch) + 1) * similarity.n_bands
        yield pa.record_batch(
            {
                "serial": batch["serial"],
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "low": list_sums(shingle_sets.hashes, shingle_sets.bounds),
                "high": list_sums(mix64(shingle_sets.hashes), shingle_sets.bounds),
                "buckets": pa.ListArray.from_arrays(
                    offsets, bands.sum(axis=1).view(np.int64)
                ),
            }
        )


def _extract_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.words)
        shingle_lists = pa.ListArray.from_arrays(
            shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
        )
        yield batch.select(["serial", "label"]).append_column("set", shingle_lists)


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    shingle_sets = ShingleSets.of(tile["text"].combine_chunks(), similarity.words)
    pairs = np.array(
        list(shingle_sets.links(tile["label"].to_numpy(), similarity.percent)), np.int64
    ).reshape(-1, 2)
    a, b = tile["serial"].to_numpy()[pairs.T]
    return pa.table({"a": a, "b": b})
