"""Exact deduplication using a minimal perfect hash index of previously seen digests.

The index is a table of shards. Each has a perfect hash function and slots that store the full digest and
the serial of its ``winner``, the canonical document to keep. Digests are looked up by slot; those missing
from the index are grouped separately. Every candidate duplicate is verified byte for byte against its
canonical document, and only the texts needed for that comparison are shuffled.

Texts are equal if they are identical after ASCII lowercasing. Null text is treated as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.llm.corpus import Corpus, filter_serials
from wrackline.llm.perfect_hash import PerfectHash
from wrackline.llm.texts import ascii_lower, flatten_to_bytes
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

SHARD_DIGESTS = 1 << 14
_DIGEST_WORDS = 4


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Index from digest to canonical document. ``shards`` is a regular table that can be saved and reloaded."""

    shards: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> DigestIndex:
        """Build an index of historical documents for :func:`deduplicate_against_history`."""
        return cls.of_digests(
            _compute_digests(Corpus(history, missing_first=True), sha256)
        )

    @classmethod
    def of_digests(cls, digests: DataFrame) -> DigestIndex:
        """Build an index that maps each ``digest`` to its largest ``serial``."""
        n_shards = math.ceil(digests.count() / SHARD_DIGESTS) or 1
        canonical = (
            digests.groupBy("digest")
            .agg(F.max("serial").alias("winner"))
            .select("*", _shard_id(n_shards))
        )
        schema = "shard bigint, bits binary, sizes array<bigint>, digests binary, winners binary"
        shards = canonical.groupBy("shard").applyInArrow(_build_shard, schema)
        return cls(materialize(shards.withColumn("n_shards", F.lit(n_shards))))

    def members(self, digests: DataFrame) -> DataFrame:
        """Look up the ``winner`` of each distinct ``digest``, omitting digests that are not in the index."""
        n_shards = self.shards.agg(F.max("n_shards")).first()[0] or 1
        queries = digests.select("digest", _shard_id(n_shards)).groupBy("shard")
        return queries.cogroup(self.shards.groupBy("shard")).applyInArrow(
            _probe_shard, "digest binary, winner bigint"
        )


def group_exact_duplicates(
    documents: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and its text ``digest``.

    The document with the largest id in each duplicate group is kept, so the upper half of the ids
    serves as the history from which the index is built. Null ids have the lowest priority, and exactly
    one of any rows with the same id and text is kept. Other columns are ignored, and empty input gives
    empty output. The result is exact for any 32-byte ``digest`` function, even with hash collisions.
    """
    corpus = Corpus(documents, missing_first=True)
    digests = _compute_digests(corpus, digest)
    duplicates = _find_duplicates(corpus, digests)
    group_sizes = duplicates.groupBy("winner").agg(
        (F.count("*") + 1).alias("group_size")
    )
    assigned = digests.join(duplicates, "serial", "left").withColumn(
        "winner", F.coalesce("winner", "serial")
    )
    groups = lookup_join(assigned, group_sizes, ["winner"]).selectExpr(
        "doc_id",
        "winner AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "serial = winner AS kept",
        "digest",
    )
    return corpus.serials_to_ids(groups, "keep_id")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`group_exact_duplicates`, preserving all columns."""
    corpus = Corpus(documents, missing_first=True)
    return corpus.without(_find_duplicates(corpus, _compute_digests(corpus, sha256)))


def deduplicate_against_history(
    documents: DataFrame, history: DataFrame, index: DigestIndex
) -> DataFrame:
    """Drop exact duplicates within a new batch and against ``history``, from which ``index`` must be built."""
    corpus = Corpus(documents, missing_first=True)
    history_corpus = Corpus(history, missing_first=True)
    digests = _compute_digests(corpus, sha256)
    candidates = materialize(
        lookup_join(
            digests,
            index.members(digests.select("digest").distinct()),
            ["digest"],
            "inner",
        )
    )
    canonical_texts = _get_normalized_texts(
        history_corpus, candidates.selectExpr("winner AS serial")
    )
    return drop_exact_duplicates(
        corpus.without(
            _verify_duplicates(
                candidates, _get_normalized_texts(corpus, candidates), canonical_texts
            ).filter("is_equal")
        )
    )


def _compute_digests(corpus: Corpus, digest: Callable[[Column], Column]) -> DataFrame:
    return materialize(
        corpus.texts.select(
            "serial", "doc_id", digest(ascii_lower("text")).alias("digest")
        )
    )


def _find_duplicates(corpus: Corpus, digests: DataFrame) -> DataFrame:
    """Return the ``serial`` and ``winner`` of every duplicate to drop."""
    median_serial = digests.agg(F.approx_percentile("serial", 0.5)).first()[0]
    index = DigestIndex.of_digests(
        digests.filter(F.col("serial") >= F.lit(median_serial))
    )
    groups = digests.groupBy("digest").agg(
        F.max("serial").alias("largest"), F.min("serial").alias("smallest")
    )
    groups = groups.join(index.members(groups), "digest", "left").withColumn(
        "winner", F.coalesce("winner", "largest")
    )
    candidates = lookup_join(
        digests,
        groups.filter("smallest < winner").select("digest", "winner"),
        ["digest"],
        "inner",
    )
    candidates = materialize(
        candidates.filter("serial != winner").select("serial", "winner")
    )

    texts = _get_normalized_texts(
        corpus, candidates.selectExpr("explode(array(serial, winner)) AS serial")
    )
    compared = materialize(_verify_duplicates(candidates, texts, texts))
    duplicates = compared.filter("is_equal").drop("is_equal")
    collisions = compared.filter("NOT is_equal")
    if collisions.count() == 0:
        return duplicates
    # Hash collision: these texts share a digest with a different text, so group them by their full content.
    colliding_texts = texts.join(collisions, "serial", "left_semi")
    regrouped = lookup_join(
        colliding_texts,
        colliding_texts.groupBy("text").agg(F.max("serial").alias("winner")),
        ["text"],
    )
    return materialize(
        duplicates.unionByName(regrouped.filter("serial != winner").drop("text"))
    )


def _get_normalized_texts(corpus: Corpus, serials: DataFrame) -> DataFrame:
    return materialize(
        filter_serials(corpus.texts, serials).select(
            "serial", ascii_lower("text").alias("text")
        )
    )


def _verify_duplicates(
    candidates: DataFrame, texts: DataFrame, canonical_texts: DataFrame
) -> DataFrame:
    """Compare the text of each ``serial`` with that of its ``winner`` and return the result as ``is_equal``."""
    canonical_texts = canonical_texts.selectExpr(
        "serial AS winner", "text AS winner_text"
    )
    pairs = lookup_join(
        candidates.join(texts, "serial"),
        canonical_texts,
        ["winner"],
        "inner",
        stored=True,
        same_keys=candidates,
    )
    return pairs.selectExpr("serial", "winner", "text = winner_text AS is_equal")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        flatten_to_bytes(digests.combine_chunks())[0], np.uint64
    ).reshape(-1, _DIGEST_WORDS)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _digests_to_keys(rows["digest"])
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    shard = {
        "shard": rows["shard"][0].as_py(),
        "bits": np.packbits(perfect_hash.bits).tobytes(),
        "sizes": perfect_hash.sizes,
        "digests": keys[slot_order].tobytes(),
        "winners": rows["winner"].to_numpy()[slot_order].tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_shard(asked: pa.Table, stored: pa.Table) -> pa.Table:
    is_member = np.zeros(len(asked), bool)
    canonical_serials = np.zeros(len(asked), np.int64)
    if len(asked) and len(stored):
        keys, (shard,) = _digests_to_keys(asked["digest"]), stored.to_pylist()
        perfect_hash = PerfectHash(
            np.unpackbits(np.frombuffer(shard["bits"], np.uint8)).view(bool),
            shard["sizes"],
        )
        slots = perfect_hash.slots(keys)
        is_member = (_digests_to_keys(stored["digests"])[slots] == keys).all(axis=1)
        canonical_serials = np.frombuffer(shard["winners"], np.int64)[slots]
    return pa.table({"digest": asked["digest"], "winner": canonical_serials}).filter(
        is_member
    )
