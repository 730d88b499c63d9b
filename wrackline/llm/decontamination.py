"""Benchmark decontamination: detect documents that contain benchmark passages, even with word substitutions.

Documents are joined to benchmark items on spaced seeds, and each candidate pair is verified word by word
around its seed matches. A size-bounded Bloom filter drops nearly all document seeds before the join.
A benchmark that exceeds the filter's capacity only raises its false positive rate.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.llm.arrays import find_parent_indices
from wrackline.llm.corpus import Corpus, filter_serials
from wrackline.llm.seeds import OverlapRule, SeedIndex
from wrackline.llm.spans import SPAN_LIST_TYPE, total_length
from wrackline.llm.texts import (
    ALPHANUMERIC,
    Words,
    normalize_texts,
    split_batches,
    sanitize_text,
)
from wrackline.operators.frames import union_all
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 64
# Each right shift of a seed gives one of its bit positions in the Bloom filter.
_PROBE_SHIFTS = (0, 12, 24, 36)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the document's word ``spans`` for each overlapping document-item pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. In both inputs, null or empty texts never
    match, rows with null or duplicate ids are processed normally, and other columns are ignored.
    If either input is empty, the result is empty.
    """
    corpus = Corpus(documents)
    return corpus.serials_to_ids(
        _find_corpus_overlaps(corpus, benchmark, rule).withColumnRenamed(
            "serial", "doc_id"
        ),
        "doc_id",
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Aggregate :func:`find_overlaps` to one row per document, including uncontaminated documents.

    The output columns are ``doc_id``, ``contaminated``, ``n_items`` and ``n_leaked_words``, the
    maximum number of words that overlap with any single item.
    """
    corpus = Corpus(documents)
    overlaps = _find_corpus_overlaps(corpus, benchmark, rule)
    overlap_stats = overlaps.groupBy("serial").agg(
        F.count("*").alias("n_items"), F.max(total_length("spans")).alias("n_words")
    )
    return corpus.texts.join(overlap_stats, "serial", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(n_words, 0) AS n_leaked_words",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by :func:`find_overlaps`, preserving all columns."""
    corpus = Corpus(documents)
    return corpus.without(_find_corpus_overlaps(corpus, benchmark, rule))


def _find_corpus_overlaps(
    corpus: Corpus, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = Corpus(benchmark, "item_id")
    item_seeds = materialize(
        _seeds(items.texts, rule).withColumnRenamed("serial", "item")
    )
    doc_seeds = materialize(_seeds(corpus.texts, rule, _build_bloom_filter(item_seeds)))
    pairs = materialize(
        lookup_join(doc_seeds, item_seeds, ["seed"], "inner", stored=True)
        .select("serial", "item")
        .distinct()
    )

    # Shuffle each candidate document's text only once, followed by the texts of all its candidate items.
    candidate_docs = filter_serials(corpus.texts, pairs).select("serial", "text")
    candidate_items = lookup_join(
        pairs, items.texts.selectExpr("serial AS item", "text"), ["item"], "inner"
    )
    candidates = (
        union_all([candidate_docs, candidate_items])
        .withColumn("text", sanitize_text("text"))
        .repartition("serial")
    )
    schema = f"serial bigint, item_id bigint, spans {SPAN_LIST_TYPE}"
    overlaps = materialize(
        candidates.sortWithinPartitions("serial", "item").mapInArrow(
            partial(_verify_candidates, rule), schema
        )
    )
    return items.serials_to_ids(overlaps, "item_id")


def _seeds(
    texts: DataFrame, rule: OverlapRule, bloom: np.ndarray | None = None
) -> DataFrame:
    """Return the distinct seeds of each text, optionally prefiltered by a Bloom filter."""
    sanitized = texts.select("serial", sanitize_text("text").alias("text"))
    return sanitized.mapInArrow(
        partial(_hash_seeds, rule, bloom), "serial bigint, seed bigint"
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_bits = min(_FILTER_BITS_PER_SEED << seeds.count().bit_length(), MAX_FILTER_BITS)
    probes = F.array(
        *[
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    bits = seeds.select(F.explode(probes).alias("bit"))
    words = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(1L << int(bit & 63))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = seeds[indices] >> shift & (64 * len(bloom) - 1)
        indices = indices[(bloom[bits >> 6] >> (bits & 63) & 1) == 1]
    return indices


def _hash_seeds(
    rule: OverlapRule, bloom: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(normalize_texts(batch["text"]), ALPHANUMERIC)
        for length, seeds in rule.seeds(words.hashes()):
            seeds = seeds.view(np.int64)
            starts = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(bloom, seeds)
            )
            row_indices = find_parent_indices(words.bounds, starts)
            seed_table = pa.table(
                {"serial": batch["serial"].take(row_indices), "seed": seeds[starts]}
            )
            seed_table = seed_table.filter(
                starts + length <= words.bounds[row_indices + 1]
            )
            yield from seed_table.group_by(
                seed_table.column_names, use_threads=False
            ).aggregate([]).to_batches()


def _verify_candidates(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    schema = pa.schema(
        {"serial": pa.int64(), "item": pa.int64(), "spans": pa.list_(span_type)}
    )
    for batch in split_batches(batches):
        words = Words.of(normalize_texts(batch["text"]), ALPHANUMERIC)
        matches = []
        for row, hashes in zip(
            batch.drop_columns("text").to_pylist(),
            np.split(words.hashes(), words.bounds[1:-1]),
        ):
            if row["item"] is None:
                seed_index = SeedIndex(hashes, rule)
            elif spans := seed_index.overlaps(hashes):
                matches.append(row | {"spans": spans})
        yield pa.RecordBatch.from_pylist(matches, schema)
