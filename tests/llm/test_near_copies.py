"""Tests that check sketches against their definition and near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_text, substitute_words
from tests.support import assert_matches_sql, get_data_dir, create_df, collect_sorted
from wrackline.definitions import load_sql_definition
from wrackline.llm import near_copies, queries
from wrackline.llm.arrays import mix64
from wrackline.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from wrackline.llm.sketches import ShingleSets


def numbers(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    )


@pytest.fixture
def n_visits(monkeypatch) -> list[int]:
    """Set the block size to 16 texts and record the number of cross-block (text, block) comparisons per call."""
    original_fn = near_copies._visits_across_blocks
    counts = []

    def record_visit_count(assignments_df):
        visits_df = original_fn(assignments_df)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_copies, "_visits_across_blocks", record_visit_count)
    return counts


def test_sketches_match_minimum_hashes_over_all_rounds():
    shingle_sets = ShingleSets.of(
        pa.array([numbers(0, size) for size in (1, 2, 30, 40_000)]), 1
    )
    n_bins = 8
    for sketch, shingles in zip(
        shingle_sets.sketches(n_bins),
        np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1]),
    ):
        expected = [2**64] * n_bins
        for round_idx in range(2 * n_bins):
            for hash_value in mix64(shingles ^ mix64(np.array([round_idx]))).tolist():
                bin_idx = (
                    hash_value % 2**32 * n_bins >> 32
                    if round_idx < n_bins
                    else round_idx - n_bins
                )
                expected[bin_idx] = min(
                    expected[bin_idx], round_idx << 48 | hash_value >> 16
                )
        assert sketch.tolist() == expected


@pytest.mark.parametrize("size", [5, 50, 1_000])
def test_bin_and_band_collision_rates_follow_jaccard_similarity(size):
    texts = [
        numbers(start, start + length)
        for start in range(0, 300 * size, size)
        for length in (size, size * 4 // 5)
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(200)
    matches = sketches[::2] == sketches[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.mean(axis=1).std() <= 1.1 * (0.8 * 0.2 / 200) ** 0.5
    assert matches.reshape(-1, 5).all(axis=1).mean() == pytest.approx(0.8**5, abs=0.02)


@pytest.mark.parametrize("block_texts", [1 << 10, 8], ids=["one block", "many blocks"])
def test_groups_match_brute_force(spread_out, monkeypatch, block_texts):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    rng = Random(1)
    template = generate_text(1, 120)
    long_text = generate_text(2, 80_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "Two Words",
        "two\twords",
        "É",
        "é",
        long_text,
        long_text + " more",
        "x " * 50,
        "x " * 9,
    ]
    # A pair exactly at the threshold, a pair just below it, and a transitive chain whose ends share no shingles.
    texts += [numbers(0, 103), numbers(0, 83), numbers(200, 303), numbers(200, 282)]
    texts += [numbers(start, start + 103) for start in range(1_000, 1_300, 10)]
    texts += [
        substitute_words(template, rng.sample(range(120), rng.randint(1, 4)), suffix)
        for suffix in range(90)
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(texts) + 60), texts + [texts[-1]] * 60)
    )
    assert collect_sorted(
        group_near_duplicates(documents(spread_out, rows), SimilarityConfig(words=4))
    ) == brute_force_near_duplicates(rows, 4)


def test_similarity_counts_rare_and_frequent_shingles_in_large_block():
    # Texts 2n and 2n + 1 share 6 words with all texts and 2 with each other: Jaccard 8/10, or 8/11 if n is odd.
    texts = [
        f"a b c d e f g{i // 2} h{i // 2} {i} {-i if i % 4 == 3 else ''}"
        for i in range(400)
    ]
    edges = ShingleSets.of(pa.array(texts), 1).links(np.arange(400), 80)
    assert list(edges) == [(i + 1, i) for i in range(0, 400, 4)]


def test_similar_sets_yield_spanning_tree_instead_of_all_pairs():
    shingle_sets = ShingleSets.of(
        pa.array([f"{numbers(0, 100)} end{i}" for i in range(300)]), 5
    )
    assert len(list(shingle_sets.links(np.arange(300), 80))) == 299


def test_large_groups_connected_by_buckets_avoid_all_pairs_block_comparison(
    spark, n_visits
):
    # Two groups of 400, connected by a chain of texts that share LSH buckets but are below the similarity threshold.
    group_texts = [
        f"{numbers(start, start + 100)} end{i}"
        for start in (0, 120)
        for i in range(400)
    ]
    rows = list(
        enumerate(
            group_texts + [numbers(start, start + 100) for start in range(15, 120, 15)]
        )
    )
    retained_ids = sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    )
    assert retained_ids == [0, 400, *range(800, 807)]
    assert 0 < sum(n_visits) < 2 * len(rows)


def test_texts_sharing_only_boilerplate_avoid_all_pairs_block_comparison(
    spark, n_visits
):
    texts = [
        f"{numbers(0, 100)} {generate_text(seed, 18 + seed % 20)}"
        for seed in range(600)
    ]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[::6]]))
    assert collect_sorted(
        group_near_duplicates(documents(spark, rows))
    ) == brute_force_near_duplicates(rows, 5)
    # Checking every text against all 44 blocks would take over 30,000 (text, block) comparisons.
    assert n_visits and sum(n_visits) < 2 * len(rows)


def test_hot_bucket_pruning_keeps_candidates_that_can_reach_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(near_copies, "BUSY_BLOCKS", 0)
    # Each bucket has two texts with 80 shared words plus this many unique words. The last pair is already grouped.
    unique_word_counts = [(10, 10), (0, 20), (11, 11), (0, 21), (0, 0)]
    texts = []
    members = []
    for bucket, pair in enumerate(unique_word_counts):
        for serial, n_unique in enumerate(pair, 2 * bucket):
            unique_text = numbers(1_000 * (serial + 1), 1_000 * (serial + 1) + n_unique)
            texts.append(
                (serial, f"{numbers(100 * bucket, 100 * bucket + 80)} {unique_text}")
            )
            members.append((bucket, serial, 80 + n_unique, min(serial, 8), serial))
    assignments_df = create_df(
        spark,
        "bucket bigint, serial bigint, n_shingles bigint, label bigint, block bigint",
        members,
    )
    assignments_df = assignments_df.selectExpr(
        "*", "struct(bigint(NULL) AS id) AS core"
    )
    texts = create_df(spark, "serial bigint, text string", texts)
    candidates_df = near_copies._prune_hot_buckets(
        assignments_df, texts, SimilarityConfig(words=1)
    )
    assert sorted(row.serial for row in candidates_df.collect()) == [0, 1, 2, 3, 6]


def test_keeps_one_row_per_group_despite_null_or_duplicate_ids(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (None, text + " more"),
            (3, text),
            (3, text),
            (None, "alone"),
            (3, None),
            (3, None),
        ],
    )
    expected_df = documents(spark, [(3, text), (None, "alone"), (3, None), (3, None)])
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(expected_df)
    assert collect_sorted(group_near_duplicates(docs).filter("doc_id IS NULL")) == [
        (None, 1, None, True),
        (None, 97, 3, False),
    ]
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.near_copy_groups(spark, data_dir),
        data_dir,
        load_sql_definition("near_copy_groups"),
    )
