"""Tests for exact deduplication, checked against an in-memory reference implementation."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.support import assert_matches_sql, get_data_dir, collect_sorted
from wrackline.definitions import load_sql_definition
from wrackline.llm import exact_copies, queries
from wrackline.llm.exact_copies import (
    DigestIndex,
    drop_exact_duplicates,
    deduplicate_against_history,
    group_exact_duplicates,
    sha256,
)
from wrackline.llm.perfect_hash import PerfectHash


def colliding(text: Column) -> Column:
    return sha256((F.length(text) % 2).cast("string"))


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal(n_keys):
    keys = np.zeros((n_keys, 4), np.uint64)
    keys[:, 3] = np.arange(n_keys)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert len(perfect_hash.bits) <= 3.5 * n_keys + 16


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.zeros((2, 4), np.uint64))


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_match_brute_force_despite_hash_collisions(
    spread_out, monkeypatch, digest
):
    monkeypatch.setattr(exact_copies, "SHARD_DIGESTS", 16)
    long_text = generate_text(0, 100_000)
    texts = [
        "Only Early",
        "only early",
        None,
        "É",
        "é",
        "a b",
        "a  b",
        long_text,
        long_text + "!",
    ]
    texts += ["hot" if i % 3 == 0 else generate_text(i % 70, 3) for i in range(200)] + [
        "",
        long_text,
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts, -20):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]
    result_df = group_exact_duplicates(
        documents(spread_out, enumerate(texts, -20)), digest
    )
    assert collect_sorted(result_df.drop("digest")) == sorted(expected)


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    docs = documents(spark, [(None, "a"), (3, "a"), (3, "a"), (3, "b"), (None, None)])
    expected = [
        (None, None, 1, True),
        (None, 3, 3, False),
        (3, 3, 1, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
    ]
    assert collect_sorted(group_exact_duplicates(docs).drop("digest")) == expected
    assert collect_sorted(drop_exact_duplicates(docs)) == collect_sorted(
        documents(spark, [(3, "a"), (3, "b"), (None, None)])
    )
    assert group_exact_duplicates(documents(spark, [])).collect() == []


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    history_df = documents(spark, [(1, "Seen"), (2, "also seen"), (3, "edited since")])
    DigestIndex.of(history_df).shards.write.parquet(str(tmp_path / "index"))
    index = DigestIndex(spark.read.parquet(str(tmp_path / "index")))
    history_df = history_df.replace("edited since", "something else", "text")
    batch_df = documents(
        spark, [(1, "new"), (2, "SEEN"), (3, "NEW"), (4, "edited since")]
    )
    assert collect_sorted(
        deduplicate_against_history(batch_df, history_df, index).select("doc_id")
    ) == [(3,), (4,)]


def test_query_matches_sql_definition(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copy_groups(spark, data_dir),
        data_dir,
        load_sql_definition("exact_copy_groups"),
    )
