"""Test word-window and byte-level substring deduplication against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import compress, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, generate_repetitive_corpus
from tests.support import assert_matches_sql, get_data_dir, sort_rows, collect_sorted
from wrackline.definitions import load_sql_definition
from wrackline.llm import queries, repeated_bytes
from wrackline.llm.anchors import ShardRouter
from wrackline.llm.corpus import Corpus
from wrackline.llm.repeated_bytes import (
    extend_index,
    plan_routing,
    remove_repeated_bytes,
)
from wrackline.llm.repeated_windows import remove_repeated_windows
from wrackline.llm.suffix_levels import LeveledSuffixIndex
from wrackline.sources.store import Snapshot
from wrackline.sources.tables import read_with_inferred_schema


def compute_keep_masks(
    sequences: Iterable[Sequence], window_size: int
) -> Iterator[list[bool]]:
    seen = set()
    for sequence in sequences:
        keep_mask = [True] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            if sequence[start : start + window_size] in seen:
                keep_mask[start : start + window_size] = [False] * window_size
            seen.add(sequence[start : start + window_size])
        yield keep_mask


def get_removed_spans(keep_mask: list[bool]) -> list[tuple]:
    runs = [
        list(offsets)
        for is_kept, offsets in groupby(range(len(keep_mask)), keep_mask.__getitem__)
        if not is_kept
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def expected_byte_results(rows: list[tuple], match_bytes: int = 100) -> dict:
    texts = [(text or "").encode() for _, text in rows]
    return {
        doc_id: (
            bytes(compress(text, keep_mask)),
            len(text),
            keep_mask.count(False),
            get_removed_spans(keep_mask),
        )
        for (doc_id, _), text, keep_mask in zip(
            rows, texts, compute_keep_masks(texts, match_bytes)
        )
    }


def collect_byte_results(df) -> dict:
    return {
        row.doc_id: (row.kept_bytes, row.n_bytes, row.n_removed, row.spans)
        for row in df.collect()
    }


@pytest.mark.parametrize("window", [20, 3])
def test_window_dedup_matches_brute_force(spread_out, window):
    rows = generate_repetitive_corpus()
    words_by_doc = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in sorted(rows)
    }
    expected = {
        doc_id: (
            list(compress(words, keep_mask)),
            len(words),
            keep_mask.count(False),
            get_removed_spans(keep_mask),
        )
        for (doc_id, words), keep_mask in zip(
            words_by_doc.items(), compute_keep_masks(words_by_doc.values(), window)
        )
    }
    result = remove_repeated_windows(
        documents(spread_out, rows), window, shard_bytes=60_000
    ).collect()
    assert {
        doc_id: (text.encode().split(), *stats) for doc_id, text, *stats in result
    } == expected


def test_preserves_whitespace_around_removed_words(spark):
    result = remove_repeated_windows(
        documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc\ny ")]), window=3
    )
    assert collect_sorted(result.select("doc_id", "text")) == [
        (1, "a b c"),
        (2, " x\n\n\ny "),
    ]


@pytest.mark.parametrize(
    ("match_bytes", "shard_bytes"), [(100, 60_000), (100, 2_500), (17, 200_000)]
)
def test_byte_dedup_matches_brute_force(
    spread_out, monkeypatch, match_bytes, shard_bytes
):
    monkeypatch.setattr(repeated_bytes, "BATCH_BYTES", 1)
    rows = generate_repetitive_corpus()
    result = remove_repeated_bytes(
        documents(spread_out, rows), match_bytes, shard_bytes
    )
    assert collect_byte_results(result) == expected_byte_results(
        sorted(rows), match_bytes
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=6),
    st.integers(1, 9),
    st.randoms(),
)
def test_suffix_index_finds_all_repeats_regardless_of_batch_order(
    texts, match_bytes, rng
):
    router = ShardRouter(match_bytes, n_shards=1)
    segment_batches = router.stretches(
        [pa.record_batch({"serial": range(len(texts)), "text": texts})]
    )
    batches = [
        segments.slice(start, 7)
        for segments in segment_batches
        for start in range(0, len(segments), 7)
    ]
    index, removed = LeveledSuffixIndex(router), set()
    for batch in rng.sample(batches, len(batches)):
        removed |= {
            (doc_serial, offset)
            for doc_serial, start, end in zip(*index.add(batch))
            for offset in range(start, end)
        }
        size_classes = [len(level.entries).bit_length() for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
        assert all(
            list(level.entries["suffix"]) == sorted(level.entries["suffix"])
            for level in index.levels
        )
    expected = enumerate(compute_keep_masks(texts, match_bytes))
    assert removed == {
        (doc_serial, offset)
        for doc_serial, keep_mask in expected
        for offset, is_kept in enumerate(keep_mask)
        if not is_kept
    }


def test_frequent_phrase_in_distinct_contexts_is_distributed_across_shards(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 12)} {generate_text(0, 9)} {generate_text(1_000 + doc_id, 12)}",
        )
        for doc_id in range(1, 400)
    ]
    texts = Corpus(documents(spark, rows)).texts

    def max_route_size(router: ShardRouter) -> int:
        segment_batches = router.stretches(texts.toArrow().to_batches())
        distinct_segments = {
            (row["route"], row["text"])
            for batch in segment_batches
            for row in batch.to_pylist()
        }
        return max(Counter(route for route, _ in distinct_segments).values())

    assert (
        max_route_size(plan_routing(texts, shard_bytes=2_500))
        < 64
        < 300
        < max_route_size(ShardRouter(100, 8))
    )


def test_persisted_index_updates_incrementally_and_rewrites_only_merged_levels(
    spark, tmp_path
):
    rows = sorted(generate_repetitive_corpus(), key=lambda row: -len(row[1] or ""))
    batches = [rows[:1], rows[1:60], [], rows[60:110], rows[110:]]
    actual = {}
    for batch in batches:
        actual |= collect_byte_results(
            extend_index(
                documents(spark, batch), str(tmp_path), ShardRouter(100, n_shards=2)
            )
        )
    assert actual == expected_byte_results(
        [row for batch in batches for row in sorted(batch)]
    )

    index = Snapshot(spark, str(tmp_path))
    levels_df, retired_df = (
        index.read(name).select("shard", "level") for name in ("levels", "retired")
    )
    oldest_level = min(level for _, level in collect_sorted(levels_df))
    assert collect_sorted(retired_df) and oldest_level not in {
        level for _, level in collect_sorted(retired_df)
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_duplicate_rows_count_as_repeats_and_null_ids_sort_last(spark, remove):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    result = remove(
        documents(
            spark, [(None, first), (4, first), (4, first), (4, second), (None, None)]
        )
    )
    expected = [(None, ""), (4, first), (4, ""), (4, second), (None, "")]
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(expected)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_handles_empty_input_and_rejects_zero_match_length(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        remove(documents(spark, []), 0)


def test_window_dedup_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result = queries.repeated_window_removal(spark, data_dir)
    assert_matches_sql(result, data_dir, load_sql_definition("repeated_window_removal"))


def test_byte_dedup_job_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    expected = expected_byte_results(
        collect_sorted(
            read_with_inferred_schema(spark, data_dir, "documents").select(
                "doc_id", "text"
            )
        )
    )
    assert collect_sorted(queries.repeated_byte_removal(spark, data_dir)) == [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (kept_bytes, n_bytes, n_removed, spans) in expected.items()
    ]
