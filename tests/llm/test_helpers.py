"""Tests for word splitting, hashing, spans, packed shuffle blocks and document serial numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from tests.support import create_df, get_physical_plan, collect_sorted
from wrackline.llm.arrays import RollingHash
from wrackline.llm.corpus import Corpus
from wrackline.llm.shards import pack_blocks, unpack_blocks
from wrackline.llm.spans import Spans
from wrackline.llm.texts import Words

INT64 = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.text("aaaab\0é \n\x1f\xa0", max_size=60), min_size=1))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == sum(expected, []) and list(np.diff(words.bounds)) == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 5))
def test_rolling_hash_matches_polynomial_definition(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(value * 3**power for power, value in enumerate(window, 1)) % 2**64
        for window in windows
    ]
    assert (
        RollingHash(np.array(values, np.uint64), 3).everywhere(width).tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-(2**63), 0, 7]), st.integers(0, 30), st.integers(1, 6)
        )
    )
)
def test_merged_spans_preserve_coverage_and_are_not_adjacent(rows):
    owner, start, length = np.array(rows, np.int64).reshape(-1, 3).T
    merged = list(zip(*Spans(owner, start, start + length).merged()))
    covered = {
        (owner, pos)
        for owner, start, length in rows
        for pos in range(start, start + length)
    }
    assert [
        (owner, pos) for owner, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not covered & {(owner, end) for owner, _, end in merged}


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), INT64, st.binary(max_size=9))),
    st.sampled_from([1, 300]),
    st.booleans(),
)
def test_packed_records_round_trip_with_one_shard_per_key(rows, repeats, has_text):
    rows = [row[: 2 + has_text] for row in rows] * repeats
    schema = pa.schema(
        [("route", pa.int64()), ("number", pa.int64()), ("text", pa.large_binary())][
            : 2 + has_text
        ]
    )
    batch = pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    blocks = pack_blocks(batch, batch["route"].to_numpy(), 3)
    assert set(blocks["is_compressed"].to_pylist()) <= {repeats > 1}
    assert sorted(
        tuple(row.values())
        for part in unpack_blocks([blocks], schema)
        for row in part.to_pylist()
    ) == sorted(rows)
    shards = unpack_blocks([blocks.slice(i, 1) for i in range(len(blocks))], schema)
    assert sum(len(shard["route"].unique()) for shard in shards) == len(
        {row[0] for row in rows}
    )


def test_serials_are_unique_and_ordered_despite_null_or_duplicate_ids(spark):
    corpus = Corpus(
        documents(spark, [(None, "x"), (5, None), (5, "y"), (5, "y"), (-2, "z")])
    )
    actual = collect_sorted(corpus.texts.select("serial", "doc_id"))
    assert actual == [(1, -2), (2, 5), (3, 5), (4, 5), (5, None)]


def test_dropping_few_documents_avoids_shuffle_when_broadcast_is_enabled(
    spark, spread_out
):
    for session, expect_shuffle in ((spark, False), (spread_out, True)):
        corpus = Corpus(
            create_df(
                session,
                "doc_id int, text string",
                [(doc_id, "x") for doc_id in range(-70, 70)],
            )
        )
        filtered_df = corpus.without(
            create_df(session, "serial bigint", [(-65,), (-1,), (63,), (63,), (900,)])
        )
        assert collect_sorted(filtered_df) == [
            (doc_id, "x") for doc_id in range(-70, 70) if doc_id not in (-65, -1, 63)
        ]
        assert ("hashpartitioning" in get_physical_plan(filtered_df)) == expect_shuffle


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="need a column doc_id"):
        Corpus(create_df(spark, "text string", []))
