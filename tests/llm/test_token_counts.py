"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted
from wrackline.functions.literals import typed_literal
from wrackline.llm import token_counts
from wrackline.llm.token_counts import EDITS_TYPE, SegmentTree, count_tokens
from wrackline.llm.vocabulary import PRE_TOKEN_PATTERN

# Fragments whose pre-tokenization depends on the adjacent text.
TEXT_FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "12",
    ".",
    "é",
    "海",
    "。",
    "\xa0",
    "\x1c",
    "🌊",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def edits_literal(*edits: tuple):
    return typed_literal(
        [edit and dict(zip(("start", "end", "replacement"), edit)) for edit in edits],
        EDITS_TYPE,
    )


@settings(deadline=None, max_examples=300)
@given(
    TEXTS,
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 30), TEXTS), max_size=6),
    st.integers(1, 9),
)
def test_segment_tree_counts_are_exact_after_arbitrary_edits(
    vocabulary, text, edits, segment_chars
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "SEGMENT_CHARS", segment_chars)
        tree, edited = SegmentTree.over([]), ""
        for start_fraction, n_removed, replacement in [(0, 0, text), *edits]:
            start = round(start_fraction * len(edited))
            end = min(start + n_removed, len(edited))
            edited = edited[:start] + replacement + edited[end:]
            tree.edit(start, end, edited, vocabulary)
            assert (tree.chars[1], tree.tokens[1]) == (
                len(edited),
                vocabulary.count(edited),
            )


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, 1_024, 1_025, 1_026, 3_000]), TEXTS)
def test_pre_tokenization_matches_gpt2_pattern(prefix, n_spaces, suffix):
    text = prefix + " " * n_spaces + suffix
    gpt2_pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    assert regex.findall(PRE_TOKEN_PATTERN, text) == regex.findall(gpt2_pattern, text)


def test_counts_very_long_pre_tokens(vocabulary):
    spaces = " " * 1_200_000
    assert vocabulary.count(f"{spaces}x{spaces}") == 2 * len(spaces)
    assert vocabulary.count("a" * 1_200_000) == 300_000


def test_persisted_trees_limit_reencoding_to_edited_segments(
    spark, vocabulary, tmp_path
):
    text = generate_text(1, 100_000)
    count_tokens(documents(spark, [(1, text)]), vocabulary=vocabulary).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    row = count_tokens(
        stored_df,
        edits_literal((5_000, 5_020, "new"), (0, 0, "🌊")),
        F.col("token_tree"),
        vocabulary,
    ).first()
    assert row.text == f"🌊{text[:5_000]}new{text[5_020:]}"
    assert (row.n_tokens_before, row.n_tokens) == (
        vocabulary.count(text),
        vocabulary.count(row.text),
    )
    assert row.n_chars_reencoded < 1_000 and row.serial == "untouched"

    doubled_tree = F.col("token_tree").withField(
        "tokens", F.transform("token_tree.tokens", lambda count: 2 * count)
    )
    assert (
        count_tokens(stored_df, trees=doubled_tree, vocabulary=vocabulary)
        .first()
        .n_tokens
        == 2 * row.n_tokens_before
    )
    replaced_df = stored_df.withColumn("text", F.lit("one two"))
    assert (
        count_tokens(replaced_df, trees=doubled_tree, vocabulary=vocabulary)
        .first()
        .n_tokens
        == 2
    )


def test_handles_edge_case_rows_and_invalid_edits(spark, vocabulary):
    docs = documents(
        spark, [(None, None), (1, ""), (2, "<|endoftext|>"), (2, "<|endoftext|>")]
    )
    invalid_edits = edits_literal(
        None, (None, 1, "skipped"), (-5, 2, None), (999, 3, " end")
    )
    actual = collect_sorted(
        count_tokens(docs, invalid_edits, vocabulary=vocabulary).select(
            "text", "n_tokens_before", "n_tokens"
        )
    )
    assert actual == [(" end", 0, 1)] * 2 + [("endoftext|> end", 7, 6)] * 2
    assert count_tokens(documents(spark, []), vocabulary=vocabulary).collect() == []
