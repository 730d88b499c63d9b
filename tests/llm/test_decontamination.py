"""Tests for decontamination, checking spaced-seed matching against brute-force window comparison."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, substitute_words
from tests.support import collect_sorted
from wrackline.llm import decontamination
from wrackline.llm.arrays import mix64
from wrackline.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from wrackline.llm.seeds import OverlapRule, SeedIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 40)
SHORT = generate_text(2, 7)
BENCHMARK = [(1, QUESTION), (2, SHORT), (3, "too short to tell"), (4, None), (5, "")]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1), max_size=45),
    st.lists(st.integers(0, 2), min_size=13, max_size=25),
)
def test_seed_index_finds_all_windows_within_three_substitutions(
    doc_tokens, item_tokens
):
    expected = {
        pos
        for start in range(len(doc_tokens) - 12)
        for offset in range(len(item_tokens) - 12)
        if sum(
            a != b for a, b in zip(doc_tokens[start : start + 13], item_tokens[offset:])
        )
        <= 3
        for pos in range(start, start + 13)
    }
    spans = SeedIndex(mix64(np.array(doc_tokens, np.int64)), OverlapRule()).overlaps(
        mix64(np.array(item_tokens))
    )
    assert [pos for start, end in spans for pos in range(start, end)] == sorted(
        expected
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(masks=("11111",))


@pytest.mark.parametrize(
    "filter_bits", [1 << 28, 64], ids=["roomy filter", "saturated filter"]
)
def test_detects_contamination_despite_substitutions_without_false_positives(
    spread_out, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    question_words = QUESTION.split()
    contaminated_rows = [
        (1, f"{generate_text(3, 5)} {QUESTION}"),
        (2, "“" + QUESTION.upper().replace(" ", ",\n") + "”"),
        (3, substitute_words(QUESTION, range(2, 40, 5))),
        (4, f"{generate_text(4, 80_000)} {' '.join(question_words[-13:])}"),
        (5, f"{SHORT}? {generate_text(5, 9)}"),
    ]
    clean_texts = [
        substitute_words(QUESTION, range(0, 40, 3)),
        substitute_words(SHORT, [6]),
        f"{generate_text(6, 20)} {' '.join(question_words[10:19])} {generate_text(7, 20)}",
        " ".join(question_words[:7]),
        " ".join(question_words[7:14]),
        "too short to tell",
        None,
        "",
    ]
    docs = documents(spread_out, contaminated_rows + list(enumerate(clean_texts, 10)))
    overlaps_df = find_overlaps(
        docs, documents(spread_out, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert collect_sorted(overlaps_df) == [
        (1, 1, [(5, 45)]),
        (2, 1, [(0, 40)]),
        (3, 1, [(0, 40)]),
        # The span includes the three preceding words, which count as allowed substitutions.
        (4, 1, [(79_997, 80_013)]),
        (5, 2, [(0, 7)]),
    ]


def test_evaluates_rows_with_null_or_duplicate_ids_independently(spark):
    docs = documents(
        spark, [(None, QUESTION), (None, "clean"), (7, SHORT), (7, SHORT), (7, None)]
    )
    benchmark_df = documents(
        spark, [(None, QUESTION), (2, SHORT), (2, SHORT)], BENCHMARK_SCHEMA
    )
    expected = [
        (None, False, 0, 0),
        (None, True, 1, 40),
        (7, False, 0, 0),
        (7, True, 2, 7),
        (7, True, 2, 7),
    ]
    assert collect_sorted(flag_contaminated(docs, benchmark_df)) == expected
    assert collect_sorted(drop_contaminated(docs, benchmark_df)) == collect_sorted(
        documents(spark, [(None, "clean"), (7, None)])
    )


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    flags_df = flag_contaminated(
        documents(spark, [(1, QUESTION)]), documents(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted(flags_df) == [(1, False, 0, 0)]
    assert (
        flag_contaminated(
            documents(spark, []), documents(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
