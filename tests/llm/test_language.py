"""Tests for cross-parsing (checked against naive substring search) and language identification on held-out texts."""

from __future__ import annotations

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, words
from tests.support import get_data_dir, get_physical_plan, collect_sorted
from wrackline.llm import language, queries
from wrackline.llm.automaton import (
    LANE_BYTES,
    Lanes,
    PhraseParser,
    build_suffix_automaton,
)
from wrackline.llm.language import (
    LanguageModel,
    fit_languages,
    identify_language,
    keep_known_languages,
)
from wrackline.sources.tables import read_with_inferred_schema

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "soft": "la le mi mo nu",
    "hard": "kr ta tsch ug ne",
    "cyrillic": "да не ко ри",
}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words, SYLLABLES[lang]))


def count_phrases(reference: bytes, text: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (seed, generate_language_text(lang, seed, 60), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        (None, generate_language_text("soft", 50, 20_000), "soft"),
        (1, "zq", "tiny"),
    ]
    invalid_rows = [
        (1, None, "empty"),
        (1, "12 !", "empty"),
        (1, generate_language_text("hard", 0, 60), None),
    ]
    return fit_languages(
        documents(spark, rows + rows[:5] + invalid_rows, LABELLED_SCHEMA)
    )


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=80),
    st.lists(st.text("abcé", max_size=50), min_size=1),
    st.integers(1, 9),
)
def test_phrase_counts_match_greedy_substring_search(reference, texts, repeats):
    reference, texts = reference.encode(), [
        b"a" + text.encode() * repeats for text in texts
    ]
    chunks_by_text = [
        [text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)]
        for text in texts
    ]
    edges = build_suffix_automaton(reference)
    assert edges[:, 2].max() < 2 * len(reference)
    expected = [
        sum(count_phrases(reference, chunk) for chunk in chunks)
        for chunks in chunks_by_text
    ]
    assert list(PhraseParser(edges).count(Lanes(texts))) == expected


def test_fit_skips_non_alphabetic_texts_and_caps_sample_size(model):
    assert [profile.name for profile in model.languages] == [
        "soft",
        "cyrillic",
        "hard",
        "tiny",
    ]
    assert model.languages[0].n_bytes == 1 << 16


def test_prediction_uses_full_text_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    expected = {generate_language_text(lang, 99, 8).upper(): lang for lang in SYLLABLES}
    expected[
        f"{generate_language_text('soft', 98, 30_000)} {generate_language_text('hard', 98, 90_000)}"
    ] = "hard"
    expected |= dict.fromkeys([None, "", " \0", "42 … 🌊"], "und")
    docs = documents(spark, [(None, text) for text in expected] * 2).withColumn(
        "score", F.lit("stale")
    )
    result = identify_language(docs, model).collect()
    assert (
        len(result) == 2 * len(expected)
        and {row.text: row.lang_pred for row in result} == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.3 < row.score <= 1
        for row in result
    )
    assert {row.serial for row in result} == {"untouched"}


def test_filter_drops_noise_and_unknown_scripts_in_one_pass(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_language_text("hard", 97, 3)),
            (2, "xjqw vzzx bfhq"),
            (3, "海の波"),
            (4, None),
        ],
    )
    filtered_df = keep_known_languages(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(spark):
    empty_model = fit_languages(documents(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "some text"), (2, "1")])
    assert (
        collect_sorted(
            identify_language(docs, empty_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert [
        row.doc_id for row in keep_known_languages(docs, empty_model).collect()
    ] == [1]
    assert identify_language(documents(spark, []), empty_model).collect() == []


def test_fit_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 values"):
        fit_languages(
            documents(spark, [(1, "text", label) for label in "abc"], LABELLED_SCHEMA)
        )


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_with_inferred_schema(spark, get_data_dir("sf0.01"), "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = (
        queries.predict_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert sorted(row.doc_id for row in predictions) == sorted(held_out_ids)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
