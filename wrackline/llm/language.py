"""Language identification by cross-parsing entropy.

Each language has a suffix automaton built from labelled training text. A document is parsed into the
longest phrases found in that text. Each phrase costs the bits of a pointer into the text, which corrects
for differences in training size, and the lowest-cost language is predicted. Prediction needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrackline.llm.automaton import Lanes, PhraseParser, build_suffix_automaton
from wrackline.llm.texts import normalize_texts, text_udf, sanitize_text
from wrackline.sources.scratch import materialize

UNDETERMINED = "und"
# Model size limits: total bytes of training text across all languages, and the number of languages.
MODEL_BYTES = 1 << 19
MAX_LANGUAGES = 1_000

_PASSAGE_BYTES = 256
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageProfile:
    """Suffix automaton built from ``n_bytes`` of one language's training text."""

    name: str
    n_bytes: int
    edges: np.ndarray

    @property
    def phrase_bits(self) -> float:
        """The bits needed to encode either an offset into the training text or one of the 256 literal bytes."""
        return math.log2(self.n_bytes + 256)


@dataclass
class LanguageModel:
    """Language classifier over a list of profiles. Ties resolve to the first language in the list."""

    languages: list[LanguageProfile]

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the full text as a struct of ``lang_pred``, ``score`` and ``margin``.

        ``score`` is the fraction of the text's bits saved by the predicted language: near 0 for noise
        and unknown scripts. ``margin`` is the fraction saved relative to the runner-up. Case, digits
        and punctuation are ignored. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        return text_udf(
            self._predict, "struct<lang_pred: string, score: double, margin: double>"
        )(sanitize_text(text))

    @cached_property
    def _parsers(self) -> list[PhraseParser]:
        return [PhraseParser(language.edges) for language in self.languages]

    def _predict(self, texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        lanes = Lanes(normalized)
        raw_bits = 8.0 * np.array([len(text) for text in normalized])
        costs = [
            parser.count(lanes) * language.phrase_bits
            for parser, language in zip(self._parsers, self.languages)
        ]
        costs = costs or [raw_bits]
        best, runner_up, *_ = *np.sort(costs, axis=0), raw_bits

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array(
            [*(language.name for language in self.languages), UNDETERMINED]
        )
        predictions = labels.take(
            np.where(has_letter, np.argmin(costs, axis=0), len(self.languages))
        )
        savings = [
            has_letter * np.clip(1 - best / baseline, 0, 1)
            for baseline in (raw_bits, runner_up)
        ]
        return pa.StructArray.from_arrays(
            [predictions, *savings], ["lang_pred", "score", "margin"]
        )


def fit_languages(
    labelled: DataFrame, sample_texts: int = 256, language_bytes: int = 1 << 16
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

    The training sample is bounded: for each language, passages are taken round-robin from the
    ``sample_texts`` distinct texts with the smallest hashes, up to the lesser of ``language_bytes`` and
    an equal share of :data:`MODEL_BYTES`. Languages are ordered by descending text count, then by name.
    """
    texts = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    texts = texts.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    text_hashes = materialize(texts.select("lang", "draw").distinct())
    lang_counts = (
        text_hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    n_bytes = min(language_bytes, MODEL_BYTES // max(len(lang_counts), 1))

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = (
        text_hashes.withColumn("place", row_number)
        .filter(F.col("place") <= sample_texts)
        .drop("place")
    )
    # Safe to broadcast: at most sample_texts hashes per language, and the language count was checked above.
    sample = texts.join(F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
    sample = sample.withColumn("text", F.substring("text", 1, n_bytes))
    schema = "lang string, n_bytes bigint, edges binary"
    fitted = (
        sample.distinct()
        .groupBy("lang")
        .applyInArrow(lambda rows: _fit_language(n_bytes, rows), schema)
    )
    profiles = {
        name: LanguageProfile(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in fitted.collect()
    }
    return LanguageModel([profiles[row.lang] for row in lang_counts])


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the three columns from :meth:`LanguageModel.predict`, overwriting columns with the same names.

    Only ``text`` is read, so null or duplicate ids have no effect. Empty input gives empty output.
    """
    prediction = model.predict("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "margin")}
    )


def keep_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Filter to documents with an identified language and a score of at least ``min_score``.

    Columns are unchanged. A model with no languages cannot classify, so it only drops texts with no letters.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict("text")
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Reduce each text to lowercase runs of letters, separated and padded by single spaces."""
    encoded = normalize_texts(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY).split()) for text in encoded
    ]


def _fit_language(n_bytes: int, sample: pa.Table) -> pa.Table:
    texts = _normalize_texts(sample.sort_by("draw")["text"])
    passages = [
        [
            text[start : start + _PASSAGE_BYTES]
            for start in range(0, len(text), _PASSAGE_BYTES)
        ]
        for text in texts
    ]
    interleaved = dict.fromkeys(
        passage for group in zip_longest(*passages, fillvalue=b"") for passage in group
    )
    text = b"".join(interleaved)[:n_bytes]
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "n_bytes": [len(text)],
            "edges": [build_suffix_automaton(text).tobytes()],
        }
    )
