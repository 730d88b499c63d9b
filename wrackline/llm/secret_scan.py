"""Detect credentials in text using regex patterns and token efficiency.

A BPE vocabulary has long tokens for human-written text but not for random strings. A long string that
averages under two characters per token is therefore likely a key, unless it matches an allowlisted
format such as a digest or an identifier. Rows are scanned independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wrackline.llm.texts import text_udf, sanitize_text
from wrackline.llm.vocabulary import Vocabulary

# Secret kind -> (regex, minimum length). The minimum applies to the last group, if any, or else the whole match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
RANDOM_KIND = "random"

_WORD_PATTERN = r"(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+"
# Known false positives: strings that may tokenize poorly but are not secrets.
ALLOWLIST_PATTERNS = {
    "number": r"[0-9+/_-]+",
    "digest": r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))",
    "integrity hash": r"(?:md5|sha1|sha256|sha384|sha512)-.+",
    "uuid": r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "name or path": rf"[/_-]*+{_WORD_PATTERN}(?:[/_-]++{_WORD_PATTERN}){{2,}}+[/_-]*+",
    "camel case name": r"[a-z]*+(?:[A-Z][a-z]{2,}+[0-9]*+)++",
    "word in capitals": r"[A-Z]+",
}
_IS_ALLOWLISTED = re.compile("|".join(ALLOWLIST_PATTERNS.values())).fullmatch

_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class TokenEfficiencyDetector:
    """Flags key-like strings of at least ``min_chars`` as random if they average under ``max_chars_per_token``."""

    vocabulary: Vocabulary = field(default_factory=Vocabulary)
    min_chars: int = 20
    max_chars_per_token: float = 1.8

    @property
    def pattern(self) -> str:
        """Regex for candidate strings: runs of standard or URL-safe base64 characters."""
        return f"[A-Za-z0-9+/_-]{{{self.min_chars},}}={{0,2}}"

    def is_random(self, candidate: str) -> bool:
        """Return whether ``candidate`` is not allowlisted and falls below the characters-per-token threshold."""
        return not _IS_ALLOWLISTED(candidate) and len(
            candidate
        ) < self.max_chars_per_token * self.vocabulary.count(candidate)


def scan_secrets(
    documents: DataFrame, detector: TokenEfficiencyDetector | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based, in code points, and end-exclusive. Each of the :data:`SECRET_PATTERNS`
    contributes its leftmost non-overlapping matches, excluding those below its minimum length. The
    ``detector`` adds spans of kind ``random`` unless a pattern match already covers them. Spans are
    sorted by start, then by kind in declaration order.

    Null or empty text has no findings. An existing ``secrets`` column is overwritten. Rows are
    independent, so null or duplicate ids have no effect, and empty input produces empty output.
    """
    detector = detector or TokenEfficiencyDetector()
    scan_udf = text_udf(
        lambda texts: _scan_texts(texts, detector),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return documents.withColumn("secrets", scan_udf(sanitize_text("text")))


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Prefilter to the few matching rows with Arrow's regex engine, then locate the matches with Python's ``re``."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _scan_texts(texts: pa.Array, detector: TokenEfficiencyDetector) -> pa.Array:
    findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_chars) in SECRET_PATTERNS.items():
        for row, match in _find_matches(texts, pattern):
            if len(match[match.lastindex or 0]) >= min_chars:
                findings[row].append((kind, *match.span()))
    for row, match in _find_matches(texts, detector.pattern):
        if detector.is_random(match[0]):
            findings[row].append((RANDOM_KIND, *match.span()))
    return pa.array(
        [list(_resolve_overlaps(spans)) for spans in findings], _SECRETS_TYPE
    )


def _resolve_overlaps(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
