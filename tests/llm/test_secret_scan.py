"""Test secret detection by pattern matching and token efficiency. All keys and passwords are fake."""

from __future__ import annotations

from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted
from wrackline.llm import queries
from wrackline.llm.secret_scan import TokenEfficiencyDetector, scan_secrets

FAKE_API_KEY = "q7Zr2LxV9mKt4BwN8cYh3PfJ"
HEX_TOKEN = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"


@pytest.mark.parametrize(
    "alphabet",
    [ascii_letters + digits, ascii_letters + digits + "+/", ascii_lowercase + digits],
)
def test_detects_nearly_all_random_keys(vocabulary, alphabet):
    rng = Random(1)
    detector = TokenEfficiencyDetector(vocabulary)
    assert (
        sum(
            detector.is_random("".join(rng.choices(alphabet, k=32)))
            for _ in range(1_000)
        )
        >= 970
    )


@pytest.mark.parametrize(
    "string",
    [
        "internationalization",
        "AbstractXmlHttpRqstCfgMgr2",
        "MAX_TCP_RTX_CNT_V6_XZ",
        "usr/lib/x86_64/gcc/v12",
        "123e4567-e89b-12d3-a456-426614174000",
        HEX_TOKEN.upper(),
        f"sha256-{FAKE_API_KEY}",
        "49218837461092837465",
    ],
)
def test_words_digests_and_identifiers_are_not_flagged_as_random(vocabulary, string):
    assert not TokenEfficiencyDetector(vocabulary).is_random(string)


def test_spans_use_code_point_offsets_and_null_or_empty_text_has_no_findings(
    spark, vocabulary
):
    long_text = generate_text(1, 100_000)
    expected = {
        f'🌊 Token = "{HEX_TOKEN}"': [("assign", 2, 43), ("hex", 11, 43)],
        f"API_KEY:{FAKE_API_KEY} and {FAKE_API_KEY}==.": [
            ("assign", 0, 32),
            ("random", 37, 63),
        ],
        "password=short secret':  longenough": [("assign", 15, 35)],
        # The first match consumes the second keyword as its value, which is too short to report.
        "token=secret:longenough": [],
        "to\N{KELVIN SIGN}en=longenough": [],
        "AKIA123456789012 AKIA12345678901": [("access", 0, 16)],
        HEX_TOKEN[:31]: [("random", 0, 31)],
        f"{long_text} {FAKE_API_KEY}": [
            ("random", len(long_text) + 1, len(long_text) + 25)
        ],
        None: [],
        "": [],
    }
    docs = documents(spark, [(None, text) for text in expected] * 2).withColumn(
        "secrets", F.lit(1)
    )
    result = scan_secrets(docs, TokenEfficiencyDetector(vocabulary)).collect()
    assert (
        len(result) == 2 * len(expected)
        and {row.text: row.secrets for row in result} == expected
    )
    assert (
        scan_secrets(
            documents(spark, []), TokenEfficiencyDetector(vocabulary)
        ).collect()
        == []
    )


def test_job_hashes_only_pattern_based_findings(spark, vocabulary, tmp_path):
    documents(spark, [(1, f"{FAKE_API_KEY} {HEX_TOKEN}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 0, 0, 1, sha256(b"hex:25:57").hexdigest(), "random:0:24,hex:25:57"),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
