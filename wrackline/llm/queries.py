"""Predefined jobs that run the corpus operators on a data directory's ``documents``, ``benchmark`` and ``pages`` tables.

Each job returns one row per input row. Text is returned as a digest so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.llm.decontamination import flag_contaminated
from wrackline.llm.exact_copies import group_exact_duplicates
from wrackline.llm.language import fit_languages, identify_language
from wrackline.llm.mixing import DEFAULT_MIX_CONFIG, plan_mix
from wrackline.llm.near_copies import SimilarityConfig, group_near_duplicates
from wrackline.llm.repeated_bytes import remove_repeated_bytes
from wrackline.llm.repeated_windows import remove_repeated_windows
from wrackline.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from wrackline.llm.texts import SPACE_PATTERN
from wrackline.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from wrackline.sources.tables import read_with_inferred_schema

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 20% of documents, plus any with a null id, are ``held_out`` from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return identify_language(
        documents, fit_languages(documents.filter("NOT held_out"))
    ).drop("text", "lang")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 13 consecutive words with the benchmark, allowing up to three substitutions."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose four-word shingles have at least 80% Jaccard similarity."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(words=4, percent=80)
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize the result per document."""
    deduplicated = remove_repeated_bytes(
        _read_documents(spark, data_dir), match_bytes=100
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the regex-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        labels = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(labels, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with the same text, ignoring ASCII case."""
    groups = group_exact_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to :data:`URL_RULES`, falling back to its host's links."""
    return classify_urls(read_with_inferred_schema(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document by the default mix, including repeats."""
    plan = plan_mix(_read_documents(spark, data_dir), DEFAULT_MIX_CONFIG)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and summarize the result per document."""
    normalized_text = F.trim(F.regexp_replace("text", SPACE_PATTERN, " "))
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")
