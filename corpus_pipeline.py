"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. The first four are
filters and do not modify the rows they keep. All stages accept null, empty and very long values, duplicate
rows, extra columns and empty tables; see the underlying operator for how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrackline.llm import decontamination, exact_copies, language, mixing, near_copies
from wrackline.sources.scratch import scratch_path, scratch_scope
from wrackline.sources.tables import read_with_inferred_schema

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, as several copies of a batch are held in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those that match no known language."""
    _set_default_arrow_batch_size(spark)
    return language.keep_known_languages(docs, language.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the one with the largest ID."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest ID per cluster."""
    _set_default_arrow_batch_size(spark)
    return near_copies.drop_near_duplicates(
        docs, near_copies.SimilarityConfig(words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    _set_default_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Adds a ``copy_no`` column."""
    return mixing.mix_sources(docs, mixing.DEFAULT_MIX_CONFIG)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(output_path)
        docs = spark.read.schema(output_df.schema).parquet(output_path)
    return docs
