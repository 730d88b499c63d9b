"""Tests for source mixing: hand-computed targets, and the size and inclusion probabilities of Pareto samples."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.corpora import documents
from tests.support import get_data_dir, get_physical_plan, collect_sorted
from wrackline.llm import queries
from wrackline.llm.mixing import DEFAULT_MIX_CONFIG, MixConfig, mix_sources, plan_mix
from wrackline.sources.tables import read_with_inferred_schema

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_all_targets_are_within_caps(spread_out):
    # The sources have weights 3, 1, 2 and 3 and share a 1,500-word budget. "Z" hits its cap first, and its excess
    # brings "é" to its cap. Splitting the remaining 1,000 words caps the null source too, leaving 400 for "a".
    sizes = {"Z": 50, "a": 450, "é": 200, None: 300}
    targets = {"Z": 100, "a": 400, "é": 400, None: 600}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, "word\n " * 10, source) for doc_id, source in enumerate(sources)]
    plan = plan_mix(
        documents(spread_out, rows, SOURCE_DOCUMENT_SCHEMA), DEFAULT_MIX_CONFIG
    ).collect()
    for source, target in targets.items():
        source_rows = [row for row in plan if sources[row.doc_id] == source]
        assert {(row.size, row.source_size, row.target) for row in source_rows} == {
            (10, sizes[source], target)
        }
        assert sum(10 * row.copies for row in source_rows) == target


def test_sampling_meets_target_respects_priorities_and_is_partition_independent(
    spark, spread_out
):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), "web", [1.0, 3.0, None][doc_id % 3])
        for doc_id in range(4_500)
    ]
    rows += [(-1, "w", "web", 1e3), (-2, "w", "unlisted", 1.0)]
    config = MixConfig({"web": 1}, budget=0.2)
    schema = f"{SOURCE_DOCUMENT_SCHEMA}, quality double"
    plans = [
        plan_mix(documents(session, rows, schema), config, "quality")
        for session in (spark, spread_out)
    ]
    assert collect_sorted(plans[0]) == collect_sorted(plans[1])

    plan = plans[0].toPandas().set_index("doc_id").sort_index()
    assert abs((plan["size"] * plan.copies).sum() - plan.target.max()) <= 20
    assert list(plan.copies.loc[[-1, -2]]) == [1, 0]
    sampling_rates = plan.copies.loc[0:].groupby(lambda doc_id: doc_id % 3).mean()
    assert list(sampling_rates) == pytest.approx([0.15, 0.45, 0], abs=0.03)


def test_upsamples_rows_as_planned_despite_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b", None),
        (1, "a b", None),
        (1, "a b", None),
        (2, None, None),
        (3, " ", "wordless"),
    ]
    rows += [(4, "w " * 300_000, None)]
    docs = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_df = mix_sources(docs, MixConfig([1], budget=5, max_copies=2))
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected = [(None, 1), (None, 2), (1, 1), (1, 1), (1, 2), (1, 2), (4, 1), (4, 2)]
    assert collect_sorted(mixed_df.select("doc_id", "copy_no")) == expected
    assert (
        mix_sources(
            documents(spark, [], SOURCE_DOCUMENT_SCHEMA), DEFAULT_MIX_CONFIG
        ).collect()
        == []
    )
    assert collect_sorted(
        plan_mix(
            documents(spark, [(1, None, "a")], SOURCE_DOCUMENT_SCHEMA),
            DEFAULT_MIX_CONFIG,
        )
    ) == [(1, 0, 0, 0.0, 0)]


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError, match="needs weights"):
        MixConfig([])


def test_default_mix_meets_targets_without_python_udfs_or_text_shuffle(spark):
    docs = read_with_inferred_schema(spark, get_data_dir("sf0.01"), "documents")
    plan = (
        queries.source_mix(spark, get_data_dir("sf0.01"))
        .join(docs.select("doc_id", "source"), "doc_id")
        .toPandas()
    )
    source_stats = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), largest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.largest / 2
    ).all() and plan.copies.max() == 2

    mixed_df = mix_sources(docs, DEFAULT_MIX_CONFIG)
    assert collect_sorted(mixed_df.groupBy("doc_id").count()) == sorted(
        row for row in zip(plan.doc_id, plan.copies) if row[1]
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_physical_plan(mixed_df))
