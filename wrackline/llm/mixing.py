"""Weighted source mixing by Pareto order sampling (Rosén, 1997), using only built-in Spark functions.

Each source's target is first filled with full copies of the source. For the remainder, documents are
ranked by random odds divided by their inclusion odds, and selected in rank order until the sample reaches
its target word count. Only sizes and ranks are shuffled. This gives one rank cutoff per source, which is
then applied without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.llm.corpus import Corpus
from wrackline.llm.texts import WORD_PATTERN
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import number_rows, running_total
from wrackline.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping by source name, where unlisted sources get 0, or a sequence cycled
    over the sources in code point order, nulls last. A total of ``budget`` times the corpus word count
    is allocated by weight. Each source is capped at ``max_copies`` times its own word count, and any
    excess is redistributed to the others by weight. ``seed`` makes the sample reproducible.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one copy"
            )


DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)


def plan_mix(
    documents: DataFrame, config: MixConfig, priority: str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    The word count sampled from each ``source`` is within half a document of its target. The probability
    of an extra copy beyond the full copies increases with the ``priority`` column. The default priority
    is the logarithm of the size, which favours full texts over fragments. Documents with a null or
    non-positive priority are sampled last.

    Null is treated as a separate source, and texts that are null or have no words get zero copies. Every
    row counts as a document regardless of its id. Other columns are ignored, empty input gives empty
    output, and the result is deterministic.
    """
    corpus = Corpus(documents)
    doc_id = corpus.column("doc_id").alias("doc_id")
    sizes = materialize(
        corpus.rows.select("serial", doc_id, *_sampling_columns(corpus, priority))
    )
    planned = lookup_join(
        sizes, _compute_quotas(sizes, config), ["origin"], "inner", stored=True
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", _copy_count(config).alias("copies")
    )


def mix_sources(
    documents: DataFrame, config: MixConfig, priority: str | None = None
) -> DataFrame:
    """Return one row per copy planned by :func:`plan_mix`, with all input columns and a 1-based ``copy_no``."""
    corpus = Corpus(documents)
    rows = corpus.rows.select("*", *_sampling_columns(corpus, priority))
    sizes = materialize(rows.select("serial", "origin", "size", "priority"))
    planned = lookup_join(
        rows, _compute_quotas(sizes, config), ["origin"], stored=True, same_keys=sizes
    )
    copy_numbers = F.slice(
        F.sequence(F.lit(1), F.lit(config.max_copies)), 1, _copy_count(config)
    )
    return corpus.restore(
        planned.withColumn("copy_no", F.explode(copy_numbers)), "copy_no"
    )


def _sampling_columns(corpus: Corpus, priority: str | None) -> list[Column]:
    word_count = F.coalesce(
        F.regexp_count(corpus.column("text"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    raw_priority = (
        F.log1p(word_count)
        if priority is None
        else F.nanvl(corpus.column(priority).cast("double"), F.lit(0.0))
    )
    # Non-null join key that preserves the sort order of source, with nulls last.
    source_key = F.coalesce(
        F.concat(F.lit("0"), corpus.column("source").cast("string")), F.lit("1")
    )
    return [
        source_key.alias("origin"),
        word_count.alias("size"),
        F.greatest(raw_priority, F.lit(0.0)).alias("priority"),
    ]


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full copy count (``whole``) and rank cutoff for an extra copy (``last_rank``)."""
    # Decimal sums are order-independent, so the ranks do not depend on partitioning.
    mass = (
        F.sum(F.expr("priority * size").cast("decimal(38, 12)"))
        .cast("double")
        .alias("mass")
    )
    sources = _allocate_targets(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"), mass), config
    )
    sources = sources.withColumn(
        "whole", F.expr("int(coalesce(try_divide(target, source_size), 0))")
    )
    sources = sources.withColumn("remainder", F.expr("target - whole * source_size"))

    candidates = lookup_join(
        sizes.filter("size > 0"), sources.filter("remainder > 0"), ["origin"], "inner"
    )
    candidates = candidates.select(
        "origin", "size", "remainder", _rank(config).alias("rank")
    )
    sampled = running_total(candidates, ["rank"], "size", within=["origin"]).filter(
        "weight_before + size / 2 <= remainder"
    )
    return materialize(
        sources.join(
            sampled.groupBy("origin").agg(F.max("rank").alias("last_rank")),
            "origin",
            "left",
        )
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until no more sources reach their cap."""
    if isinstance(config.weights, Mapping):
        weight_map = typed_literal(
            {f"0{name}": weight for name, weight in config.weights.items()},
            "map<string, double>",
        )
        sources, weight = materialize(sources), F.coalesce(
            F.try_element_at(weight_map, "origin"), F.lit(0.0)
        )
    else:
        sources = number_rows(sources, ["origin"], "place")
        weight = typed_literal(list(config.weights), "array<double>")[
            F.expr(f"int((place - 1) % {len(config.weights)})")
        ]
    cap = F.col("source_size") * config.max_copies

    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.when(is_capped, cap).otherwise(weight * words_per_weight)
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _rank(config: MixConfig) -> Column:
    """Return the Pareto rank, with the serial as tiebreaker. Documents with inclusion probability 1 rank first."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("serial", F.lit(config.seed)), 12) + 0.5
    ) / 2**52
    inclusion_prob = F.expr(
        "least(coalesce(try_divide(remainder * priority, mass), 0), 1)"
    )
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    return F.struct(
        F.coalesce(odds_ratio, F.lit(float("inf"))).alias("odds"),
        uniform.alias("random"),
        "serial",
    )


def _copy_count(config: MixConfig) -> Column:
    is_sampled = F.coalesce(_rank(config) <= F.col("last_rank"), F.lit(False))
    return F.when(F.col("size") > 0, F.col("whole") + is_sampled.cast("int")).otherwise(
        0
    )
