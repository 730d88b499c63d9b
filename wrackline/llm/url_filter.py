"""URL filtering with allow/block rules, falling back to the host's link graph reputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.llm.link_graph import extract_host_links, propagate_reputation
from wrackline.llm.texts import ascii_lower
from wrackline.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK} a host in lower case")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.25,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    The longest rule matching a page's ``url`` takes precedence, with block rules winning ties.
    The fractions of a host's pages allowed and blocked by rules are the seed scores for
    :func:`propagate_reputation`, which runs over the links in ``html``. A page with no matching rule
    is blocked if its host's distrust exceeds its trust by at least ``threshold``.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is
    allowed. Null HTML has no links. Duplicate rows are preserved and get the same verdict. Other
    columns are ignored, and empty input produces empty output.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    pages_with_rule = parsed_pages.withColumn("fit", _find_best_rule(rules))

    def verdict_fraction(verdict: str) -> Column:
        return F.count_if(F.col("fit.verdict") == verdict) / F.count("*")

    seeds = pages_with_rule.groupBy("host").agg(
        verdict_fraction(ALLOW).alias("trust"),
        verdict_fraction(BLOCK).alias("distrust"),
    )
    reputation = propagate_reputation(
        extract_host_links(parsed_pages), seeds, damping, tolerance
    )
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        lookup_join(pages_with_rule, reputation, ["host"])
        .fillna(0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            F.concat("fit.host", "fit.path").alias("rule"),
            F.coalesce("fit.verdict", fallback_verdict).alias("verdict"),
            "trust",
            "distrust",
        )
    )


def _find_best_rule(rules: Sequence[UrlRule]) -> Column:
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    rule_array = typed_literal(
        [vars(rule) for rule in ranked_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)
