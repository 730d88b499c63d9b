"""Propagation of trust and distrust scores over the link graph of web hosts.

Trust propagates forward along links (TrustRank: Gyöngyi, Garcia-Molina and Pedersen, 2004),
and distrust propagates backward (Anti-TrustRank: Krishnan and Raj, 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.llm.texts import ascii_lower
from wrackline.operators.frames import union_all
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

# Matches an HTML comment, a script or a link to an absolute URL. Only links fill the capture group, with the host.
_LINK_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"
    r"""|<a\s(?:[^<>]*?\s)??href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``host`` to ``target`` links from the ``html`` column, excluding self-links."""
    links = pages.select(
        "host",
        F.explode(F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1)).alias(
            "target"
        ),
    )
    links = links.withColumn("target", ascii_lower("target"))
    return links.filter("host != '' AND target != '' AND host != target").distinct()


def propagate_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from ``seeds`` and return the scores of every ``host`` reached.

    Both are personalised PageRank scores, scaled so that an isolated host keeps its seed value. A host's
    trust, multiplied by ``damping``, is split evenly over its outbound links, and its distrust likewise
    over its inbound links. Each iteration propagates only the previous iteration's deltas, until the
    residual cannot raise any score by more than ``tolerance``. Iterations are materialized, so losing
    an executor does not cause them to be recomputed.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must be from 0 to below 1, and the tolerance positive"
        )
    edge_structs = "struct(true AS is_trust, host, target), struct(false AS is_trust, target AS host, host AS target)"
    edges = materialize(links.selectExpr(f"inline(array({edge_structs}))"))
    join_keys = ["is_trust", "host"]
    edge_weights = edges.groupBy(*join_keys).agg(
        (damping / F.count("*")).alias("share")
    )
    edges = materialize(lookup_join(edges, edge_weights, join_keys, "inner"))

    score_structs = "struct(true AS is_trust, double(trust) AS amount), struct(false AS is_trust, double(distrust) AS amount)"
    deltas = [
        materialize(
            seeds.selectExpr("host", f"inline(array({score_structs}))").filter(
                "amount > 0"
            )
        )
    ]
    while (deltas[-1].agg(F.sum("amount")).first()[0] or 0) * damping / (
        1 - damping
    ) > tolerance:
        messages = lookup_join(
            edges, deltas[-1], join_keys, "inner", stored=True
        ).groupBy(F.col("target").alias("host"), "is_trust")
        deltas.append(
            materialize(messages.agg(F.expr("sum(amount * share) AS amount")))
        )
    return (
        union_all(deltas)
        .groupBy("host")
        .agg(
            F.expr("sum(IF(is_trust, amount, 0)) AS trust"),
            F.expr("sum(IF(is_trust, 0, amount)) AS distrust"),
        )
    )
