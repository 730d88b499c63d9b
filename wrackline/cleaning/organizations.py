"""Entity resolution for organizations: match abbreviations and typos to a canonical name.

String similarity alone is not enough, because different organizations can be one letter apart. A typo
is also much less frequent than the canonical name and occurs at the same sampling locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.fields import POSITION_FIELDS
from wrackline.functions.text import strip_accents
from wrackline.operators.components import connected_components
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import number_rows
from wrackline.reports.observations import RawObservations
from wrackline.sources.scratch import materialize

# Minimum ratio of the canonical name's sample count to the variant's.
MIN_RARITY = 5
# At least this fraction of a variant's locations must also appear under the canonical name...
MIN_SHARED_POSITIONS = 0.5
# ...unless the variant has too few samples to measure the overlap.
MAX_RARE_SAMPLES = 3
# In shorter words, a single-character edit often produces another valid word.
MIN_TYPO_LENGTH = 5
MIN_ABBREVIATION_LENGTH = 3


def resolve_names(samples_df: DataFrame) -> DataFrame:
    """Return one row per organization name used in reports, with its canonical ``resolved_name``.

    ``match_kind`` is ``abbreviation`` or ``typo`` for a variant and null for a canonical name.
    ``resolved_samples`` is the sum of ``n_samples`` over all names with the same ``resolved_name``.
    """
    org_samples_df = (
        RawObservations(samples_df)
        .samples("organization", *POSITION_FIELDS)
        .dropna(subset="organization")
    )
    org_locations_df = materialize(
        org_samples_df.groupBy("organization", *POSITION_FIELDS).count()
    )
    names_df = org_locations_df.groupBy("organization").agg(
        F.sum("count").alias("n_samples")
    )
    names_df = number_rows(names_df, [], "node")

    matches_df = materialize(
        _select_best_matches(_find_candidate_pairs(names_df), org_locations_df)
    )
    components_df = connected_components(
        matches_df.selectExpr("node AS a", "main_node AS b")
    )
    names_df = names_df.join(matches_df.drop("main_node"), "node", "left").join(
        components_df, "node", "left"
    )
    names_df = names_df.withColumn("component", F.coalesce("component", "node"))
    resolved_df = names_df.groupBy("component").agg(
        F.expr(
            "min_by(organization, (match_kind IS NOT NULL, -n_samples, organization)) AS resolved_name"
        ),
        F.expr("sum(n_samples) AS resolved_samples"),
    )
    return lookup_join(names_df, resolved_df, ["component"]).select(
        "organization", "resolved_name", "match_kind", "n_samples", "resolved_samples"
    )


def _find_candidate_pairs(names_df: DataFrame) -> DataFrame:
    """Use blocking to pair names with candidate canonical names that differ in only one token.

    Names share a block if all other tokens match and that token either has the same prefix or matches
    after deleting at most one character. Each name is compared only with its block's canonical name.
    """
    tokens = F.regexp_extract_all(
        strip_accents(F.lower("organization")), F.lit(r"[\p{L}\p{N}]+\.?"), 0
    )
    tokens_df = names_df.withColumn("words", tokens).select(
        "*", F.posexplode("words").alias("place", "written")
    )
    tokens_df = tokens_df.selectExpr(
        *names_df.columns,
        "rtrim('.', written) AS word",
        "endswith(written, '.') AS has_dot",
        "xxhash64(place, slice(words, 1, place), slice(words, place + 2, size(words))) AS context",
    )
    deletion_keys = "transform(sequence(0, length(word)), i -> xxhash64(context, left(word, i) || substr(word, i + 2)))"
    typo_blocks_df = tokens_df.filter(
        f"length(word) >= {MIN_TYPO_LENGTH} AND word NOT RLIKE '[0-9]'"
    ).selectExpr(
        "*",
        "'typo' AS match_kind",
        f"explode(array_distinct({deletion_keys})) AS block",
    )
    prefix_blocks_df = tokens_df.filter(
        f"length(word) >= {MIN_ABBREVIATION_LENGTH} AND word NOT RLIKE '[0-9]'"
    ).selectExpr(
        "*",
        "'abbreviation' AS match_kind",
        f"xxhash64(context, left(word, {MIN_ABBREVIATION_LENGTH})) AS block",
    )
    blocks_df = materialize(typo_blocks_df.union(prefix_blocks_df))

    canonical_expr = "min(struct(has_dot, -n_samples AS rarity, organization, node, n_samples, word)) AS main"
    canonical_df = (
        blocks_df.groupBy("match_kind", "block")
        .agg(F.expr(canonical_expr), F.count("*").alias("size"))
        .filter("size > 1")
    )
    is_anagram = "array_sort(split(word, '')) = array_sort(split(main.word, ''))"
    is_match = f"IF(match_kind = 'typo', levenshtein(word, main.word, 1) = 1 OR {is_anagram}, startswith(main.word, word))"
    return (
        lookup_join(blocks_df, canonical_df, ["match_kind", "block"], "inner")
        .filter(f"node != main.node AND {is_match}")
        .selectExpr(
            *names_df.columns,
            "match_kind",
            "has_dot AND match_kind = 'abbreviation' AS is_marked",
            "main.node AS main_node",
            "main.organization AS main_name",
            "main.n_samples AS main_samples",
        )
        .filter(f"is_marked OR main_samples >= {MIN_RARITY} * n_samples")
        .distinct()
    )


def _select_best_matches(
    candidates_df: DataFrame, org_locations_df: DataFrame
) -> DataFrame:
    """Select the canonical name with the highest location overlap for each variant.

    Abbreviations ending in a period and variants with few samples are exempt from the overlap threshold.
    """
    canonical_locations_df = org_locations_df.selectExpr(
        "organization AS main_name", *POSITION_FIELDS, "true AS is_shared"
    )
    joined_df = lookup_join(
        org_locations_df, candidates_df, ["organization"], "inner"
    ).join(canonical_locations_df, ["main_name", *POSITION_FIELDS], "left")
    overlap_df = joined_df.groupBy(*candidates_df.columns).agg(
        F.expr("count(is_shared) / count(*) AS shared")
    )
    accepted_df = overlap_df.filter(
        f"is_marked OR shared >= {MIN_SHARED_POSITIONS} OR n_samples <= {MAX_RARE_SAMPLES}"
    )
    sort_key = "struct(-shared, -main_samples, main_name, match_kind, main_node)"
    best_matches_df = accepted_df.groupBy("node").agg(
        F.expr(f"min({sort_key}) AS best")
    )
    return best_matches_df.select("node", "best.main_node", "best.match_kind")
