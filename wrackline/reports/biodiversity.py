"""Reports that compare pollution with species richness at the same location.

All of them are defined on pairs: the species fact table joined to the samples on location.
That table already repeats every estimate per sample, so a location with ``m`` samples and ``s``
estimates fans out to ``m * m * max(s, 1)`` pairs. The pairs are only counted, never materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrackline.cleaning.rules import filter_valid_coordinates
from wrackline.fields import MEASURE_FIELDS, POSITION_FIELDS
from wrackline.functions.literals import typed_literal
from wrackline.operators.frames import melt, union_all
from wrackline.operators.joins import full_outer_join, lookup_join
from wrackline.operators.quantiles import NTILE_BOUNDARIES, values_at_ranks
from wrackline.operators.ranking import rank_rows
from wrackline.reports.observations import Observations
from wrackline.sources.scratch import materialize

# Marker size per unit of ln(1 + value), for each layer of the world map.
MARKER_SCALES = {"species": 20, "microplastics": 50}


def paired_observations(data: Observations) -> DataFrame:
    """Full outer join the samples to the species estimates on location.

    Each row represents ``n_copies`` pairs: the number of samples at its location, with a minimum of 1.
    """
    join_keys = list(data.location_key)
    samples = data.coded(
        *join_keys, "region", "ocean", *MEASURE_FIELDS, "full_date"
    ).dropna(subset=join_keys)
    return data.decode(
        full_outer_join(samples, data.located_estimates(), join_keys)
    ).selectExpr(
        "region",
        "ocean",
        "location_id",
        "species_count",
        *MEASURE_FIELDS,
        *POSITION_FIELDS,
        "full_date",
        "greatest(n_samples, 1) AS n_copies",
    )


def count_critical_pairs(data: Observations) -> DataFrame:
    """Count, per region, the pairs in both the top pollution quartile and the top or bottom richness quartile.

    ``n_high_high`` counts those in the top species richness quartile and ``n_low_high`` those in the bottom.
    Pollution is the location's mean measurement. Nulls sort first, so unknown biodiversity
    ranks as low. Pairs with a null region affect the quartile boundaries but are not reported.

    Pairs with the same location, region and species count are contiguous and in the same relative
    order when sorted by either metric, so each such group is collapsed into one weighted row. Only
    the groups containing a quartile boundary are located. All others fall entirely before or after
    them, which avoids a global sort.
    """
    tiebreakers = [*data.location_key, "spelling", "species_count"]
    pair_groups = materialize(_aggregate_pairs(data))
    unpivoted = melt(
        pair_groups, ["pollution", "richness"], "value", keep=[*tiebreakers, "n_pairs"]
    )
    boundaries = values_at_ranks(
        unpivoted,
        ["column_name"],
        ["value", *tiebreakers],
        NTILE_BOUNDARIES,
        weight="n_pairs",
    )

    def count_pairs_up_to(metric: str, boundary_name: str) -> Column:
        """Count a group's pairs that fall at or before a quartile boundary."""
        boundary = F.col("ends")[metric][boundary_name]
        sort_key = F.struct(metric, *tiebreakers)
        cutoff = F.struct(*[boundary[name] for name in ("value", *tiebreakers)])
        return (
            F.when(sort_key < cutoff, F.col("n_pairs"))
            .when(sort_key == cutoff, boundary["n_before"] + 1)
            .otherwise(0)
        )

    boundary_map = boundaries.selectExpr(
        f"map_from_entries(collect_list((column_name, struct({', '.join(NTILE_BOUNDARIES)}))))"
    )
    quartile_counts = (
        pair_groups.dropna(subset="region")
        .withColumn("ends", boundary_map.scalar())
        .withColumns(
            {
                "not_polluted": count_pairs_up_to("pollution", "third_end"),
                "not_rich": count_pairs_up_to("richness", "third_end"),
                "poor": count_pairs_up_to("richness", "first_end"),
            }
        )
    )
    return quartile_counts.groupBy("region").agg(
        F.expr(
            "bigint(sum(n_pairs - greatest(not_polluted, not_rich))) AS n_high_high"
        ),
        F.expr("bigint(sum(greatest(poor - not_polluted, 0))) AS n_low_high"),
    )


def _aggregate_pairs(data: Observations) -> DataFrame:
    """Compute ``n_pairs`` and the sort metrics per location, exact region ``spelling`` and species count."""
    join_keys = list(data.location_key)
    located_samples = data.coded(*join_keys, "region", "measurement").dropna(
        subset=join_keys
    )
    samples = lookup_join(located_samples, data.spellings("region"), ["region_code"])
    sample_stats = samples.groupBy(*join_keys, "spelling", "region").agg(
        F.count("*").alias("n"),
        F.count("measurement").alias("n_measured"),
        F.sum("measurement").alias("total"),
    )
    location_window = Window.partitionBy(*join_keys)
    sample_stats = sample_stats.withColumns(
        {
            "n_at_location": F.sum("n").over(location_window),
            "pollution": F.try_divide(
                F.sum("total").over(location_window),
                F.sum("n_measured").over(location_window),
            ),
        }
    )
    # Use decimal: at a heavily sampled location, the pair count overflows 64 bits long before the sample count.
    n_pairs_sql = "CAST(n AS decimal(38, 0)) * n_at_location * coalesce(n_estimates, 1) AS n_pairs"
    return sample_stats.join(data.estimates, join_keys, "left").selectExpr(
        *join_keys,
        "spelling",
        "region",
        "species_count",
        "pollution",
        "double(species_count) AS richness",
        n_pairs_sql,
    )


def zones_high_high(pair_counts: DataFrame) -> DataFrame:
    """Rank the regions with high biodiversity and high pollution, given :func:`count_critical_pairs` output."""
    return _rank_zones(pair_counts, "n_high_high")


def zones_low_high(pair_counts: DataFrame) -> DataFrame:
    """Rank the regions with low biodiversity and high pollution, given :func:`count_critical_pairs` output."""
    return _rank_zones(pair_counts, "n_low_high")


def _rank_zones(pair_counts: DataFrame, count_col: str) -> DataFrame:
    return rank_rows(
        pair_counts.select("region", count_col).filter(F.col(count_col) > 0),
        [F.desc(count_col), "region"],
    )


def map_points(data: Observations, top: int = 200) -> DataFrame:
    """Return the top pairs with valid coordinates by species richness and by pollution, with marker weights.

    Pairs are not deduplicated, so one heavily sampled location may fill a layer. The ``top`` highest
    pairs come from the ``top`` highest estimates and samples, so join matches are counted only for those.
    """
    join_keys = list(data.location_key)
    # Keep the original location key, because wrapping changes longitudes.
    location_sql = f"struct({', '.join(join_keys)}) AS location"
    sort_order = [F.desc("point_value"), *POSITION_FIELDS]

    def get_top_points(
        df: DataFrame, layer: str, value_col: str, n_rows_sql: str
    ) -> DataFrame:
        point_exprs = [
            f"'{layer}' AS layer",
            f"double({value_col}) AS point_value",
            f"{n_rows_sql} AS n_rows",
        ]
        points = df.selectExpr(*join_keys, location_sql, *point_exprs)
        return (
            filter_valid_coordinates(data.with_position(points.dropna()))
            .orderBy(*sort_order)
            .limit(top)
        )

    samples = data.coded(*join_keys, "measurement")
    top_richness = get_top_points(
        data.estimates, "species", "species_count", "n_estimates"
    )
    top_points = materialize(
        top_richness.unionByName(
            get_top_points(samples, "microplastics", "measurement", "1L")
        )
    )

    # Cap the counts at ``top``: no layer needs more copies of a point, and it keeps the products small.
    match_counts = (
        union_all(
            [
                samples.selectExpr(*join_keys, "1 AS n_samples"),
                data.estimates.drop("species_count"),
            ]
        )
        .join(F.broadcast(top_points.select("location.*")), join_keys, "left_semi")
        .groupBy(F.expr(location_sql))
        .agg(
            *[
                F.expr(f"least(greatest(sum({name}), 1), {top}) AS {name}")
                for name in ("n_samples", "n_estimates")
            ]
        )
    )
    n_pairs = F.expr(
        f"least(n_rows, {top}) * n_samples * IF(layer = 'species', n_samples, n_estimates)"
    )
    cumulative_window = (
        Window.partitionBy("layer")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = top_points.join(match_counts, "location").withColumns(
        {"n_pairs": n_pairs, "last": F.sum(n_pairs).over(cumulative_window)}
    )
    ranks = F.expr(
        f"explode(sequence(int(last - n_pairs + 1), int(least(last, {top}))))"
    )
    weight = (
        F.log1p("point_value")
        * typed_literal(MARKER_SCALES, "map<string,int>")[F.col("layer")]
    )
    return ranked.filter(f"last - n_pairs < {top}").select(
        "layer",
        ranks.alias("rank_no"),
        *POSITION_FIELDS,
        "point_value",
        weight.alias("weight"),
    )
