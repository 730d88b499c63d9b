"""Alerts for incoming samples with high pollution at locations of high or low biodiversity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wrackline.analysis.locations import mean_species_by_location
from wrackline.cleaning.rules import clean_samples
from wrackline.fields import POSITION_FIELDS
from wrackline.incremental.samples import WITHDRAW
from wrackline.operators.concurrency import run_concurrently
from wrackline.operators.joins import lookup_join
from wrackline.operators.pruning import prune_by_value_ranges
from wrackline.operators.quantiles import discrete_quantiles
from wrackline.sources.scratch import materialize, scratch_scope
from wrackline.sources.store import Transaction, Snapshot, changing
from wrackline.streaming.feed import deduplicate_messages
from wrackline.streaming.sink import build_store_writer

UNIT_THRESHOLDS = "unit_cut_offs"
WATCHED_POSITIONS = "watched_positions"
ALERTS = "alerts"

LOW, HIGH = 0.25, 0.75

_ALERT_COLUMNS = (
    "message_id",
    "sample_id",
    "unit",
    "measurement",
    "avg_species",
    "zone_kind",
)


def store_thresholds(samples: DataFrame, species: DataFrame, store: str) -> None:
    """Store the high-pollution threshold for each unit and the positions with high or low biodiversity.

    Both are computed before the stream starts, so alerts do not depend on message arrival time.
    """
    spark = samples.sparkSession

    def compute_unit_thresholds() -> DataFrame:
        measurements = clean_samples(samples, fields=("unit", "measurement"))
        return discrete_quantiles(
            measurements, ["unit"], "measurement", {"cut_off": HIGH}
        )

    def find_watched_positions() -> DataFrame:
        positions = materialize(mean_species_by_location(species))
        quartiles = discrete_quantiles(
            positions, [], "avg_species", {"low": LOW, "high": HIGH}
        )
        low, high = quartiles.first() or (None, None)
        richness = F.col("avg_species")
        zone_kind = F.when(richness >= high, "high_high").when(
            richness <= low, "low_high"
        )
        return (
            positions.withColumn("zone_kind", zone_kind)
            .dropna(subset="zone_kind")
            .sortWithinPartitions("latitude")
        )

    with scratch_scope(spark), changing(spark, store) as change:
        run_concurrently(
            spark,
            lambda: change.replace(UNIT_THRESHOLDS, compute_unit_thresholds()),
            lambda: change.replace(WATCHED_POSITIONS, find_watched_positions()),
        )


def raise_alerts(feed: DataFrame, store: str) -> DataStreamWriter:
    """Append one alert per message that meets the thresholds in ``store``, even if it is later superseded."""
    upserts = feed.filter(F.col("change_kind") != WITHDRAW)
    messages = clean_samples(
        upserts,
        ("message_id", "sample_id", "received_at"),
        (*POSITION_FIELDS, "unit", "measurement"),
    )
    thresholds = Snapshot(feed.sparkSession, store).read(UNIT_THRESHOLDS)
    high_pollution = lookup_join(
        messages, thresholds, ["unit"], "inner", stored=True
    ).filter("measurement >= cut_off")
    return build_store_writer(high_pollution, store, _append_alerts)


def _append_alerts(change: Transaction, batch: DataFrame) -> None:
    messages = deduplicate_messages(change, batch)
    candidate_positions = prune_by_value_ranges(
        change.read(WATCHED_POSITIONS), messages, "latitude"
    )
    # Semi-join first so that a small batch can scan the watched positions without shuffling them.
    matched_positions = candidate_positions.join(
        messages.select(*POSITION_FIELDS).distinct(), list(POSITION_FIELDS), "left_semi"
    )
    change.append(
        ALERTS,
        lookup_join(messages, matched_positions, POSITION_FIELDS, "inner").select(
            *_ALERT_COLUMNS
        ),
    )
