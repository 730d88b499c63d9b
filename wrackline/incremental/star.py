"""Apply the change feed to a loaded warehouse while preserving stored ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wrackline.cleaning.rules import clean_samples
from wrackline.fields import POSITION_FIELDS
from wrackline.incremental.dimensions import append_new_members
from wrackline.incremental.samples import apply_latest_messages, get_latest_messages
from wrackline.operators.concurrency import run_concurrently
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import KeyRanks, number_rows
from wrackline.sources.scratch import materialize, scratch_scope
from wrackline.warehouse.locations import (
    build_locations_and_estimates,
    build_species_fact,
)
from wrackline.warehouse.model import (
    COLUMNS,
    DIMENSIONS,
    LOCATION,
    SAMPLE_FACT,
    SPECIES_FACT,
    Star,
)
from wrackline.warehouse.star import with_dimension_keys
from wrackline.warehouse.storage import Warehouse, read_star, write_table


def apply_feed(
    warehouse: Warehouse, samples: DataFrame, species: DataFrame, feed: DataFrame
) -> None:
    """Apply all messages sent since the warehouse was loaded from the raw ``samples`` and ``species``.

    Only samples referenced by the feed are cleaned and looked up. Unused dimension members are retained,
    and new members get the next surrogate keys. Exported samples keep their ``unique_id``; the rest are
    numbered after them in ``sample_id`` order. The update is atomic across all tables and idempotent.
    """
    with scratch_scope(warehouse.spark), warehouse.changing() as txn:
        latest_messages = materialize(get_latest_messages(feed))
        upserts = materialize(
            clean_samples(
                latest_messages.filter("NOT is_withdrawn"), keep=("sample_id",)
            )
        )
        append_new_members(txn, DIMENSIONS, upserts)
        star = read_star(txn)
        run_concurrently(
            warehouse.spark,
            lambda: write_table(
                txn,
                SAMPLE_FACT,
                _update_sample_fact(
                    star, samples.select("sample_id"), latest_messages, upserts
                ),
            ),
            lambda: write_table(
                txn,
                SPECIES_FACT,
                _rebuild_species_fact(
                    star, apply_latest_messages(samples, latest_messages), species
                ),
            ),
        )


def with_sample_ids(facts: DataFrame, samples: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the source ``sample_id`` to each sample fact row produced by :func:`apply_feed`."""
    exported_ids = samples.select("sample_id")
    upserts = get_latest_messages(feed, fields=()).filter("NOT is_withdrawn")
    id_mapping = (
        KeyRanks(exported_ids, "sample_id")
        .add_to(exported_ids, "unique_id")
        .unionByName(_assign_new_ids(exported_ids, upserts))
    )
    return id_mapping.join(facts, "unique_id").select("sample_id", *facts.columns)


def _assign_new_ids(exported_ids: DataFrame, upserts: DataFrame) -> DataFrame:
    inserted_ids = upserts.select("sample_id").join(
        exported_ids, "sample_id", "left_anti"
    )
    return number_rows(
        inserted_ids, ["sample_id"], "unique_id", after=exported_ids.count()
    )


def _update_sample_fact(
    star: Star, exported_ids: DataFrame, latest_messages: DataFrame, upserts: DataFrame
) -> DataFrame:
    affected_ids = exported_ids.join(latest_messages, "sample_id", "left_semi")
    affected_ids = materialize(
        KeyRanks(exported_ids, "sample_id").add_to(affected_ids, "unique_id")
    )
    unchanged_facts = (
        star[SAMPLE_FACT]
        .filter(f"unique_id <= {exported_ids.count()}")
        .join(affected_ids, "unique_id", "left_anti")
    )
    id_mapping = affected_ids.unionByName(_assign_new_ids(exported_ids, upserts))
    upserted_facts = with_dimension_keys(upserts, star).join(id_mapping, "sample_id")
    return unchanged_facts.unionByName(
        upserted_facts.select(*unchanged_facts.columns)
    ).select(*COLUMNS[SAMPLE_FACT])


def _rebuild_species_fact(
    star: Star, current_samples: DataFrame, species: DataFrame
) -> DataFrame:
    _, estimates = build_locations_and_estimates(current_samples, species)
    return build_species_fact(
        materialize(
            lookup_join(
                estimates.drop(LOCATION.key),
                star[LOCATION.table],
                POSITION_FIELDS,
                stored=True,
            )
        )
    )
