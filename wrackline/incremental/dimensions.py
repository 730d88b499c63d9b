"""Incremental dimension loads. Existing members keep their surrogate keys, so stored facts stay valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.operators.frames import union_all
from wrackline.operators.joins import null_safe_join
from wrackline.operators.pruning import prune_by_value_ranges
from wrackline.operators.ranking import number_rows
from wrackline.session import fits_broadcast
from wrackline.sources.scratch import materialize
from wrackline.sources.store import Transaction
from wrackline.warehouse.dimensions import (
    stack_distinct_values,
    with_calendar,
    with_dim_name,
)
from wrackline.warehouse.model import COLUMNS, DATE, LOCATION, Dimension, table_schema


def append_new_members(
    txn: Transaction, dimensions: Sequence[Dimension], samples: DataFrame
) -> None:
    """Append members that appear in the cleaned samples but are missing from the dimensions.

    New ids continue the existing sequence without gaps, in natural key order. The dimensions are
    stacked and processed together, so the number of shuffles is independent of the number of dimensions.
    """
    incoming = with_dim_name(stack_distinct_values(samples, dimensions), dimensions)
    existing = {dim: _read_members(txn, dim) for dim in dimensions}
    pruned = [
        prune_by_value_ranges(df, samples, "latitude") if dim == LOCATION else df
        for dim, df in existing.items()
    ]
    new_members = number_rows(
        _find_new_members(union_all(pruned), incoming), incoming.columns, "place"
    )

    row_numbers_and_ids = union_all([new_members, *existing.values()]).select(
        "dim_name", "place", "id"
    )
    id_offsets = dict(
        row_numbers_and_ids.groupBy("dim_name")
        .agg(F.expr("coalesce(max(id), 0) + 1 - min(place)"))
        .collect()
    )
    new_id = (
        F.col("place")
        + typed_literal(id_offsets, "map<string,bigint>")[F.col("dim_name")]
    )
    members = new_members.withColumns({dim.key: new_id for dim in dimensions})
    if DATE in dimensions:
        members = with_calendar(members)
    txn.append_split(
        members,
        F.col("dim_name"),
        {dim.table: COLUMNS[dim.table] for dim in dimensions},
    )


def _read_members(txn: Transaction, dimension: Dimension) -> DataFrame:
    members = txn.read(dimension.table, if_absent=table_schema(dimension.table))
    return members.selectExpr(
        f"'{dimension.table}' AS dim_name", *dimension.fields, f"{dimension.key} AS id"
    )


def _find_new_members(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    if not fits_broadcast(existing):
        # Semi-join to the incoming members first, so a large dimension is scanned without being shuffled.
        incoming = materialize(incoming)
        existing = null_safe_join(existing, incoming, incoming.columns, "left_semi")
    return null_safe_join(incoming, existing, incoming.columns, "left_anti")
