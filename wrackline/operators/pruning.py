"""Data skipping for matching a small batch against a large stored table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.session import fits_broadcast

MAX_RANGES = 32


def prune_by_value_ranges(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the ``stored`` rows that match ``batch`` on the finite numeric ``column``.

    The batch's values are covered by a few tight range predicates, which are pushed down to the Parquet
    scan. If the files are sorted by the column, pages outside the ranges are skipped. ``batch`` is read twice.
    """
    if fits_broadcast(stored):
        return stored
    values = batch.select(column).dropna()
    min_max_aggs = (F.min(column), F.max(column))
    min_value, max_value = values.agg(*min_max_aggs).first()
    ranges = values.groupBy(
        F.width_bucket(column, F.lit(min_value), F.lit(max_value), MAX_RANGES - 1)
    ).agg(*min_max_aggs)
    return stored.filter(
        reduce(
            or_,
            [F.col(column).between(*row[1:]) for row in ranges.collect()],
            F.lit(False),
        )
    )
