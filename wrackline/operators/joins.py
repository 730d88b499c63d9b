"""Joins that use salting to handle skewed keys.

Hot keys are detected by counting rows per hash slot. The number of slots depends on the session's
partition count rather than the data, so the counts are cheap to shuffle and collect. Rows in a hot
slot are split into salt buckets, and matching rows on the other side are replicated to every bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.functions.text import quoted
from wrackline.operators.frames import union_all
from wrackline.session import fits_broadcast, shuffle_partitions
from wrackline.sources.scratch import materialize

SLOTS_PER_PARTITION = 32
MIN_SLOTS = 4_096
# A slot is hot if it alone would fill this fraction of a partition.
HOT_KEY_FRACTION = 0.25
# Salt bucket size, in average-sized slots. Small buckets balance well even under hash partitioning.
SLOTS_PER_SALT_BUCKET = 8
MIN_PIECE_ROWS = 2_000
# A stream cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 32


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    stored: bool = False,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys
    are salted. A computed table is materialized first to determine its size; set ``stored`` if it
    is already read directly from files. Hot keys are detected from ``rows``, or from ``same_keys``
    if given, which should be a cheaper source of the same join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(keys)
    if not stored and not fits_broadcast(table):
        table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    n_salts = _piece_counts(rows if same_keys is None else same_keys, keys)
    if n_salts is None:
        return rows.join(table, keys, how)
    replicated = _replicate_for_salts(table, n_salts, "_piece")
    return (
        _add_salt(rows, n_salts, "_piece")
        .join(replicated, [*keys, "_piece"], how)
        .drop("_piece")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. As with ``USING``, each key column appears once."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in aliases.items()}
        )
    return joined.drop(*aliases.values())


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe, many-to-many full outer join that handles skew on either side.

    Apart from the keys, the two sides must have different column names.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(left, right, keys)
    if hot_keys is None:
        return null_safe_join(left, right, keys, "full")

    def salt_side(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        annotated = null_safe_join(rows, F.broadcast(hot_keys), keys, "left").fillna(
            {side: 1, other_side: 1, "_is_shared": False}
        )
        replicated = _replicate_for_salts(
            _add_salt(annotated, F.col(side), side), F.col(other_side), other_side
        )
        return replicated.withColumnRenamed("_is_shared", f"{side}_shared")

    sides = ["_left", "_right"]
    joined = null_safe_join(
        salt_side(left, *sides),
        salt_side(right, *reversed(sides)),
        [*keys, *sides],
        "full",
    )
    # Drop replicas that are unmatched in their salt bucket even though the key exists on the other side.
    is_valid = (
        "_left_shared = _right_shared OR NOT coalesce(_left_shared, _right_shared)"
    )
    return joined.filter(is_valid).drop(*sides, "_left_shared", "_right_shared")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return the hottest keys, capped at the slot count, with per-side salt counts and whether both sides have rows."""
    all_keys = union_all(
        [left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")]
    )
    n_salts = _piece_counts(all_keys, keys)
    if n_salts is None:
        return None
    n_slots = _get_slot_count(left.sparkSession)
    max_salts = n_slots // SLOTS_PER_SALT_BUCKET
    key_stats = (
        all_keys.filter(n_salts > 1)
        .groupBy(*keys)
        .agg(
            F.expr(
                f"int(least(count(_left) DIV {MIN_PIECE_ROWS} + 1, {max_salts})) AS _left"
            ),
            F.expr(
                f"int(least(count(_right) DIV {MIN_PIECE_ROWS} + 1, {max_salts})) AS _right"
            ),
            F.expr("count(_left) > 0 AND count(_right) > 0 AS _is_shared"),
            F.expr("count(*) AS _size"),
        )
    )
    return materialize(key_stats.orderBy(F.desc("_size")).limit(n_slots).drop("_size"))


def _get_slot_count(spark: SparkSession) -> int:
    return max(shuffle_partitions(spark) * SLOTS_PER_PARTITION, MIN_SLOTS)


def _piece_counts(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for the number of salt buckets a row's key needs, or None if no key is hot."""
    if rows.isStreaming:
        return F.lit(STREAM_SALT_BUCKETS)
    n_slots = _get_slot_count(rows.sparkSession)
    slot = F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")
    slot_sizes = dict(rows.groupBy(slot).count().collect())
    n_rows = sum(slot_sizes.values())
    bucket_size = max(n_rows * SLOTS_PER_SALT_BUCKET / n_slots, MIN_PIECE_ROWS)
    hot_threshold = max(
        n_rows * HOT_KEY_FRACTION / shuffle_partitions(rows.sparkSession),
        2 * bucket_size,
    )
    salt_counts = {
        slot_id: math.ceil(size / bucket_size)
        for slot_id, size in slot_sizes.items()
        if size > hot_threshold
    }
    return (
        typed_literal(
            [salt_counts.get(slot_id, 1) for slot_id in range(n_slots)], "array<int>"
        )[slot]
        if salt_counts
        else None
    )


def _add_salt(rows: DataFrame, n_salts: Column, name: str) -> DataFrame:
    # The salt must be deterministic across task retries. That rules out random values, and doubles,
    # whose sums depend on summation order. The partition id spreads rows that are otherwise identical.
    stable_columns = [
        quoted(column)
        for column, dtype in rows.dtypes
        if dtype in ("bigint", "int", "date")
    ]
    salt = F.xxhash64(F.spark_partition_id(), *stable_columns)
    return rows.withColumn(
        name, F.when(n_salts > 1, F.pmod(salt, n_salts).cast("int")).otherwise(0)
    )


def _replicate_for_salts(rows: DataFrame, n_salts: Column, name: str) -> DataFrame:
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), n_salts - 1)))
