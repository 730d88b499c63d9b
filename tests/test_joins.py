"""Test skew-aware joins against reference joins, and scan pruning by a batch's join keys."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.support import (
    create_df,
    sort_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted,
)
from wrackline.operators.joins import full_outer_join, lookup_join
from wrackline.operators.pruning import prune_by_value_ranges
from wrackline.session import fits_broadcast
from wrackline.sources.scratch import materialize


def generate_skewed_rows(hot_keys: list, seed: int, n_rows: int = 400) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            rng.choice(hot_keys) if rng.random() < 0.8 else float(rng.randrange(40)),
            row_id,
        )
        for row_id in range(n_rows)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_standard_join(spread_out, how):
    skewed_df = create_df(
        spread_out,
        "key double, number int",
        generate_skewed_rows([1.0, 99.0, None], seed=1),
    )
    lookup_df = create_df(
        spread_out,
        "key double, name string",
        [(None, "none"), *[(float(n), f"#{n}") for n in range(20)]],
    )
    assert collect_sorted(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted(skewed_df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_partitions(spread_out):
    skewed_df = create_df(
        spread_out,
        "key double, number int",
        generate_skewed_rows([1.0], seed=2, n_rows=2_000),
    )
    joined_df = lookup_join(
        skewed_df,
        create_df(spread_out, "key double, name string", [(1.0, "busy")]),
        ["key"],
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.6


def test_lookup_join_broadcasts_table_that_is_small_at_runtime(spark):
    lookup_df = spark.range(10**7).filter("id < 3").selectExpr("id AS key")
    assert not fits_broadcast(lookup_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(spark.range(10).selectExpr("id AS key"), lookup_df, ["key"])
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be a full join"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    ("busy_left", "busy_right"),
    [([1.0], [1.0]), ([1.0], [2.0]), ([98.0], [99.0]), ([None, -0.0], [None, 0.0])],
    ids=[
        "on both sides",
        "on one side each",
        "without a partner",
        "null and signed zero",
    ],
)
def test_full_outer_join_handles_hot_keys(spread_out, busy_left, busy_right):
    left = generate_skewed_rows(busy_left, seed=3, n_rows=150)
    right = generate_skewed_rows(busy_right, seed=4, n_rows=100)
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    expected += [(key, a, None) for key, a in left if key not in dict(right)]
    expected += [(key, None, b) for key, b in right if key not in dict(left)]
    input_dfs = create_df(spread_out, "key double, a int", left), create_df(
        spread_out, "key double, b int", right
    )
    joined_df = full_outer_join(*input_dfs, ["key"])
    assert collect_sorted(joined_df) == sort_rows(expected)
    assert max_partition_fraction(joined_df) < 0.6


@pytest.mark.parametrize(
    "wanted", [[], [None], [7], [-(2**62), 3, 5, None], [10, 11, 500, 999]]
)
def test_small_batch_prunes_large_table_scan(spread_out, wanted):
    pruned_df = prune_by_value_ranges(
        materialize(spread_out.range(1_000)),
        create_df(spread_out, "id bigint", zip(wanted)),
        "id",
    )
    actual_ids = {row.id for row in pruned_df.collect()}
    assert set(wanted) & set(range(1_000)) <= actual_ids and len(actual_ids) <= 6
    assert not actual_ids or re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id", get_physical_plan(pruned_df)
    )
