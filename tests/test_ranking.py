"""Test distributed row numbering, running totals and quantiles against results computed in Python."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, max_partition_fraction, collect_sorted
from wrackline.operators import quantiles, ranking
from wrackline.operators.totals import update_totals
from wrackline.sources.scratch import materialize


def test_row_numbers_are_consecutive_across_partitions(spread_out):
    values = [None, *Random(1).sample(range(-500, 500), 200)]
    numbered_df = ranking.number_rows(
        create_df(spread_out, "value int", zip(values)), ["value"], "place", after=10
    )
    assert collect_sorted(numbered_df) == list(
        enumerate([None, *sorted(values[1:])], start=11)
    )


def test_duplicate_rows_get_unique_row_numbers(spread_out):
    numbered_df = ranking.number_rows(
        create_df(spread_out, "value int", [(7,)] * 50).repartition(4), [], "place"
    )
    assert collect_sorted(numbered_df) == [
        (row_number, 7) for row_number in range(1, 51)
    ]


def test_key_ranks_handles_sparse_and_extreme_keys(spread_out):
    keys = [-(2**63), 2**63 - 1, 2**40, *range(-70, 200), *range(1_000, 9_000, 97)]
    df = create_df(spread_out, "key bigint", zip(keys))
    ranked_df = ranking.KeyRanks(df, "key").add_to(df, "place")
    assert collect_sorted(ranked_df) == list(enumerate(sorted(keys), start=1))


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_key_ranks_rejects_duplicate_or_null_keys(spark, keys):
    with pytest.raises(Exception, match="key is null or repeated"):
        ranking.KeyRanks(create_df(spark, "key bigint", zip(keys)), "key")


def test_running_totals_restart_in_each_group(spread_out):
    rng = Random(2)
    rows = [
        (rng.choice(["busy", "busy", "busy", "calm", None]), step, rng.randrange(5))
        for step in range(200)
    ]
    expected, running_totals = [], Counter()
    for group, step, weight in rows:
        expected.append((group, step, weight, running_totals[group]))
        running_totals[group] += weight
    weighted_df = create_df(spread_out, "kind string, step int, weight int", rows)
    assert collect_sorted(
        ranking.running_total(weighted_df, ["step"], "weight", ["kind"])
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "busy", [[("busy", 3_000)], [("busy", 5)] * 600], ids=["one row", "many equal rows"]
)
def test_repeat_rows_distributes_skewed_rows_across_partitions(spread_out, busy):
    repeat_counts = [*busy, ("twice", 2), ("twice", 2), ("never", 0), (None, 8)]
    repeated_df = ranking.repeat_rows(
        materialize(create_df(spread_out, "name string, n bigint", repeat_counts)),
        "n",
        "row_no",
    )
    row_numbers, names = zip(*collect_sorted(repeated_df))
    assert row_numbers == tuple(range(1, 3_013))
    assert Counter(names) == {"busy": 3_000, "twice": 4, None: 8}
    assert max_partition_fraction(repeated_df) < 0.6


def test_quartiles_match_numpy(spread_out):
    rng = Random(3)
    groups = {
        "heavy tail": [
            rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(301)
        ],
        "one bucket": [1 + rng.random() * 1e-9 for _ in range(200)],
        "mostly zero": [0.0] * 150 + [-0.0, 5e-324, -1e300, 1e300],
        "pair": [1.0, 2.0],
        "single": [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quartiles_df = quantiles.interpolated_quantiles(
        create_df(spread_out, "name string, value double", rows), ["name"], "value"
    )
    assert {name: stats for name, *stats in quartiles_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, [0.25, 0.5, 0.75])], rel=1e-14
        )
        for name, values in groups.items()
    }


def test_quartile_boundaries_match_ntile(spark):
    ranks_df = spark.range(1, 30).selectExpr(
        "id AS n_values", "explode(sequence(0, id - 1)) AS place"
    )
    tiles_df = ranks_df.selectExpr(
        "*", "ntile(4) OVER (PARTITION BY n_values ORDER BY place) AS tile"
    )
    match_condition = (
        "(tile = 1) = (place <= {first_end}) AND (tile = 4) = (place > {third_end})"
    )
    assert tiles_df.filter(
        ~F.expr(match_condition.format(**quantiles.NTILE_BOUNDARIES))
    ).isEmpty()


def test_values_at_ranks_treats_weights_as_row_counts(spread_out):
    rng = Random(4)
    rows = [
        (rng.choice([None, None, 1.0, 2.5]), float(i - 20), rng.randrange(1, 9))
        for i in range(60)
    ]
    expanded_rows = [
        (value, tiebreaker, offset)
        for value, tiebreaker, weight in sort_rows(rows)
        for offset in range(weight)
    ]
    ranks = range(0, len(expanded_rows), 23)
    weighted_df = create_df(spread_out, "value double, tie double, n int", rows)
    result_df = quantiles.values_at_ranks(
        weighted_df,
        [],
        ["value", "tie"],
        {f"at_{rank}": str(rank) for rank in ranks},
        "n",
    )
    assert result_df.collect() == [
        (len(expanded_rows), *[expanded_rows[rank] for rank in ranks])
    ]


def test_retracting_large_value_preserves_small_values_in_total(spark):
    schema = "kind string, measurement double, sign int"
    additions = [
        ("a", 1e300, 1),
        ("a", 0.1, 1),
        ("a", 1e-320, 1),
        (None, 2.0, 1),
        (None, None, 1),
        ("gone", 0.0, 1),
    ]
    retractions = [("a", 1e300, -1), (None, 2.0, -1), ("gone", 0.0, -1)]
    totals_df = update_totals(
        None, create_df(spark, schema, [*additions, ("untouched", 1.0, 1)]), ["kind"]
    )
    updated_df = update_totals(
        totals_df, create_df(spark, schema, retractions), ["kind"]
    )
    assert collect_sorted(updated_df.drop("parts")) == [
        (None, 1, None),
        ("a", 2, 0.1),
        ("gone", 0, None),
    ]
