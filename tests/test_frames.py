"""Test DataFrame reshaping operators."""

from __future__ import annotations

from tests.support import collect_sorted
from wrackline.operators.frames import union_all


def test_union_all_keeps_all_columns_in_first_seen_order(spark):
    projections = [
        ["1 AS a"],
        ["2 AS b", "2 AS a"],
        ["3 AS c", "3 AS a"],
        ["4 AS d", "4 AS a"],
        ["5 AS b", "5L AS a"],
    ]
    union_df = union_all(
        spark.range(1).selectExpr(*projection) for projection in projections
    )
    assert union_df.dtypes == [
        ("a", "bigint"),
        ("b", "int"),
        ("c", "int"),
        ("d", "int"),
    ]
    assert collect_sorted(union_df.fillna(0)) == [
        (1, 0, 0, 0),
        (2, 2, 0, 0),
        (3, 0, 3, 0),
        (4, 0, 0, 4),
        (5, 5, 0, 0),
    ]
