"""Incremental group totals that support retractions without accumulating rounding error.

Adding a very large double to a sum and then subtracting it loses the smaller values. To avoid this,
each value is split into an integer mantissa and a base-2 exponent, and each group keeps one exact
integer sum per exponent. There are at most a few hundred exponents, and usually only a few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.operators.joins import null_safe_join

# With exponent steps of 8, a double's 53-bit mantissa fits in 64 bits even if the logarithm is off by one.
_EXPONENT_SQL = "int(greatest(floor(log2(abs(measurement)) / 8) * 8 - 53, -1074))"
_DIGITS_SQL = "CAST(bigint(measurement / pow(2, exponent)) AS decimal(38, 0))"

# The partial sum for null measurements sorts first, so the total is null only if no other follows it.
_TOTAL_SQL = "aggregate(parts, double(NULL), (sum, part) -> coalesce(sum, 0) + double(part.digits) * pow(2, part.exponent))"


def update_totals(
    stored: DataFrame | None, changes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the updated ``n_samples``, ``total`` and ``parts`` for each group affected by ``changes``.

    Each change has the ``by`` columns, a finite or null ``measurement`` and a ``sign``: 1 to add, -1
    to retract. ``stored`` holds the previous results. A fully retracted group is returned with 0 samples.
    """
    exponent = F.expr(f"nvl2(measurement, {_EXPONENT_SQL}, NULL)")
    partial_sums = changes.withColumn("exponent", exponent).selectExpr(
        *by, "exponent", "bigint(sign) AS n", f"{_DIGITS_SQL} * sign AS digits"
    )
    if stored is not None:
        affected_groups = null_safe_join(
            stored, changes.select(*by).distinct(), by, "left_semi"
        )
        partial_sums = partial_sums.unionByName(
            affected_groups.select(*by, F.inline("parts"))
        )
    partial_sums = partial_sums.groupBy(*by, "exponent").agg(
        F.sum("n").alias("n"), F.sum("digits").alias("digits")
    )
    groups = partial_sums.groupBy(*by).agg(
        F.expr("sum(n) AS n_samples"),
        F.expr(
            "array_sort(collect_list(IF(n > 0, struct(exponent, n, digits), NULL))) AS parts"
        ),
    )
    return groups.selectExpr(*by, "n_samples", f"{_TOTAL_SQL} AS total", "parts")
