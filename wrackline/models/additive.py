"""Additive models: an intercept plus one coefficient for each categorical feature of a row.

A feature is one level of a factor, such as the unit ``pieces/m3``, and each row stores its feature ids
in ``traits``. Null is treated as a separate level. Every feature in the training data is fitted, with
L2 regularization shrinking the rare ones. Unseen features contribute 0, so every row gets a finite
prediction. An optional ``weight`` column provides frequency weights.

A single pass aggregates feature co-occurrences. These are sufficient statistics for the fit, and their
size depends on the number of distinct features rather than the number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative residual at which the linear solver is considered converged.
RESIDUAL_TOLERANCE = 1e-14
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-6.
NEWTON_TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 50
# Each task aggregates about this many rows at a time to bound memory usage.
BLOCK_ROWS = 100_000
# Maximum dense matrix dimension. Features beyond it are fitted just as accurately but need more iterations.
DENSE_TRAITS = 2_048

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ConvergenceError(ArithmeticError):
    """Raised when a fit fails to converge. A partially fitted model is never returned."""


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and one coefficient in ``effects`` for each feature in ``ids``, which is sorted ascending."""

    intercept: float
    ids: np.ndarray
    effects: np.ndarray

    def effect_of(self, feature_ids: Column | str) -> Column:
        """Sum the coefficients for an array of feature ids. The array must have the same length in every row."""
        if not len(self.ids):
            return F.lit(0.0)
        # Unseen features get index -1, which selects the appended 0.
        feature_index = pd.Index(self.ids)
        effects = np.append(self.effects, 0)

        @F.arrow_udf("double")
        def sum_effects(id_lists: pa.Array) -> pa.Array:
            indices = feature_index.get_indexer(id_lists.flatten().to_numpy())
            return pa.array(effects[indices].reshape(len(id_lists), -1).sum(axis=1))

        return sum_effects(feature_ids)

    def prediction(self) -> Column:
        """Return the prediction for each row's ``traits``."""
        return self.effect_of("traits") + self.intercept


_ZERO_MODEL = AdditiveModel(0.0, np.zeros(0, np.int64), np.zeros(0))


def traits(factors: Mapping[str, str]) -> Column:
    """Build the ``traits`` column of hashed feature ids from a mapping of factor names to SQL expressions."""
    ids = [
        f"xxhash64('{name}', isnull({sql}), string({sql}))"
        for name, sql in factors.items()
    ]
    return F.expr(f"array({', '.join(ids)}) AS traits")


def fit_ridge(
    df: DataFrame, target: str, penalty: float, intercept_penalty: float = 0.0
) -> AdditiveModel:
    """Minimize squared error plus ``penalty`` times the squared coefficients. Empty input gives an all-zero model."""
    weight = F.zeroifnull(F.col("weight") if "weight" in df.columns else F.lit(1)).cast(
        "double"
    )
    weighted = df.select(
        "traits",
        weight.alias("weight"),
        F.zeroifnull(weight * F.col(target)).alias("total"),
    )
    pairs = weighted.mapInArrow(
        _sum_feature_pairs,
        "factor int, trait bigint, other bigint, weight double, total double",
    )
    sums = pairs.groupBy("factor", "trait", "other").agg(
        F.sum("weight"), F.sum("total")
    )
    sums = sums.toArrow().sort_by([("trait", "ascending"), ("other", "ascending")])
    return (
        _solve_normal_equations(
            *(column.to_numpy() for column in sums.columns), penalty, intercept_penalty
        )
        if len(sums)
        else _ZERO_MODEL
    )


def regress(
    df: DataFrame, target: str, is_training: Column, penalty: float = 3.0
) -> DataFrame:
    """Fit a ridge regression for ``target`` on the training rows and add ``predicted`` to all rows."""
    return df.withColumn(
        "predicted", fit_ridge(df.where(is_training), target, penalty).prediction()
    )


def classify(
    df: DataFrame, target: str, is_training: Column, penalty: float = 3.0
) -> DataFrame:
    """Fit a logistic regression for the boolean ``target`` on the training rows and add ``probability`` to all rows.

    Uses Newton's method (iteratively reweighted least squares), where each step is a weighted :func:`fit_ridge`.
    """

    def predict(model: AdditiveModel) -> DataFrame:
        return df.withColumn("logit", model.prediction()).withColumn(
            "probability", F.expr("1 / (1 + exp(-logit))")
        )

    weight = F.expr("greatest(probability * (1 - probability), 1e-15D)")
    working_response = (
        F.col("logit") + (F.col(target).cast("double") - F.col("probability")) / weight
    )
    model, params = _ZERO_MODEL, 0.0
    for _ in range(MAX_NEWTON_STEPS):
        train_df = (
            predict(model)
            .where(is_training)
            .withColumns({"weight": weight, "aim": working_response})
        )
        # Regularize the intercept too, or it would diverge when all rows belong to one class.
        model, prev_params = (
            fit_ridge(train_df, "aim", penalty, intercept_penalty=penalty),
            params,
        )
        params = np.append(model.effects, model.intercept)
        if np.abs(params - prev_params).max() < NEWTON_TOLERANCE:
            return predict(model).drop("logit")
    raise ConvergenceError(f"{target} was not learned in {MAX_NEWTON_STEPS} steps")


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    block = []
    for batch in filter(len, batches):
        block.append(batch)
        if sum(map(len, block)) >= BLOCK_ROWS:
            yield block
            block = []
    if block:
        yield block


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes and the distinct values. The small size hint helps the hash table stay in cache."""
    return pd.factorize(values, size_hint=1_024)


def _sum_feature_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``weight`` and ``total`` per block for each feature paired with itself and with each preceding feature."""
    for block in _group_batches(batches):
        measures = {
            name: np.concatenate([batch[name].to_numpy() for batch in block])
            for name in ("weight", "total")
        }
        id_matrices = [
            batch["traits"].flatten().to_numpy().reshape(len(batch), -1).T
            for batch in block
        ]
        factors = [
            _dictionary_encode(np.concatenate(parts))
            for parts in zip(*id_matrices, strict=True)
        ]
        for factor, (codes, ids) in enumerate(factors):
            for other_codes, other_ids in factors[: factor + 1]:
                pair_codes, pairs = _dictionary_encode(
                    codes * len(other_ids) + other_codes
                )
                left, right = np.divmod(pairs, len(other_ids))
                keys = {
                    "factor": np.full(len(pairs), factor, np.int32),
                    "trait": ids[left],
                    "other": other_ids[right],
                }
                yield pa.record_batch(
                    keys
                    | {
                        name: np.bincount(pair_codes, values)
                        for name, values in measures.items()
                    }
                )


def _solve_normal_equations(
    factor: np.ndarray,
    trait: np.ndarray,
    other: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    penalty: float,
    intercept_penalty: float,
) -> AdditiveModel:
    """Solve the normal equations from each feature pair's weight and target sum. Inputs must be sorted by ``trait``."""
    is_diagonal = trait == other
    ids = trait[is_diagonal]
    factor = factor[is_diagonal]
    counts = weight[is_diagonal]
    totals = total[is_diagonal]
    # The intercept is an extra feature present in every row. Each row has exactly one level of the first factor.
    n, is_first_factor = len(ids), factor == 0
    rows = np.append(np.searchsorted(ids, trait[~is_diagonal]), np.arange(n))
    cols = np.append(np.searchsorted(ids, other[~is_diagonal]), np.full(n, n))
    off_diagonal = np.append(weight[~is_diagonal], counts)
    diagonal = np.append(
        counts + penalty, counts[is_first_factor].sum() + intercept_penalty
    )

    def matvec(x: np.ndarray) -> np.ndarray:
        return (
            diagonal * x
            + np.bincount(rows, off_diagonal * x[cols], n + 1)
            + np.bincount(cols, off_diagonal * x[rows], n + 1)
        )

    is_largest_factor = np.append(factor == np.bincount(factor).argmax(), False)
    preconditioner = _build_preconditioner(
        diagonal, rows, cols, off_diagonal, is_largest_factor
    )
    solution = _conjugate_gradients(
        matvec,
        preconditioner,
        diagonal,
        np.append(totals, totals[is_first_factor].sum()),
    )
    # Shifting a constant between a factor's coefficients and the intercept leaves predictions unchanged, so rounding
    # errors accumulate in that direction. With an unpenalized intercept, each factor's exact coefficients sum to 0.
    factor_means = np.bincount(factor, solution[:n]) / np.bincount(factor)
    return AdditiveModel(
        float(solution[n] + factor_means.sum()),
        ids,
        solution[:n] - factor_means[factor],
    )


def _build_preconditioner(
    diagonal: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    off_diagonal: np.ndarray,
    is_largest_factor: np.ndarray,
) -> Callable:
    """Build a preconditioner for the symmetric matrix given by ``diagonal`` and ``off_diagonal`` at ``(rows, cols)``.

    Nearly collinear factors, such as nested grid cells, are identified only by the penalty, so without
    preconditioning the iteration count grows with the row count. This eliminates the highest-cardinality factor
    via a Schur complement (cheap, as its block is diagonal) and solves the highest-weight remaining features directly.
    """
    eliminated = np.flatnonzero(is_largest_factor)
    remaining = np.flatnonzero(~is_largest_factor)
    dense = remaining[np.argsort(-diagonal[remaining], kind="stable")[:DENSE_TRAITS]]
    n_dense = len(dense)
    n_selected = len(dense) + len(eliminated)
    positions = np.full(len(diagonal), n_selected, np.int32)
    positions[np.append(dense, eliminated)] = np.arange(n_selected)
    low = np.minimum(positions[rows], positions[cols])
    high = np.maximum(positions[rows], positions[cols])
    is_dense = high < n_dense
    is_cross = (low < n_dense) & (high >= n_dense) & (high < n_selected)
    cross_rows = high[is_cross] - n_dense
    cross_cols = low[is_cross]
    cross_values = off_diagonal[is_cross]
    pivots = diagonal[eliminated]

    # Diagonal jitter keeps the matrix positive definite when the penalty is lost to rounding.
    schur = np.diag(diagonal[dense] * (1 + 1e-10))
    schur[low[is_dense], high[is_dense]] = schur[high[is_dense], low[is_dense]] = (
        off_diagonal[is_dense]
    )
    for start in range(0, len(eliminated), DENSE_TRAITS):
        in_block = (cross_rows >= start) & (cross_rows < start + DENSE_TRAITS)
        block = np.zeros((min(DENSE_TRAITS, len(eliminated) - start), n_dense))
        block[cross_rows[in_block] - start, cross_cols[in_block]] = cross_values[
            in_block
        ] / np.sqrt(pivots[cross_rows[in_block]])
        schur -= block.T @ block
    inverse_cholesky = np.linalg.inv(np.linalg.cholesky(schur))

    def apply_preconditioner(aim: np.ndarray) -> np.ndarray:
        x = aim / diagonal
        reduced_rhs = aim[dense] - np.bincount(
            cross_cols, cross_values * x[eliminated][cross_rows], n_dense
        )
        x[dense] = inverse_cholesky.T @ (inverse_cholesky @ reduced_rhs)
        x[eliminated] -= (
            np.bincount(
                cross_rows, cross_values * x[dense][cross_cols], len(eliminated)
            )
            / pivots
        )
        return x

    return apply_preconditioner


def _conjugate_gradients(
    times: Callable, roughly_solved: Callable, diagonal: np.ndarray, aim: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``times(x) == aim`` by preconditioned conjugate gradients.

    ``times`` is the matrix-vector product, ``roughly_solved`` the preconditioner and ``diagonal`` the matrix diagonal.
    """
    solution = np.zeros_like(aim)
    residual = aim
    direction = roughly_solved(aim)
    rho = residual @ direction
    threshold = aim @ (aim / diagonal) * RESIDUAL_TOLERANCE**2
    for _ in range(100 * len(aim)):
        if residual @ (residual / diagonal) <= threshold:
            return solution
        product = times(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = roughly_solved(residual)
        rho, prev_rho = residual @ preconditioned_residual, rho
        direction = preconditioned_residual + rho / prev_rho * direction
    raise ConvergenceError("the normal equations were not solved")
