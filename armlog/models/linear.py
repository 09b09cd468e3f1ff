"""Regularised linear and logistic regression, fitting one model per group in the same pass.

Each row has a ``features`` array whose length is fixed within a group. A distributed pass
aggregates the rows into per-group normal equations, so only these small systems are solved locally.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    log,
    size,
    transform,
    zip_with,
)

from armlog.operators.vector_sums import sum_vectors
from armlog.sources.scratch import materialize_lookup

_MAX_NEWTON_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is about this tolerance squared.
_STEP_TOLERANCE = 1e-4


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def normal_equations(
    df: DataFrame,
    keys: Sequence[str],
    target: Column,
    weight: Column | None = None,
    loss: Column | None = None,
) -> DataFrame:
    """Sum ``products`` (weight * x * x'), ``moments`` (target * x) and ``loss`` per group."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        x = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        targets, weights, losses = (
            batch[name].to_numpy() for name in ("target", "weight", "loss")
        )
        return np.concatenate(
            [[losses.sum()], targets @ x, ((x.T * weights) @ x).ravel()]
        )

    inputs = df.select(
        *keys,
        "features",
        target.alias("target"),
        (lit(1.0) if weight is None else weight).alias("weight"),
        (lit(0.0) if loss is None else loss).alias("loss"),
    )
    # With d features, the sums vector has 1 + d + d * d entries.
    totals = sum_vectors(inputs, keys, aggregate_batch).withColumn(
        "d", expr("int(sqrt(size(sums)))")
    )
    return totals.selectExpr(
        *keys,
        "sums[0] AS loss",
        "slice(sums, 2, d) AS moments",
        "slice(sums, 2 + d, d * d) AS products",
    )


def ridge_penalties(intercept_penalty: float, slope_penalty: float) -> Column:
    """Build the array of per-coefficient L2 penalties for a row of ``normal_equations``."""
    slope_penalties = array_repeat(lit(float(slope_penalty)), size("moments") - 1)
    return concat(array(lit(float(intercept_penalty))), slope_penalties)


def solve_normal_equations(penalty: Column, prior: Column | None = None) -> Column:
    """Solve a row of ``normal_equations`` for its coefficients.

    Each coefficient is shrunk towards its entry in ``prior`` (0 by default), with the strength
    given by its entry in ``penalty``.
    """

    @arrow_udf("array<double>")
    def solve(
        products: pa.Array, diagonals: pa.Array, rhs_vectors: pa.Array
    ) -> pa.Array:
        systems = zip(
            products.to_pylist(), diagonals.to_pylist(), rhs_vectors.to_pylist()
        )
        solutions = [
            np.linalg.solve(np.reshape(matrix, (len(rhs), -1)) + np.diag(diagonal), rhs)
            for matrix, diagonal, rhs in systems
        ]
        return pa.array(solutions, pa.list_(pa.float64()))

    rhs_col = col("moments")
    if prior is not None:
        rhs_col = transform(rhs_col, lambda moment, i: moment + penalty[i] * prior[i])
    return solve("products", penalty, rhs_col)


def fit_logistic(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ``coefficients`` per group, minimising logistic loss plus half their squared L2 norm.

    ``examples`` must have ``features``, whose first element is 1, and a ``label`` of 0 or 1. They
    are scanned once per Newton iteration, and groups that have converged are skipped.
    """
    log_odds = log((F.sum("label") + 2) / (F.sum(1 - col("label")) + 2))
    initial = examples.groupBy(*keys, size("features").alias("d")).agg(
        log_odds.alias("odds")
    )
    state = initial.selectExpr(
        *keys,
        "concat(array(odds), array_repeat(0D, d - 1)) AS coefficients",
        "coefficients AS accepted",
        "double('inf') AS best",
        "false AS done",
    )
    for _ in range(_MAX_NEWTON_ITERATIONS):
        state = materialize_lookup(state)
        pending = state.where("NOT done")
        if pending.isEmpty():
            return state.select(*keys, "coefficients")
        state = _newton_step(examples, list(keys), pending).unionByName(
            state.where("done")
        )
    raise ArithmeticError(f"no convergence within {_MAX_NEWTON_ITERATIONS} passes")


def _newton_step(examples: DataFrame, keys: list[str], state: DataFrame) -> DataFrame:
    """Take a Newton step if the objective decreased, else backtrack by halving the last step."""
    scored = (
        examples.join(state.select(*keys, "coefficients"), keys)
        .withColumn("score", dot("features", "coefficients"))
        .withColumn("chance", expr("1 / (1 + exp(-score))"))
    )
    equations = normal_equations(
        scored,
        keys,
        target=expr("chance * (1 - chance) * score + label - chance"),
        weight=expr("chance * (1 - chance)"),
        loss=expr("greatest(score, 0) + log1p(exp(-abs(score))) - label * score"),
    )
    candidates = equations.join(state, keys).withColumns(
        {
            "objective": col("loss") + dot("coefficients", "coefficients") / 2,
            "stepped": solve_normal_equations(ridge_penalties(1, 1)),
            "halved": expr("zip_with(accepted, coefficients, (a, b) -> (a + b) / 2)"),
        }
    )
    step_size = "array_max(zip_with(stepped, coefficients, (a, b) -> abs(a - b)))"
    return candidates.withColumn(
        "lower", expr("objective <= best * (1 + 1e-12)")
    ).selectExpr(
        *keys,
        "if(lower, stepped, halved) AS coefficients",
        "if(lower, coefficients, accepted) AS accepted",
        "least(objective, best) AS best",
        f"lower AND {step_size} < {_STEP_TOLERANCE} AS done",
    )
