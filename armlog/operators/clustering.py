"""Deterministic, near-optimal k-means for large, low-dimensional datasets.

A single run of Lloyd's algorithm can converge to a poor local optimum, and restarts on the full
dataset are expensive. Each pass therefore assigns points to their nearest centre, as Lloyd's
algorithm does, but aggregates them into grid cells that widen with distance from that centre
(Har-Peled and Mazumdar, 2004). The number of cells is logarithmic in the number of points, and
the restarts run on this weighted coreset.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    sign,
    var_pop,
)

_MAX_PASSES = 100
_MIN_GAIN = 0.002
_CELLS_PER_RADIUS = 6
_N_RESTARTS = 40
_LLOYD_STEPS = 10_000
_DECIMALS = 9


def fit_kmeans(df: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Return up to ``k`` sorted cluster centres. ``columns`` should already be standardised."""
    centres = np.zeros((1, len(columns)))
    cost = float(len(columns))
    for _ in range(_MAX_PASSES):
        means, weights, within_cell_cost = _aggregate_grid_cells(
            df, columns, centres, math.sqrt(cost)
        )
        if not len(means):
            break
        rng = np.random.default_rng(0)
        initialisations = [
            centres,
            *(
                _init_kmeans_plus_plus(means, weights, k, rng)
                for _ in range(_N_RESTARTS)
            ),
        ]
        coreset_cost, centres = min(
            (_run_lloyd(means, weights, init) for init in initialisations),
            key=_cost_sort_key,
        )
        cost, previous_cost = coreset_cost + within_cell_cost, cost
        if not 0 < cost < previous_cost * (1 - _MIN_GAIN):
            break
    else:
        raise ArithmeticError(f"the centres still improve after {_MAX_PASSES} passes")
    return np.unique(centres, axis=0)


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre for each row."""
    distance_exprs = (
        " + ".join(f"pow(`{name}` - ({x!r}D), 2)" for name, x in zip(columns, centre))
        for centre in centres.tolist()
    )
    candidates = (
        expr(f"struct({d} AS distance, {i} AS index)")
        for i, d in enumerate(distance_exprs)
    )
    return array_min(array(*candidates))["index"]


def _aggregate_grid_cells(
    df: DataFrame, columns: Sequence[str], centres: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cell means, each cell's fraction of the points and the within-cell variance."""
    centre_index = col("_centre")
    offsets = (
        col(name) - lit(coords)[centre_index]
        for name, coords in zip(columns, centres.T.tolist())
    )
    # Apply asinh to the absolute value: Spark's asinh loses all precision on large negative inputs.
    cell_keys = (
        floor(sign(x) * asinh(F.abs(x) / radius) * _CELLS_PER_RADIUS) for x in offsets
    )
    cells = (
        df.withColumn("_centre", nearest_centre(columns, centres))
        .groupBy(centre_index, *cell_keys)
        .agg(
            *(avg(name).alias(name) for name in columns),
            count("*").alias("_n"),
            sum(var_pop(name) for name in columns).alias("_scatter"),
        )
        .toArrow()
    )
    # Floating-point sums vary slightly between runs; round them to keep the restarts deterministic.
    means = np.column_stack([cells[name].to_numpy() for name in columns]).round(
        _DECIMALS
    )
    counts = cells["_n"].to_numpy()
    order = np.lexsort(means.T)
    weights = counts / max(counts.sum(), 1)
    return means[order], weights[order], float(weights @ cells["_scatter"].to_numpy())


def _squared_distances(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (centres[:, [axis]] - means[:, axis]) ** 2 for axis in range(means.shape[1])
    )


def _init_kmeans_plus_plus(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres using weighted k-means++."""
    centres = means[[rng.choice(len(means), p=weights)]]
    while (
        len(centres) < k
        and (
            cell_costs := weights * _squared_distances(means, centres).min(axis=0)
        ).any()
    ):
        centres = np.vstack(
            [centres, means[rng.choice(len(means), p=cell_costs / cell_costs.sum())]]
        )
    return centres


def _run_lloyd(
    means: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(_LLOYD_STEPS):
        labels = _squared_distances(means, centres).argmin(axis=0)
        membership = (labels == np.unique(labels)[:, None]) * weights
        centres, previous_centres = (
            membership @ means / membership.sum(axis=1, keepdims=True),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            return (
                float(weights @ _squared_distances(means, centres).min(axis=0)),
                centres,
            )
    raise ArithmeticError(f"the centres still move after {_LLOYD_STEPS} steps")


def _cost_sort_key(result: tuple[float, np.ndarray]) -> np.float32:
    """Return the cost as float32, so near-ties resolve to the earliest initialisation."""
    return np.float32(result[0])
