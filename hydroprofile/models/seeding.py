"""Centre initialisation for k-means.

A single scan aggregates the points into a coarse grid of bounded size. Several k-means++ restarts
(Arthur and Vassilvitskii, 2007) then run on that summary without further scans. Using the best one
avoids poor local optima and leaves only a few iterations over the full data to converge.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

from hydroprofile.models.centres import Centres
from hydroprofile.models.scaling import Scaling

# The grid extends this many standard deviations from the mean. The number of bins per axis depends
# only on the number of features and is chosen so the grid has at most ``MAX_CELLS`` cells.
_GRID_EXTENT = 4.25
_MAX_BINS_PER_AXIS = 17
MAX_CELLS = 100_000

_NUM_RESTARTS = 8
_SUMMARY_ITERATIONS = 30

# Points closer than this, in standardised units, differ only by floating-point noise.
_SAME_POINT_TOLERANCE = 1e-9


def init_centres(
    points: DataFrame, scaling: Scaling, counts: Sequence[int], seed: int
) -> list[Centres]:
    """Return k initial centres for each k in ``counts``, capped at the number of distinct points.

    Centres are sorted ascending by the last feature, so numbering is independent of the restart.
    """
    if min(counts) < 1:
        raise ValueError("A cluster count must be at least 1")
    cells, weights = _grid_summary(points, scaling)
    if len(cells) == 0:
        return [cells for _ in counts]
    fallback = _add_farthest(points, cells, max(counts))
    centre_sets = [
        (
            _best_restart_centres(cells, weights, k, seed)
            if k < len(cells)
            else fallback[:k]
        )
        for k in counts
    ]
    return [Centres(scaling, centres[np.lexsort(centres.T)]) for centres in centre_sets]


def _grid_summary(points: DataFrame, scaling: Scaling) -> tuple[Centres, np.ndarray]:
    """Return the centroid and point count of each non-empty grid cell."""
    features = scaling.features
    rows = (
        points.groupBy(_cell_id(scaling)).agg(count("*"), *map(avg, features)).collect()
    )
    summary = np.array(sorted(rows), dtype=float).reshape(len(rows), len(features) + 2)
    return Centres(scaling, summary[:, 2:]), summary[:, 1]


def _cell_id(scaling: Scaling) -> Column:
    """Return each point's grid cell id, which is negative for points outside the grid.

    Those points are bucketed by their first out-of-range axis and the log of the distance along it.
    This separates outliers of different magnitudes using fewer than 256 extra cells per axis.
    """
    z_scores = [scaling.z(name) for name in scaling.features]
    n_bins = min(int(MAX_CELLS ** (1 / len(z_scores))), _MAX_BINS_PER_AXIS)
    in_grid_id, outlier_ids = lit(0), []
    for axis, z in enumerate(z_scores):
        in_grid_id = in_grid_id * n_bins + floor((z / _GRID_EXTENT + 1) * n_bins / 2)
        log_bucket = floor(signum(z) * 2 * log2(F.abs(z)))
        outlier_ids.append(
            when(F.abs(z) >= _GRID_EXTENT, log_bucket - 256 * axis - 128)
        )
    return coalesce(*outlier_ids, in_grid_id)


def _add_farthest(points: DataFrame, centres: Centres, k: int) -> np.ndarray:
    """Extend to ``k`` centres by farthest-first traversal.

    Needed when outliers compress all other points into a few cells.
    """
    features = centres.scaling.features
    while len(centres) < k:
        assigned = centres.assign(points.select(features))
        distance, *point = assigned.agg(F.max(struct("distance", *features))).first()[0]
        if distance < _SAME_POINT_TOLERANCE:
            break
        centres = Centres(centres.scaling, np.vstack([centres.points, point]))
    return centres.points


def _best_restart_centres(
    cells: Centres, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, k])
    z = cells.standardised
    candidates = [
        _run_weighted_kmeans(z, weights, _sample_centres(z, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    ]
    best = min(
        candidates,
        key=lambda centres: weights @ _squared_distances(z, centres).min(axis=1),
    )
    scaling = cells.scaling
    stddevs = [
        scaling.stddev[name] if scaling.factor(name) else 0.0
        for name in scaling.features
    ]
    return best * stddevs + list(scaling.mean.values())


def _sample_centres(
    z: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = []
    sampling_weights = weights
    min_sq_dist = np.inf
    while len(centres) < k:
        centres.append(
            z[rng.choice(len(z), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_dist = np.minimum(min_sq_dist, ((z - centres[-1]) ** 2).sum(axis=1))
        sampling_weights = weights * min_sq_dist
    return np.array(centres)


def _run_weighted_kmeans(
    z: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    weighted = (z * weights[:, None]).T
    for _ in range(_SUMMARY_ITERATIONS):
        labels = _squared_distances(z, centres).argmin(axis=1)
        cluster_sizes = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centres)) for coords in weighted]
        )
        new_centres = np.divide(
            sums, cluster_sizes, out=centres.copy(), where=cluster_sizes > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _squared_distances(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each cell to each centre, minus the cell's squared norm."""
    return (centres**2).sum(axis=1) - 2 * z @ centres.T
