"""K-means (Lloyd, 1982) as one grouped aggregation per iteration.

Implemented on DataFrames because MLlib's estimator supports neither custom initial centres nor
fitting several values of k in shared scans. Callers should cache the input, which is scanned once
per iteration.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from hydroprofile.models.centres import (
    NEAREST,
    CENTRE_SET_ID,
    SQUARED_DISTANCE,
    Centres,
    assign_nearest_centres,
)
from hydroprofile.models.scaling import fit_scaling
from hydroprofile.models.seeding import init_centres
from hydroprofile.runtime import small_table
from hydroprofile.schema import MEASURES, SEED, prefixed

WATER_MASSES = 4
MAX_ITERATIONS = 20
TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Clustering:
    """The result of assigning every row to the nearest of ``centres``.

    ``means`` holds the cluster means, used as the next centres. An empty cluster keeps its centre.
    """

    centres: Centres
    means: Centres
    sizes: np.ndarray
    within_ss: float
    iterations: int

    @property
    def moves(self) -> np.ndarray:
        """The distance from each centre to its cluster mean, in standardised units."""
        return np.linalg.norm(
            self.means.standardised - self.centres.standardised, axis=1
        )

    @property
    def total_ss(self) -> float:
        """The total sum of squares in standardised units: n - 1 per non-constant feature."""
        scaling = self.centres.scaling
        return float(
            sum(scaling.n_rows - 1 for name in scaling.features if scaling.factor(name))
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre with its standardised coordinates and cluster size."""
        feature_ddl = ", ".join(
            f"{prefixed('z', name)} double" for name in self.centres.scaling.features
        )
        clusters = zip(self.centres.standardised.tolist(), self.sizes.tolist())
        rows = [
            (cluster_id, *point, size)
            for cluster_id, (point, size) in enumerate(clusters)
        ]
        return small_table(spark, rows, f"cluster_id int, {feature_ddl}, n_rows bigint")

    def profile_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty cluster with its size and feature means in original units."""
        feature_ddl = ", ".join(
            f"{prefixed('avg', name)} double" for name in self.means.scaling.features
        )
        clusters = zip(self.sizes.tolist(), self.means.points.tolist())
        rows = [
            (cluster_id, size, *mean)
            for cluster_id, (size, mean) in enumerate(clusters)
            if size
        ]
        return small_table(spark, rows, f"cluster_id int, n_rows bigint, {feature_ddl}")


def fit_kmeans(
    points: DataFrame,
    k: int = WATER_MASSES,
    features: Sequence[str] = MEASURES,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Fit k-means with ``k`` clusters, or fewer if there are fewer distinct points."""
    return fit_kmeans_sweep(points, [k], features, seed, max_iterations)[k]


def fit_kmeans_sweep(
    points: DataFrame,
    k_values: Sequence[int],
    features: Sequence[str] = MEASURES,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means for each k. Each fit stops once its relative cost reduction is within tolerance."""

    def has_converged(clustering: Clustering) -> bool:
        return (
            clustering.sizes @ clustering.moves**2 <= TOLERANCE * clustering.within_ss
        )

    initial_sets = init_centres(points, fit_scaling(points, features), k_values, seed)
    return dict(
        zip(k_values, _iterate(points, initial_sets, has_converged, max_iterations))
    )


def refine_centres(
    points: DataFrame,
    initial_centres: Centres,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Iterate from the given centres until none moves more than ``tolerance`` standardised units."""

    def has_converged(clustering: Clustering) -> bool:
        return bool(np.all(clustering.moves <= tolerance))

    return _iterate(points, [initial_centres], has_converged, max_iterations)[0]


def explained_variation(spark: SparkSession, sweep: dict[int, Clustering]) -> DataFrame:
    """Return one row per k with the fraction of variance explained by its clustering."""
    rows = [
        (
            k,
            int(c.sizes.sum()),
            c.total_ss,
            c.within_ss,
            _fraction_explained(c.within_ss, c.total_ss),
        )
        for k, c in sweep.items()
    ]
    schema = "k int, n_rows bigint, total_ss double, within_ss double, explained_share double"
    return small_table(spark, rows, schema)


def _fraction_explained(within_ss: float, total_ss: float) -> float | None:
    return 1 - within_ss / total_ss if total_ss else None


def _iterate(
    points: DataFrame,
    initial_sets: Sequence[Centres],
    has_converged: Callable[[Clustering], bool],
    max_iterations: int,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all unconverged centre sets together, with one scan per iteration."""
    if max_iterations < 1:
        raise ValueError(f"K-means needs at least one iteration, not {max_iterations}")
    results = [_build_clustering(centres, [], 0) for centres in initial_sets]
    active_indices = [i for i, centres in enumerate(initial_sets) if len(centres)]
    for iteration in range(1, max_iterations + 1):
        if not active_indices:
            break
        centre_sets = [results[i].means for i in active_indices]
        sums = _cluster_sums(points, centre_sets)
        for set_id, i in enumerate(active_indices):
            set_sums = [row for row in sums if row[CENTRE_SET_ID] == set_id]
            results[i] = _build_clustering(centre_sets[set_id], set_sums, iteration)
        active_indices = [i for i in active_indices if not has_converged(results[i])]
    return results


def _cluster_sums(points: DataFrame, centre_sets: Sequence[Centres]) -> list[Row]:
    columns = (SQUARED_DISTANCE, *centre_sets[0].scaling.features)
    sums = [expr(f"sum({name}) AS {name}") for name in columns]
    by_cluster = assign_nearest_centres(points, centre_sets).groupBy(
        CENTRE_SET_ID, NEAREST
    )
    return by_cluster.agg(expr("count(*) AS _size"), *sums).collect()


def _build_clustering(
    centres: Centres, sums: Sequence[Row], iterations: int
) -> Clustering:
    means = centres.points.copy()
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in sums:
        sizes[row[NEAREST]] = row["_size"]
        means[row[NEAREST]] = [
            row[name] / row["_size"] for name in centres.scaling.features
        ]
    within_ss = float(sum(row[SQUARED_DISTANCE] for row in sums))
    return Clustering(
        centres, Centres(centres.scaling, means), sizes, within_ss, iterations
    )
