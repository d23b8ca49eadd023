"""Water mass identification, by clustering or by assignment to predefined water types."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, from_json, get, lit

from hydroprofile.models import kmeans
from hydroprofile.models.centres import Centres
from hydroprofile.models.scaling import Scaling, as_points, fit_scaling
from hydroprofile.operators.charts import cluster_charts
from hydroprofile.operators.cleaning import keep_finite
from hydroprofile.runtime import persisted, small_table
from hydroprofile.schema import MEASURES, SEED, prefixed

CLUSTER = "cluster_id"
TYPE_ID = "type_id"
TYPE_NAME = "type_name"

# Water types are model parameters serialised with every task, so their number is capped.
MAX_TYPES = 10_000


@dataclass(frozen=True)
class WaterTypes:
    """Named cluster centres, sorted by id so that ties resolve to the lowest id."""

    ids: list[int]
    names: list[str]
    points: list[list[float]]
    scaling: Scaling

    @classmethod
    def from_table(cls, types: DataFrame, scaling: Scaling) -> "WaterTypes":
        """Collect the types whose measures are all finite. Distances will use ``scaling``."""
        features = scaling.features
        valid_types = keep_finite(types, features).select(TYPE_ID, TYPE_NAME, *features)
        rows = valid_types.orderBy(TYPE_ID).take(MAX_TYPES + 1)
        if len(rows) > MAX_TYPES:
            raise ValueError(f"At most {MAX_TYPES} water types are supported")
        ids = [row[TYPE_ID] for row in rows]
        names = [row[TYPE_NAME] for row in rows]
        return cls(ids, names, [list(row[2:]) for row in rows], scaling)

    @property
    def centres(self) -> Centres:
        """The types as cluster centres."""
        shape = len(self.ids), len(self.scaling.features)
        return Centres(self.scaling, np.array(self.points, dtype=float).reshape(shape))

    def assign(self, readings: DataFrame) -> DataFrame:
        """Add the nearest type's ``type_id`` and ``type_name``, and the ``distance`` to it."""
        index = col("_type_place")
        type_columns = {
            TYPE_ID: get(from_json(lit(json.dumps(self.ids)), "array<bigint>"), index),
            TYPE_NAME: get(
                from_json(lit(json.dumps(self.names)), "array<string>"), index
            ),
        }
        assigned = self.centres.assign(readings, "_type_place")
        return assigned.withColumns(type_columns).drop("_type_place")


def assign_water_types(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Assign each reading to its nearest type, using a scaling fitted on the readings."""
    return WaterTypes.from_table(types, fit_scaling(readings, MEASURES)).assign(
        readings
    )


def refine_water_types(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Run k-means with ``types`` as the initial centres, preserving their ids and names."""
    with persisted(as_points(readings)) as points:
        initial = WaterTypes.from_table(types, fit_scaling(points, MEASURES))
        result = kmeans.refine_centres(points, initial.centres)
    refined = zip(
        initial.ids, initial.names, result.sizes.tolist(), result.means.points.tolist()
    )
    rows = [(*metadata, *centre, result.iterations) for *metadata, centre in refined]
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    schema = f"{TYPE_ID} bigint, {TYPE_NAME} string, n_rows bigint, {measures_ddl}, rounds int"
    return small_table(readings.sparkSession, rows, schema)


def find_water_masses(
    readings: DataFrame, k: int = kmeans.WATER_MASSES, seed: int = SEED
) -> kmeans.Clustering:
    """Cluster all readings by their standardised measures."""
    with persisted(as_points(readings)) as points:
        return kmeans.fit_kmeans(points, k, seed=seed)


def compare_cluster_counts(
    readings: DataFrame, counts: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return the explained variance for each candidate number of clusters."""
    with persisted(as_points(readings)) as points:
        sweep = kmeans.fit_kmeans_sweep(points, counts, seed=seed)
    return kmeans.explained_variation(readings.sparkSession, sweep)


def cluster_profile(assigned: DataFrame, cluster_col: str = CLUSTER) -> DataFrame:
    """Return each non-empty cluster's row count and mean measures in original units."""
    means = [avg(name).alias(prefixed("avg", name)) for name in MEASURES]
    return assigned.groupBy(cluster_col).agg(count("*").alias("n_rows"), *means)


def pooled_profile(profiles: DataFrame, cluster_col: str = CLUSTER) -> DataFrame:
    """Combine partial :func:`cluster_profile` results, weighting the means by row count."""
    n_rows = F.sum("n_rows")
    columns = [prefixed("avg", name) for name in MEASURES]
    means = [
        (F.sum(col("n_rows") * col(name)) / n_rows).alias(name) for name in columns
    ]
    return profiles.groupBy(cluster_col).agg(n_rows.alias("n_rows"), *means)


def describe_water_masses(
    points: DataFrame, k: int = kmeans.WATER_MASSES, seed: int = SEED
) -> dict[str, DataFrame]:
    """Fit k-means and return centre, profile and chart tables. The caller caches ``points``."""
    spark = points.sparkSession
    clustering = kmeans.fit_kmeans(points, k, seed=seed)
    charts = cluster_charts(clustering.centres.assign(points, CLUSTER), CLUSTER)
    return {
        "cluster_centers": clustering.centre_table(spark),
        "water_mass_profile": clustering.profile_table(spark),
        **charts,
    }
