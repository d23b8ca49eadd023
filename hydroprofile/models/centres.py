"""Cluster centres and nearest-centre assignment.

Distances are Euclidean in standardised units, and longitude does not wrap. The centres are embedded
in the query plan, so assignment needs neither a join nor a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from hydroprofile.functions.values import sql_double, sql_fields
from hydroprofile.models.scaling import Scaling

CENTRE_SET_ID = "_set"
NEAREST = "_nearest"
SQUARED_DISTANCE = "_squared_distance"

# Above this many centres, one expression per centre generates code too large to JIT-compile.
MAX_UNROLLED = 8


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres in original units: a row of ``points`` per centre, a column per scaled feature."""

    scaling: Scaling
    points: np.ndarray

    def __len__(self) -> int:
        return len(self.points)

    @property
    def standardised(self) -> np.ndarray:
        """The centres in standardised units."""
        factors = [self.scaling.factor(name) for name in self.scaling.features]
        return np.where(
            factors, (self.points - list(self.scaling.mean.values())) * factors, 0.0
        )

    def assign(self, df: DataFrame, output_col: str = "cluster_id") -> DataFrame:
        """Add the index of the nearest centre (the lowest on ties) and the ``distance`` to it."""
        if len(self) == 0:
            return df.selectExpr(
                "*", f"int(NULL) AS {output_col}", "double(NULL) AS distance"
            )
        return (
            assign_nearest_centres(df, [self])
            .selectExpr(
                "*",
                f"{NEAREST} AS {output_col}",
                f"sqrt({SQUARED_DISTANCE}) AS distance",
            )
            .drop(CENTRE_SET_ID, NEAREST, SQUARED_DISTANCE)
        )


def assign_nearest_centres(df: DataFrame, centre_sets: Sequence[Centres]) -> DataFrame:
    """Replicate each row per centre set, adding the set id and the nearest centre in that set.

    All sets must share the same scaling.
    """
    if max(map(len, centre_sets)) <= MAX_UNROLLED:
        return _nearest_unrolled(df, centre_sets)
    return _nearest_in_numpy(df, centre_sets)


def _nearest_unrolled(df: DataFrame, centre_sets: Sequence[Centres]) -> DataFrame:
    """Assign nearest centres with one code-generated distance expression per centre.

    Coordinates are passed as columns rather than as literals in the expressions, so every k-means
    iteration reuses the code compiled for the first.
    """
    scaling = centre_sets[0].scaling
    k = max(map(len, centre_sets))
    centre_cols = [
        [f"_centre_{j}_{name}" for name in scaling.features] for j in range(k)
    ]
    fields = [name for centre in centre_cols for name in centre]
    # Pad smaller sets by repeating their centres. Ties resolve to the original, lower index.
    padded = [
        sql_fields(fields, np.resize(centres.points, len(fields)))
        for centres in centre_sets
    ]
    structs = ", ".join(
        f"struct({set_id} AS {CENTRE_SET_ID}, {values})"
        for set_id, values in enumerate(padded)
    )
    sq_dist_cols = [f"_squared_{j}" for j in range(k)]
    sq_dist_exprs = [
        f"{_squared_distance(scaling, c)} AS {s}"
        for c, s in zip(centre_cols, sq_dist_cols)
    ]
    min_sq_dist = f"least({', '.join(sq_dist_cols)})" if k > 1 else sq_dist_cols[0]
    cases = " ".join(f"WHEN {column} THEN {j}" for j, column in enumerate(sq_dist_cols))
    return (
        df.selectExpr("*", f"inline(array({structs}))")
        .selectExpr("*", *sq_dist_exprs)
        .selectExpr("*", f"{min_sq_dist} AS {SQUARED_DISTANCE}")
        .selectExpr("*", f"CASE {SQUARED_DISTANCE} {cases} ELSE 0 END AS {NEAREST}")
        .drop(*fields, *sq_dist_cols)
    )


def _nearest_in_numpy(df: DataFrame, centre_sets: Sequence[Centres]) -> DataFrame:
    """Assign nearest centres for large sets in a pandas UDF, one centre at a time to bound memory."""
    features = centre_sets[0].scaling.features
    weights = np.array([centre_sets[0].scaling.factor(name) ** 2 for name in features])[
        :, None
    ]
    points_by_set = [centres.points for centres in centre_sets]

    @pandas_udf(f"{SQUARED_DISTANCE} double, {NEAREST} int")
    def find_nearest(set_ids: pd.Series, batch: pd.DataFrame) -> pd.DataFrame:
        min_sq_dist = np.zeros(len(batch))
        cluster_ids = np.zeros(len(batch), dtype=np.int32)
        for set_id, points in enumerate(points_by_set):
            indices = np.flatnonzero(set_ids == set_id)
            values = batch.to_numpy().T[:, indices]
            running_min = np.full(len(indices), np.inf)
            for j, point in enumerate(points):
                sq_dist = ((values - point[:, None]) ** 2 * weights).sum(axis=0)
                cluster_ids[indices[sq_dist < running_min]] = j
                running_min = np.minimum(running_min, sq_dist)
            min_sq_dist[indices] = running_min
        return pd.DataFrame({SQUARED_DISTANCE: min_sq_dist, NEAREST: cluster_ids})

    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(centre_sets) - 1})) AS {CENTRE_SET_ID}"
    )
    assigned_df = exploded_df.withColumn(
        "_found", find_nearest(CENTRE_SET_ID, struct(*features))
    )
    return assigned_df.select("*", "_found.*").drop("_found")


def _squared_distance(scaling: Scaling, centre_cols: Sequence[str]) -> str:
    terms = [
        f"({name} - {centre_col}) * ({name} - {centre_col}) * {sql_double(scaling.factor(name) ** 2)}"
        for name, centre_col in zip(scaling.features, centre_cols)
        if scaling.factor(name)
    ]
    return " + ".join(terms) or "0D"
