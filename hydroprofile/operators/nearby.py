"""Spatial join of query points to the readings within a distance and a pressure difference.

Positions are converted to Cartesian vectors, avoiding special cases at the date line and the poles,
and joined on a grid of cubes and pressure layers. Both sides are reduced to distinct positions and
hot grid cells are salted into tiles, so even a heavily queried mooring does not cause skew.
The readings are scanned twice, shuffled once and never persisted; vectors are computed after the
shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    col,
    cos,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from hydroprofile.functions.values import is_finite
from hydroprofile.operators.skew import salt_many_to_many, salted_lookup
from hydroprofile.runtime import checkpointed
from hydroprofile.schema import LATITUDE, LONGITUDE, PRESSURE, TEMPERATURE

EARTH_RADIUS_KM = 6371.0

_POSITION_COLUMNS = (LATITUDE, LONGITUDE, PRESSURE)
_JOIN_KEYS = ("cell", "tile")
_MAX_CELL_INDEX = 1e12


def readings_near(
    points: DataFrame, readings: DataFrame, max_km: float = 50.0, max_dbar: float = 25.0
) -> DataFrame:
    """Return nearby ``n_readings``, their temperature stats and ``nearest_km`` per ``point_id``.

    Uses great-circle distances. A point or reading without a valid position and a finite pressure
    matches nothing. An unmatched point has a count of 0 and nulls for the other statistics.
    """
    if min(max_km, max_dbar) <= 0:
        raise ValueError(
            "The greatest distance and pressure difference must be positive"
        )
    chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)
    radii = {"x": chord, "y": chord, "z": chord, "p": max_dbar}
    is_valid = (F.abs(LATITUDE) <= 90) & (F.abs(LONGITUDE) <= 360) & is_finite(PRESSURE)

    # Hash collisions between cells only add candidates, which the exact filter below rejects.
    cell = xxhash64(
        *[_cell_index(_to_cartesian()[axis], radius) for axis, radius in radii.items()]
    )
    candidates = readings.filter(is_valid).select(
        cell.alias("cell"), *_POSITION_COLUMNS, TEMPERATURE
    )
    valid_points = points.filter(is_valid).select(
        "point_id", *_POSITION_COLUMNS, struct(*_POSITION_COLUMNS).alias("place")
    )
    queries = (
        valid_points.select(*_POSITION_COLUMNS)
        .distinct()
        .withColumn("around", _to_cartesian())
    )
    for axis, radius in radii.items():
        first, last = (
            _cell_index(col("around")[axis] + factor * radius, radius)
            for factor in (-1.001, 1.001)
        )
        queries = queries.withColumn(axis, sequence(first, last))
    queries = queries.select(
        explode(array_distinct(_cell_hashes(*radii))).alias("cell"), *_POSITION_COLUMNS
    )

    candidates, queries = (
        df.repartition(*_JOIN_KEYS)
        for df in salt_many_to_many(candidates, queries, "cell")
    )
    candidates = (
        candidates.groupBy(*_JOIN_KEYS, *_POSITION_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.sum(TEMPERATURE).alias("total"),
            F.min(TEMPERATURE).alias("low"),
            F.max(TEMPERATURE).alias("high"),
        )
        .withColumns({f"at_{axis}": _to_cartesian()[axis] for axis in radii})
        .drop(*_POSITION_COLUMNS)
    )
    queries = queries.withColumns({axis: _to_cartesian()[axis] for axis in radii})

    dx, dy, dz, dp = (col(f"at_{axis}") - col(axis) for axis in radii)
    distance_sq = dx * dx + dy * dy + dz * dz
    match_stats = checkpointed(
        candidates.join(queries.hint("merge"), list(_JOIN_KEYS))
        .filter((F.abs(dp) <= max_dbar) & (distance_sq <= chord**2))
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("avg_temp"),
            F.min("low").alias("min_temp"),
            F.max("high").alias("max_temp"),
            (2 * EARTH_RADIUS_KM * asin(sqrt(F.min(distance_sq)) / 2)).alias(
                "nearest_km"
            ),
        )
    )
    match_stats = match_stats.withColumn("place", struct(*_POSITION_COLUMNS)).drop(
        *_POSITION_COLUMNS
    )
    position_stats = (
        valid_points.select("place").distinct().join(match_stats, "place", "left")
    )
    point_stats = salted_lookup(
        valid_points.select("point_id", "place"), position_stats, "place", "point_id"
    )
    invalid_points = points.filter(~is_valid.eqNullSafe(True)).select("point_id")
    result = point_stats.drop("place").unionByName(
        invalid_points, allowMissingColumns=True
    )
    return result.fillna({"n_readings": 0})


def _to_cartesian() -> Column:
    """Return a struct of Cartesian coordinates on the unit sphere, plus the pressure."""
    latitude = radians(LATITUDE)
    longitude = radians(LONGITUDE)
    return struct(
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
        col(PRESSURE).alias("p"),
    )


def _cell_index(value: Column, radius: float) -> Column:
    """Return the cell index on one axis. Cells are two radii wide, so a query usually spans two."""
    limit = lit(_MAX_CELL_INDEX)
    return floor(greatest(least(value / (2 * radius), limit), -limit))


def _cell_hashes(
    axis: str, *other_axes: str, chosen: tuple[Column, ...] = ()
) -> Column:
    """Hash every cell in the Cartesian product of the per-axis index arrays."""
    if not other_axes:
        return transform(axis, lambda index: xxhash64(*chosen, index))
    return flatten(
        transform(
            axis, lambda index: _cell_hashes(*other_axes, chosen=(*chosen, index))
        )
    )
