"""Grouping keys for readings: depth band, month and grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, floor, lit, substring, when

from hydroprofile.schema import (
    BAND,
    BAND_EDGES,
    BAND_LABELS,
    LATITUDE,
    LONGITUDE,
    PRESSURE,
    TIME,
)


def depth_band(
    pressure_col: str = PRESSURE,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
) -> Column:
    """Bin pressure into labelled bands. Lower edges are inclusive; outer bands are unbounded."""
    if not edges or list(edges) != sorted(edges) or len(labels) != len(edges) + 1:
        raise ValueError(
            "Depth bands need ascending edges and one more label than edges"
        )
    pressure = col(pressure_col)
    band = when(pressure < edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:]):
        band = band.when(pressure < edge, label)
    return band.otherwise(labels[-1])


def band_order(band_col: str = BAND, labels: Sequence[str] = BAND_LABELS) -> Column:
    """Return a sort key that orders band labels from shallow to deep."""
    return array_position(lit(list(labels)), col(band_col))


def year_month(time_col: str = TIME) -> Column:
    """Return the timestamp's first seven characters. Malformed values also produce month keys."""
    return substring(time_col, 1, 7)


def year_text(time_col: str = TIME) -> Column:
    """Return the timestamp's first four characters, without validation."""
    return substring(time_col, 1, 4)


def is_dated(time_col: str = TIME) -> Column:
    """Return whether the timestamp starts with a four-digit year and a month from 01 to 12."""
    return col(time_col).rlike("^[0-9]{4}-(0[1-9]|1[0-2])")


def calendar_year(time_col: str = TIME) -> Column:
    """Extract the year as an integer from a timestamp that satisfies :func:`is_dated`."""
    return year_text(time_col).try_cast("int")


def calendar_month(time_col: str = TIME) -> Column:
    """Extract the month (1-12) from a valid ``YYYY-MM`` prefix, without time zone conversion."""
    return substring(time_col, 6, 2).try_cast("int")


def grid_cell(column: str, cell_size: float) -> Column:
    """Return the grid cell index. Lower edges are inclusive, so -0.2 falls in cell -1."""
    if cell_size <= 0:
        raise ValueError(f"A cell size must be positive, not {cell_size}")
    return floor(col(column) / float(cell_size))


def map_cell(degrees: float) -> dict[str, Column]:
    """Return ``lat_bin`` and ``lon_bin`` columns. Coordinates are not range-checked or wrapped."""
    return {
        "lat_bin": grid_cell(LATITUDE, degrees),
        "lon_bin": grid_cell(LONGITUDE, degrees),
    }
