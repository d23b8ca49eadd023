"""Columns derived from a clean reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from hydroprofile.functions import aggregates
from hydroprofile.functions.keys import depth_band, year_month
from hydroprofile.schema import (
    BAND,
    BAND_EDGES,
    BAND_LABELS,
    DEPTH,
    LABEL,
    MONTH,
    PRESSURE,
    TEMPERATURE,
    TIME,
)


def with_depth_band(
    df: DataFrame,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
) -> DataFrame:
    """Add ``depth_range`` by bucketing the pressure into bands."""
    return df.withColumn(BAND, depth_band(PRESSURE, edges, labels))


def with_depth(df: DataFrame, divisor: float = 10.0) -> DataFrame:
    """Add ``depth_approx``, a rescaled pressure. With the default divisor it is not in metres."""
    return df.withColumn(DEPTH, col(PRESSURE) / divisor)


def with_year_month(df: DataFrame, time: str = TIME) -> DataFrame:
    """Add ``year_month``, the first seven characters of the time column."""
    return df.withColumn(MONTH, year_month(time))


def with_label(
    df: DataFrame, threshold: Column | float | None, column: str = TEMPERATURE
) -> DataFrame:
    """Add ``label``: 1.0 (warm) strictly above the threshold, else 0.0 (cold)."""
    return df.withColumn(LABEL, when(col(column) > lit(threshold), 1.0).otherwise(0.0))


def label_above_mean(df: DataFrame, column: str = TEMPERATURE) -> DataFrame:
    """Add ``threshold``, the global mean of ``column``, and the resulting binary ``label``."""
    threshold = lit(df.agg(aggregates.mean(column)).first()[0]).cast("double")
    return with_label(df.withColumn("threshold", threshold), threshold, column)
