"""Chart-ready tables. Scatter plots are binned into grid counts so they cover every reading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from hydroprofile.functions.keys import grid_cell, map_cell, year_month
from hydroprofile.operators.distributions import density, histogram
from hydroprofile.runtime import checkpointed, run_in_parallel
from hydroprofile.schema import MONTH, PRESSURE, TEMPERATURE

# Default bin widths, in degrees of latitude/longitude, dbar and degrees Celsius respectively.
MAP_STEP = 1.0
PRESSURE_STEP = 50.0
TEMPERATURE_STEP = 1.0


def pressure_temperature_grid(
    readings: DataFrame,
    pressure_step: float = PRESSURE_STEP,
    temperature_step: float = TEMPERATURE_STEP,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the readings in each non-empty pressure-temperature bin."""
    bins = _pressure_temperature_bins(pressure_step, temperature_step)
    return (
        readings.withColumns(bins)
        .groupBy(*by, *bins)
        .agg(*_count_and_mean_aggs())
        .drop("avg_temp")
    )


def geographic_grid(
    readings: DataFrame, degrees: float = MAP_STEP, by: Sequence[str] = ()
) -> DataFrame:
    """Return the reading count and mean temperature of each non-empty map cell."""
    bins = map_cell(degrees)
    return readings.withColumns(bins).groupBy(*by, *bins).agg(*_count_and_mean_aggs())


def exploratory_charts(readings: DataFrame) -> dict[str, DataFrame]:
    """Compute the data for the four exploratory charts and the density curve in a single scan."""
    value_counts, pres_temp_grid, geo_grid, monthly_stats = _aggregate_grouping_sets(
        readings,
        {"value": col(TEMPERATURE)},
        _pressure_temperature_bins(),
        map_cell(MAP_STEP),
        {MONTH: year_month()},
    )
    value_counts = value_counts.drop("avg_temp")
    temp_histogram, temp_density = run_in_parallel(
        readings.sparkSession,
        lambda: histogram(value_counts),
        lambda: density(value_counts),
    )
    return {
        "temp_distribution": temp_histogram,
        "temp_distribution_density": temp_density,
        "pressure_temp_relationship": pres_temp_grid.drop("avg_temp"),
        "geo_distribution": geo_grid,
        "temp_time_series": monthly_stats.orderBy(MONTH),
    }


def cluster_charts(assigned: DataFrame, cluster_col: str) -> dict[str, DataFrame]:
    """Compute each cluster's map and pressure-temperature chart data in a single scan."""
    by = {cluster_col: col(cluster_col)}
    geo_grid, pres_temp_grid = _aggregate_grouping_sets(
        assigned, by | map_cell(MAP_STEP), by | _pressure_temperature_bins()
    )
    return {
        "water_mass_clusters": geo_grid,
        "temp_pressure_clusters": pres_temp_grid.drop("avg_temp"),
    }


def _pressure_temperature_bins(
    pressure_step: float = PRESSURE_STEP, temperature_step: float = TEMPERATURE_STEP
) -> dict[str, Column]:
    return {
        "pres_bin": grid_cell(PRESSURE, pressure_step),
        "temp_bin": grid_cell(TEMPERATURE, temperature_step),
    }


def _count_and_mean_aggs() -> list[Column]:
    return [count("*").alias("n"), avg(TEMPERATURE).alias("avg_temp")]


def _aggregate_grouping_sets(
    readings: DataFrame, *groupings: Mapping[str, Column]
) -> list[DataFrame]:
    """Compute count and mean temperature for each grouping in one grouping sets aggregation."""
    keys = {name: key for grouping in groupings for name, key in grouping.items()}
    aggregated = checkpointed(
        readings.withColumns(keys)
        .groupingSets([list(grouping) for grouping in groupings], *keys)
        .agg(F.grouping_id().alias("absent_keys"), *_count_and_mean_aggs())
    )

    def select_grouping(grouping: Mapping[str, Column]) -> DataFrame:
        grouping_id = int("".join("0" if name in grouping else "1" for name in keys), 2)
        return aggregated.filter(col("absent_keys") == grouping_id).select(
            *grouping, "n", "avg_temp"
        )

    return [select_grouping(grouping) for grouping in groupings]
