"""Temperature time series aggregations.

Readings are pre-aggregated first, so skew in a location or month does not increase the shuffle
size, and window functions operate on one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from hydroprofile.functions import keys
from hydroprofile.schema import BAND, MONTH, PLATFORM, PROFILE, TEMPERATURE

# An anomaly below this many degrees is floating-point noise and is reported as 0.
NEGLIGIBLE_ANOMALY = 1e-7

_SKETCH_BITS = 14


def monthly_means(readings: DataFrame) -> DataFrame:
    """Return the reading count and mean temperature per month, unordered. Supports streaming."""
    return readings.groupBy(keys.year_month().alias(MONTH)).agg(
        count("*").alias("measurement_count"), avg(TEMPERATURE).alias("avg_temp")
    )


def monthly_series(readings: DataFrame) -> DataFrame:
    """Return the monthly means sorted by month. Months without readings are omitted."""
    return monthly_means(readings).orderBy(MONTH)


def earliest_months(series: DataFrame, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` rows of a monthly series."""
    return series.orderBy(MONTH).limit(n)


def monthly_coverage(readings: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Count the readings and the distinct floats, profiles and grid cells per month.

    Distinct counts use HyperLogLog sketches, so only one small shuffle is needed. They are nearly
    exact up to a cardinality of about 1,000, with a standard error of 0.8% above that.
    """

    def approx_count_distinct(*cols: Column | str) -> Column:
        hashed = when(isnotnull(cols[0]), xxhash64(*cols))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))

    return readings.groupBy(keys.year_month().alias(MONTH)).agg(
        count("*").alias("measurement_count"),
        approx_count_distinct(PLATFORM).alias("n_floats"),
        approx_count_distinct(*PROFILE).alias("n_profiles"),
        approx_count_distinct(*keys.map_cell(degrees).values()).alias("n_cells"),
    )


def seasonal_cycle(readings: DataFrame) -> DataFrame:
    """Aggregate dated readings' temperature by depth band and calendar month across all years."""
    season_window = Window.partitionBy(BAND, "calendar_month")
    pooled_mean = F.sum("total").over(season_window) / F.sum("n").over(season_window)
    sum_sq = col("n") * (col("variance") + (col("total") / col("n") - pooled_mean) ** 2)
    return (
        _aggregate_by_month(readings, {}, var_pop(TEMPERATURE).alias("variance"))
        .withColumn("calendar_month", keys.calendar_month(MONTH))
        .withColumn("squares", sum_sq)
        .groupBy(BAND, "calendar_month")
        .agg(
            F.sum("n").alias("measurement_count"),
            count("*").alias("n_years"),
            (F.sum("total") / F.sum("n")).alias("avg_temp"),
            sqrt(try_divide(F.sum("squares"), F.sum("n") - 1)).alias("stddev_temp"),
        )
    )


def monthly_anomalies(readings: DataFrame, degrees: float = 5.0) -> DataFrame:
    """Compute the temperature anomaly per month and depth band, relative to the local baseline.

    A reading's baseline is the mean for its grid cell, band and calendar month across all years.
    """
    season_window = Window.partitionBy(
        "lat_bin", "lon_bin", BAND, keys.calendar_month(MONTH)
    )
    baseline = F.sum("total").over(season_window) / F.sum("n").over(season_window)
    anomaly = col("avg_temp") - col("baseline_temp")
    return (
        _aggregate_by_month(readings, keys.map_cell(degrees))
        .withColumn("usual_total", col("n") * baseline)
        .groupBy(MONTH, BAND)
        .agg(
            F.sum("n").alias("measurement_count"),
            (F.sum("total") / F.sum("n")).alias("avg_temp"),
            (F.sum("usual_total") / F.sum("n")).alias("baseline_temp"),
        )
        .withColumn(
            "anomaly", when(F.abs(anomaly) < NEGLIGIBLE_ANOMALY, 0.0).otherwise(anomaly)
        )
    )


def temperature_trends(readings: DataFrame, degrees: float = 10.0) -> DataFrame:
    """Fit a linear trend (degrees per decade) to the monthly means of each grid cell and band."""
    decades = (12 * keys.calendar_year(MONTH) + keys.calendar_month(MONTH)) / 120
    slope = regr_slope(col("total") / col("n"), decades)
    return (
        _aggregate_by_month(readings, keys.map_cell(degrees))
        .groupBy("lat_bin", "lon_bin", BAND)
        .agg(
            F.sum("n").alias("measurement_count"),
            count("*").alias("n_months"),
            when(count("*") > 1, slope).alias("trend_per_decade"),
        )
    )


def _aggregate_by_month(
    readings: DataFrame, region_keys: dict[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate dated readings to count ``n`` and temperature ``total`` by region, band, month."""
    group_keys = {**region_keys, BAND: keys.depth_band(), MONTH: keys.year_month()}
    # Referencing the count prevents predicate pushdown, so the date check runs once per group.
    dated_count = when(keys.is_dated(MONTH), col("n"))
    return (
        readings.groupBy(*[key.alias(name) for name, key in group_keys.items()])
        .agg(count("*").alias("n"), F.sum(TEMPERATURE).alias("total"), *extra_aggs)
        .filter(dated_count > 0)
    )
