"""Jobs for temperature time series analysis."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.operators import timeseries
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import clean_archive, finite_archive
from hydroprofile.schema import PLATFORM

_DATED_CTES = f"""{sql.FINITE}, dated AS (
    SELECT *, left(time, 7) AS year_month, {sql.DEPTH_RANGE} AS depth_range,
        TRY_CAST(time[1:4] AS INTEGER) AS calendar_year,
        TRY_CAST(time[6:7] AS INTEGER) AS calendar_month
    FROM clean WHERE regexp_matches(time, '^[0-9]{{4}}-(0[1-9]|1[0-2])')
)"""


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and mean temperature per month, in chronological order."""
    return timeseries.monthly_series(clean_archive(spark, data_dir))


MONTHLY_SERIES_SQL = f"""
WITH {sql.CLEAN}
SELECT left(time, 7) AS year_month, count(*) AS measurement_count, avg(temp_adjusted) AS avg_temp
FROM clean GROUP BY ALL ORDER BY year_month
"""


def earliest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five months of the monthly series."""
    return timeseries.earliest_months(
        timeseries.monthly_means(clean_archive(spark, data_dir))
    )


EARLIEST_MONTHS_SQL = f"{MONTHLY_SERIES_SQL} LIMIT 5"


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct floats, profiles and grid cells contributing to each monthly mean."""
    return timeseries.monthly_coverage(
        finite_archive(spark, data_dir, keep=(PLATFORM,))
    )


MONTHLY_COVERAGE_SQL = f"""
WITH {sql.FINITE}
SELECT left(time, 7) AS year_month, count(*) AS measurement_count,
    count(DISTINCT platform_number) AS n_floats,
    count(DISTINCT (time, latitude, longitude)) AS n_profiles,
    count(DISTINCT (floor(latitude), floor(longitude))) AS n_cells
FROM clean GROUP BY ALL
"""


def seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature by depth band and calendar month across all years."""
    return timeseries.seasonal_cycle(finite_archive(spark, data_dir))


SEASONAL_CYCLE_SQL = f"""
WITH {_DATED_CTES}
SELECT depth_range, calendar_month, count(*) AS measurement_count,
    count(DISTINCT calendar_year) AS n_years, avg(temp_adjusted) AS avg_temp,
    stddev_samp(temp_adjusted) AS stddev_temp
FROM dated GROUP BY ALL
"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature anomalies against a baseline by location, depth and season."""
    return timeseries.monthly_anomalies(finite_archive(spark, data_dir))


MONTHLY_ANOMALIES_SQL = f"""
WITH {_DATED_CTES}, compared AS (
    SELECT *, avg(temp_adjusted) OVER (
        PARTITION BY floor(latitude / 5), floor(longitude / 5), depth_range, calendar_month
    ) AS baseline
    FROM dated
)
SELECT year_month, depth_range, count(*) AS measurement_count, avg(temp_adjusted) AS avg_temp,
    avg(baseline) AS baseline_temp,
    CASE WHEN abs(avg_temp - baseline_temp) < 1e-7 THEN 0 ELSE avg_temp - baseline_temp END
        AS anomaly
FROM compared GROUP BY year_month, depth_range
"""


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear temperature trend per decade by ten-degree grid cell and depth band."""
    return timeseries.temperature_trends(finite_archive(spark, data_dir))


TEMPERATURE_TRENDS_SQL = f"""
WITH {_DATED_CTES}, months AS (
    SELECT {sql.map_cell(10)}, depth_range, (12 * calendar_year + calendar_month) / 120 AS decades,
        count(*) AS n, avg(temp_adjusted) AS avg_temp
    FROM dated GROUP BY ALL
)
SELECT lat_bin, lon_bin, depth_range, sum(n)::BIGINT AS measurement_count, count(*) AS n_months,
    CASE WHEN count(*) > 1 THEN regr_slope(avg_temp, decades) END AS trend_per_decade
FROM months GROUP BY ALL
"""
