"""Jobs that compute descriptive statistics on the clean readings."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.operators import adhoc, statistics
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import clean_archive, finite_archive
from hydroprofile.schema import MEASURES

TEMPERATURE_BY_MONTH_AND_BAND = """
SELECT year_month, depth_range, count(*) AS measurement_count, avg(temp_adjusted) AS avg_temp,
    min(temp_adjusted) AS min_temp, max(temp_adjusted) AS max_temp
FROM readings GROUP BY year_month, depth_range
"""


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and reading count per depth band, from shallow to deep."""
    return statistics.depth_profile(clean_archive(spark, data_dir))


DEPTH_PROFILE_SQL = f"""
WITH {sql.CLEAN}
SELECT {sql.DEPTH_RANGE} AS depth_range, avg(temp_adjusted) AS avg_temp,
    count(*) AS measurement_count
FROM clean GROUP BY depth_range ORDER BY min(pres_adjusted)
"""


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each clean table column."""
    return statistics.summary_stats(clean_archive(spark, data_dir))


SUMMARY_STATS_SQL = f"""
WITH {sql.CLEAN}, stacked AS (
    UNPIVOT (SELECT latitude, longitude, pres_adjusted, temp_adjusted FROM clean)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS n, avg(v) AS mean,
    CASE WHEN n > 1 AND bool_or(isinf(v)) THEN 'NaN'::DOUBLE
        ELSE stddev_samp(v) FILTER (isfinite(v)) END AS stddev,
    min(v) AS min_value, max(v) AS max_value, NULL::TEXT AS min_text, NULL::TEXT AS max_text
FROM unnest(['latitude', 'longitude', 'pres_adjusted', 'temp_adjusted']) AS measures(column_name)
LEFT JOIN stacked USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'time', count(*), NULL, NULL, NULL, NULL, min(time), max(time) FROM clean
"""


def temperature_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of clean readings and their min, max and mean temperature."""
    return statistics.temperature_overview(clean_archive(spark, data_dir))


TEMPERATURE_OVERVIEW_SQL = f"""
WITH {sql.CLEAN}
SELECT count(*) AS n_rows, min(temp_adjusted) AS min_temp, max(temp_adjusted) AS max_temp,
    avg(temp_adjusted) AS mean_temp
FROM clean
"""


def depth_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of temperature in each depth band."""
    return statistics.depth_band_quantiles(clean_archive(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation for each pair of measures."""
    return statistics.correlations(finite_archive(spark, data_dir))


MEASURE_CORRELATIONS_SQL = f"WITH {sql.FINITE}" + "UNION ALL".join(f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM clean
""" for a, b in combinations(MEASURES, 2))


def sql_over_readings(
    spark: SparkSession, data_dir: str, statement: str = TEMPERATURE_BY_MONTH_AND_BAND
) -> DataFrame:
    """Run SQL on the ``readings`` view: the clean table plus month and depth band columns."""
    return adhoc.query_readings(clean_archive(spark, data_dir), statement)


TEMPERATURE_BY_MONTH_AND_BAND_SQL = f"""
WITH {sql.CLEAN}, readings AS (
    SELECT *, left(time, 7) AS year_month, {sql.DEPTH_RANGE} AS depth_range FROM clean
)
{TEMPERATURE_BY_MONTH_AND_BAND}
"""
