"""Jobs that compute chart data from all clean readings, without sampling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from hydroprofile.operators import charts, distributions
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.runtime import scratch_folder
from hydroprofile.sources.versioned import publish


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a temperature histogram with an automatic bin width, including empty bins."""
    return distributions.temperature_histogram(finite_archive(spark, data_dir))


TEMPERATURE_HISTOGRAM_SQL = f"""
WITH {sql.FINITE}, spread AS (
    SELECT count(*) AS m, min(temp_adjusted) AS low, max(temp_adjusted) - low AS extent,
        quantile_cont(temp_adjusted, 0.75) - quantile_cont(temp_adjusted, 0.25) AS iqr
    FROM clean HAVING m > 0
), layout AS (
    SELECT low, extent, CASE WHEN extent = 0 THEN 1 ELSE
        ceil(least(1000, greatest(log2(m) + 1, extent * cbrt(m) / nullif(2 * iqr, 0))))::INTEGER
    END AS bins
    FROM spread
), placed AS (
    SELECT least(floor((temp_adjusted - low) / nullif(extent, 0) * bins), bins - 1) AS place,
        count(*) AS n
    FROM clean, layout GROUP BY ALL
)
SELECT bin, low + bin * extent / bins AS lo, low + (bin + 1) * extent / bins AS hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM layout) LEFT JOIN placed ON place = bin
"""


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature density curve at 200 points, for overlaying on the histogram."""
    return distributions.temperature_density(finite_archive(spark, data_dir))


def pressure_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in bins of 50 dbar by one degree Celsius."""
    return charts.pressure_temperature_grid(finite_archive(spark, data_dir))


PRESSURE_TEMPERATURE_GRID_SQL = f"""
WITH {sql.FINITE}
SELECT floor(pres_adjusted / 50)::BIGINT AS pres_bin, floor(temp_adjusted)::BIGINT AS temp_bin,
    count(*) AS n
FROM clean GROUP BY ALL
"""


def geographic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and mean temperature per one-degree grid cell."""
    return charts.geographic_grid(finite_archive(spark, data_dir))


GEOGRAPHIC_GRID_SQL = f"""
WITH {sql.FINITE}
SELECT {sql.map_cell(1)}, count(*) AS n, avg(temp_adjusted) AS avg_temp FROM clean GROUP BY ALL
"""


def export_chart_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one table per exploratory chart, replacing previous versions, and return their counts.

    The density curve is also written, but is omitted from the result as it has no reading counts.
    """
    tables = charts.exploratory_charts(finite_archive(spark, data_dir))
    published_tables = publish(output or scratch_folder(spark, "charts"), tables)
    summaries = [
        table.agg(
            lit(name).alias("chart"),
            count("*").alias("n_rows"),
            coalesce(F.sum("n"), lit(0)).alias("n_readings"),
        )
        for name, table in published_tables.items()
        if "n" in table.columns
    ]
    return reduce(DataFrame.union, summaries)


EXPORT_CHART_TABLES_SQL = "UNION ALL".join(
    f"""
SELECT '{chart}' AS chart, count(*) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_readings
FROM ({query})
"""
    for chart, query in {
        "temp_distribution": TEMPERATURE_HISTOGRAM_SQL,
        "pressure_temp_relationship": PRESSURE_TEMPERATURE_GRID_SQL,
        "geo_distribution": GEOGRAPHIC_GRID_SQL,
        "temp_time_series": f"WITH {sql.FINITE} SELECT count(*) AS n FROM clean GROUP BY time[:7]",
    }.items()
)
