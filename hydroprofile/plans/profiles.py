"""Jobs on vertical profiles: the readings that a float reports from one dive."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.operators import heat, profiles
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.runtime import scratch_folder
from hydroprofile.sources.versioned import publish


def vertical_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each profile's pressure range and its top, bottom and mean temperatures."""
    return profiles.profile_summary(finite_archive(spark, data_dir))


VERTICAL_PROFILE_SUMMARY_SQL = f"""
WITH {sql.FINITE}
SELECT time, latitude, longitude, count(*) AS n_readings,
    min(pres_adjusted) AS min_pres, max(pres_adjusted) AS max_pres,
    first(temp_adjusted ORDER BY pres_adjusted, obs_id) AS top_temp,
    first(temp_adjusted ORDER BY pres_adjusted DESC, obs_id) AS bottom_temp,
    avg(temp_adjusted) AS avg_temp
FROM clean GROUP BY time, latitude, longitude
"""


def standard_level_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each profile to the standard pressure levels to make profiles comparable."""
    return profiles.at_standard_levels(finite_archive(spark, data_dir))


STANDARD_LEVEL_TEMPERATURES_SQL = f"""
WITH {sql.FINITE}, points AS (
    SELECT time, latitude, longitude, pres_adjusted AS p, first(temp_adjusted ORDER BY obs_id) AS t
    FROM clean GROUP BY ALL
), brackets AS (
    SELECT time, latitude, longitude, level,
        max(p) FILTER (p <= level) AS p0, arg_max(t, p) FILTER (p <= level) AS t0,
        min(p) FILTER (p >= level) AS p1, arg_min(t, p) FILTER (p >= level) AS t1
    FROM points, unnest({list(profiles.STANDARD_LEVELS)}::DOUBLE[]) AS levels(level) GROUP BY ALL
)
SELECT time, latitude, longitude, level,
    CASE WHEN p0 = p1 THEN t0 ELSE t0 + (t1 - t0) * (level - p0) / (p1 - p0) END AS temperature
FROM brackets WHERE p0 <= p1
"""


def thermocline_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each profile's thermocline: the layer with the steepest temperature decrease."""
    return profiles.thermoclines(finite_archive(spark, data_dir))


THERMOCLINE_DEPTHS_SQL = f"""
WITH steps AS (
    SELECT time, latitude, longitude, level AS top_pres, lead(level) OVER downward AS bottom_pres,
        (temperature - lead(temperature) OVER downward) / (bottom_pres - level) AS cooling_per_dbar,
        floor(cooling_per_dbar * 1e9 + 0.5) AS rate
    FROM ({STANDARD_LEVEL_TEMPERATURES_SQL})
    WINDOW downward AS (PARTITION BY time, latitude, longitude ORDER BY level)
)
SELECT * EXCLUDE (rate) FROM steps WHERE rate > 0
QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY rate DESC, top_pres) = 1
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unflagged spikes: readings much warmer or colder than both adjacent levels."""
    return profiles.temperature_spikes(finite_archive(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""
WITH {sql.FINITE}, levels AS (
    SELECT time, latitude, longitude, pres_adjusted, min(temp_adjusted) AS low,
        max(temp_adjusted) AS high
    FROM clean GROUP BY ALL
), flanked AS (
    SELECT *, min(low) OVER sides AS lowest, max(high) OVER sides AS highest FROM levels
    WINDOW sides AS (
        PARTITION BY time, latitude, longitude ORDER BY pres_adjusted
        ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER sides = 2
)
SELECT min(obs_id) AS obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted,
    greatest(temp_adjusted - highest, lowest - temp_adjusted) AS excess
FROM clean JOIN flanked USING (time, latitude, longitude, pres_adjusted)
WHERE CASE WHEN temp_adjusted > highest THEN high ELSE low END = temp_adjusted
    AND excess > CASE WHEN pres_adjusted < 500 THEN 6 ELSE 2 END
GROUP BY ALL
"""


def ocean_heat_content(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly maps of upper-ocean heat content per square metre and return yearly means."""
    tables = {"heat_maps": heat.heat_maps(finite_archive(spark, data_dir))}
    return heat.heat_series(
        publish(output or scratch_folder(spark, "heat"), tables)["heat_maps"]
    )


OCEAN_HEAT_CONTENT_SQL = f"""
WITH {sql.FINITE}, points AS (
    SELECT time, latitude, longitude, pres_adjusted AS p, avg(temp_adjusted) AS t FROM clean
    WHERE latitude >= -90 AND latitude < 90 AND regexp_matches(time, '^[0-9]{{4}}-(0[1-9]|1[0-2])')
    GROUP BY ALL
), steps AS (
    SELECT *, (lead(t) OVER downward - t) / (lead(p) OVER downward - p) AS slope,
        greatest(p, 10) - p AS a, least(lead(p) OVER downward, 700) - p AS b
    FROM points WINDOW downward AS (PARTITION BY time, latitude, longitude ORDER BY p)
), dives AS (
    SELECT left(time, 4)::INTEGER AS year, {sql.map_cell(5)},
        0.00407 * sum(t * (b - a) + slope * (b * b - a * a) / 2) FILTER (a < b) AS heat
    FROM steps GROUP BY time, latitude, longitude HAVING min(p) <= 10 AND max(p) >= 700
), cells AS (
    SELECT year, count(*) AS n, avg(heat) AS mean, cos(radians(5 * lat_bin + 2.5)) AS area,
        mean - avg(mean) OVER (PARTITION BY lat_bin, lon_bin) AS anomaly
    FROM dives GROUP BY year, lat_bin, lon_bin
)
SELECT year, sum(n)::BIGINT AS n_profiles, count(*) AS n_cells,
    sum(area * mean) / sum(area) AS heat_content, sum(area * anomaly) / sum(area) AS heat_anomaly
FROM cells GROUP BY year
"""
