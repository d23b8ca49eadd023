"""Jobs that cluster readings into water masses, using k-means or predefined water types."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.models import water_masses
from hydroprofile.models.scaling import as_points
from hydroprofile.models.water_masses import CLUSTER, TYPE_ID, TYPE_NAME
from hydroprofile.operators import charts
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.runtime import persisted, scratch_folder
from hydroprofile.schema import ID, MEASURES
from hydroprofile.sources.tables import WATER_TYPES, read_table
from hydroprofile.sources.versioned import publish

_WATER_TYPE_CTES = f"{sql.FINITE}, typed AS ({sql.nearest_type('clean', 'obs_id')})"


def water_mass_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and summarise four water mass clusters; also write their centroids and chart data."""
    with persisted(as_points(finite_archive(spark, data_dir))) as points:
        tables = water_masses.describe_water_masses(points)
    return publish(output or scratch_folder(spark, "water-masses"), tables)[
        "water_mass_profile"
    ]


def water_mass_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four water mass clusters and assign each reading to the nearest centroid."""
    readings = finite_archive(spark, data_dir)
    centroids = water_masses.find_water_masses(readings).centres
    return centroids.assign(readings, CLUSTER).select(ID, *MEASURES, CLUSTER)


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four water mass centroids in standardised units, with their cluster sizes."""
    return water_masses.find_water_masses(finite_archive(spark, data_dir)).centre_table(
        spark
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the explained variance for k = 2 to 8 clusters, to validate the choice of k = 4."""
    return water_masses.compare_cluster_counts(finite_archive(spark, data_dir))


def refine_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the predefined water types with k-means, preserving their names as cluster labels."""
    water_types = read_table(spark, data_dir, WATER_TYPES)
    return water_masses.refine_water_types(finite_archive(spark, data_dir), water_types)


def assign_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's nearest predefined water type and the distance to it."""
    return _readings_with_water_types(spark, data_dir).select(
        ID, TYPE_ID, TYPE_NAME, "distance"
    )


ASSIGN_WATER_TYPES_SQL = (
    f"WITH {_WATER_TYPE_CTES} SELECT obs_id, type_id, type_name, distance FROM typed"
)


def water_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute archive row counts and mean measures per water type, for comparison with the feed."""
    return water_masses.cluster_profile(
        _readings_with_water_types(spark, data_dir), TYPE_ID
    )


WATER_TYPE_PROFILE_SQL = f"""
WITH {_WATER_TYPE_CTES}
SELECT type_id, count(*) AS n_rows, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
    avg(pres_adjusted) AS avg_pres, avg(temp_adjusted) AS avg_temp
FROM typed GROUP BY ALL
"""


def water_type_geographic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings by water type and one-degree grid cell."""
    return charts.geographic_grid(
        _readings_with_water_types(spark, data_dir), by=[TYPE_ID]
    )


WATER_TYPE_GEOGRAPHIC_GRID_SQL = f"""
WITH {_WATER_TYPE_CTES}
SELECT type_id, {sql.map_cell(1)}, count(*) AS n, avg(temp_adjusted) AS avg_temp
FROM typed GROUP BY ALL
"""


def water_type_pressure_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings by water type, pressure bin and temperature bin."""
    return charts.pressure_temperature_grid(
        _readings_with_water_types(spark, data_dir), by=[TYPE_ID]
    )


WATER_TYPE_PRESSURE_GRID_SQL = f"""
WITH {_WATER_TYPE_CTES}
SELECT type_id, floor(pres_adjusted / 50)::BIGINT AS pres_bin,
    floor(temp_adjusted)::BIGINT AS temp_bin, count(*) AS n
FROM typed GROUP BY ALL
"""


def _readings_with_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    water_types = read_table(spark, data_dir, WATER_TYPES)
    return water_masses.assign_water_types(finite_archive(spark, data_dir), water_types)
