"""Upper-ocean heat content by map cell and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, radians

from hydroprofile.functions import keys
from hydroprofile.operators.profiles import temperature_integrals
from hydroprofile.schema import LATITUDE

# Heat capacity of sea water, in gigajoules per square metre per degree per dbar.
HEAT_CAPACITY = 0.00407

# Pressure bounds of the heat integral in dbar, and the size of a map cell in degrees.
UPPER_LAYER = (10.0, 700.0)
CELL_DEGREES = 5.0


def heat_maps(
    readings: DataFrame,
    layer: tuple[float, float] = UPPER_LAYER,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Compute ``n_profiles``, mean ``heat`` in GJ/m^2 and its ``anomaly`` per year and cell.

    Only dated profiles within the map bounds that span the whole layer are included. The anomaly
    baseline is the cell's unweighted mean over years, so a well-sampled year does not dominate it.
    """
    in_bounds = (col(LATITUDE) >= -90) & (col(LATITUDE) < 90)
    cell_keys = keys.map_cell(cell_degrees)
    return (
        temperature_integrals(readings.filter(in_bounds & keys.is_dated()), *layer)
        .withColumns({"year": keys.calendar_year(), **cell_keys})
        .groupBy("year", *cell_keys)
        .agg(
            count("*").alias("n_profiles"),
            (HEAT_CAPACITY * avg("integral")).alias("heat"),
        )
        .withColumn(
            "anomaly", col("heat") - avg("heat").over(Window.partitionBy(*cell_keys))
        )
    )


def heat_series(maps: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Compute each year's area-weighted mean heat content and anomaly across its cells."""
    area_weight = cos(radians((col("lat_bin") + 0.5) * cell_degrees))
    return (
        maps.groupBy("year")
        .agg(
            F.sum("n_profiles").alias("n_profiles"),
            count("*").alias("n_cells"),
            (F.sum(area_weight * col("heat")) / F.sum(area_weight)).alias(
                "heat_content"
            ),
            (F.sum(area_weight * col("anomaly")) / F.sum(area_weight)).alias(
                "heat_anomaly"
            ),
        )
        .orderBy("year")
    )
