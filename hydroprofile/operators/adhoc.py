"""Ad hoc SQL queries over the readings."""

from pyspark.sql import DataFrame

from hydroprofile.operators.derived import with_depth_band, with_year_month


def query_observations(df: DataFrame, statement: str, view: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``statement``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement)


def query_readings(
    readings: DataFrame, statement: str, view: str = "readings"
) -> DataFrame:
    """Run ``statement`` on clean readings with ``year_month`` and ``depth_range`` added."""
    return query_observations(
        with_depth_band(with_year_month(readings)), statement, view
    )
