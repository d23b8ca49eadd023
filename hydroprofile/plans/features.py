"""Feature engineering jobs that prepare the readings for modelling."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.models import scaling
from hydroprofile.models.training import model_input
from hydroprofile.operators import derived
from hydroprofile.operators.cleaning import keep_finite
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import clean_archive, finite_archive
from hydroprofile.schema import (
    BAND,
    CLASSIFICATION_FEATURES,
    DEPTH,
    ID,
    LABEL,
    MONTH,
    REGRESSION_FEATURES,
    SPLIT,
    TEMPERATURE,
    prefixed,
)
from hydroprofile.sources.tables import TARGET_POINTS, read_table


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the depth band, approximate depth and month of each clean reading."""
    return (
        clean_archive(spark, data_dir)
        .transform(derived.with_depth_band)
        .transform(derived.with_depth)
        .transform(derived.with_year_month)
        .select(ID, BAND, DEPTH, MONTH)
    )


DERIVED_COLUMNS_SQL = f"""
WITH {sql.CLEAN}
SELECT obs_id, {sql.DEPTH_RANGE} AS depth_range, pres_adjusted / 10 AS depth_approx,
    left(time, 7) AS year_month
FROM clean
"""


def label_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean reading by whether its temperature exceeds the global mean."""
    labelled = derived.label_above_mean(clean_archive(spark, data_dir))
    return labelled.select(ID, TEMPERATURE, "threshold", LABEL)


LABEL_ABOVE_MEAN_SQL = f"""
WITH {sql.CLEAN}
SELECT obs_id, temp_adjusted, threshold, (temp_adjusted > threshold)::DOUBLE AS label
FROM (SELECT *, {sql.MEAN_TEMPERATURE} AS threshold FROM clean)
"""


def model_input_table(
    spark: SparkSession, data_dir: str, vectors: bool = False
) -> DataFrame:
    """Return labelled, split readings with features standardised using training statistics only.

    If ``vectors`` is set, also include the ``features_unscaled`` and ``features`` vector columns.
    """
    data = model_input(finite_archive(spark, data_dir))
    z_score_columns = [prefixed("z", name) for name in CLASSIFICATION_FEATURES]
    columns = [ID, TEMPERATURE, LABEL, SPLIT, *z_score_columns]
    if vectors:
        scaled = data.scaling.apply(data.with_vectors())
        return scaled.select(*columns, "features_unscaled", "features")
    return data.scaling.apply(data.rows).select(columns)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the finite target points using the archive's means and standard deviations."""
    points = keep_finite(
        read_table(spark, data_dir, TARGET_POINTS), REGRESSION_FEATURES
    )
    archive = finite_archive(spark, data_dir)
    scaled = scaling.standardize_features(archive, points, REGRESSION_FEATURES)
    return scaled.select(
        "point_id", *[prefixed("z", name) for name in REGRESSION_FEATURES]
    )


_STANDARD_SCORES = ", ".join(f"""coalesce(({name} - (SELECT avg({name}) FROM clean))
        / (SELECT stddev_samp({name}) FROM clean HAVING min({name}) < max({name})), 0)
        AS {prefixed("z", name)}""" for name in REGRESSION_FEATURES)

STANDARDIZE_FEATURES_SQL = f"""
WITH {sql.FINITE}
SELECT point_id, {_STANDARD_SCORES}
FROM target_points WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(pres_adjusted)
"""
