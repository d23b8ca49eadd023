"""Jobs that train and evaluate models predicting temperature from position and pressure."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.functions.keys import year_text
from hydroprofile.models import comparison, tuning
from hydroprofile.models.forest import fit_forest_regressor
from hydroprofile.models.holdout import linear_holdout
from hydroprofile.models.linear import fit_linear
from hydroprofile.models.suite import ModelSuite
from hydroprofile.models.training import cached_model_input
from hydroprofile.operators import evaluation, nearby
from hydroprofile.operators.feed import new_messages
from hydroprofile.operators.sampling import is_training, split_train_test
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import finite_archive, raw_archive
from hydroprofile.runtime import scratch_folder
from hydroprofile.schema import ID, REGRESSION_FEATURES, SPLIT, TEMPERATURE
from hydroprofile.sources.tables import FEED, TARGET_POINTS, read_table
from hydroprofile.sources.versioned import VersionedFolder

_PREDICTION_COLUMNS = (ID, SPLIT, TEMPERATURE, "prediction")

_ERROR_METRICS = f"""sqrt(avg((temp_adjusted - {sql.FITTED}) ^ 2)) AS rmse,
    CASE WHEN min(temp_adjusted) < max(temp_adjusted)
        THEN 1 - rmse ^ 2 / var_pop(temp_adjusted) END AS r2"""


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model and a random forest, and select the best by test R-squared."""
    with cached_model_input(finite_archive(spark, data_dir)) as data:
        return comparison.compare_regressors(data).table()


def compare_regressors_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both regressors on held-out profiles to measure leakage from a row-level split."""
    return comparison.compare_regressors_by_profile(finite_archive(spark, data_dir))


def tune_forest_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree depth by cross-validation grouped by profile, then refit, evaluate and save."""
    result = tuning.tune_forest_depth(finite_archive(spark, data_dir))
    model_store = VersionedFolder(
        spark, f"{output or scratch_folder(spark, 'tuning')}/tuned_forest"
    )
    with model_store.new_version() as version_dir:
        result.forest.save(spark, version_dir)
    return result.table(spark)


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear temperature model on the training set and score all readings."""
    readings = finite_archive(spark, data_dir)
    model = fit_linear(readings.filter(is_training()))
    return model.score(split_train_test(readings)).select(*_PREDICTION_COLUMNS)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's intercept and coefficients (degrees per standard deviation)."""
    return fit_linear(
        finite_archive(spark, data_dir).filter(is_training())
    ).coefficients(spark)


def forest_regressor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest regressor on the training set and score all readings."""
    with cached_model_input(finite_archive(spark, data_dir)) as data:
        model = fit_forest_regressor(data.train, data.regression_scaling)
    return model.score(data.rows).select(*_PREDICTION_COLUMNS)


def regressor_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the random forest regressor."""
    with cached_model_input(finite_archive(spark, data_dir)) as data:
        model = fit_forest_regressor(data.train, data.regression_scaling)
    return model.importances(spark)


def predict_at_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save all four models, then reload them and score the target points."""
    model_dir = f"{output or scratch_folder(spark, 'predictions')}/models"
    ModelSuite.fit(finite_archive(spark, data_dir)).save(spark, model_dir)
    points = read_table(spark, data_dir, TARGET_POINTS).select(
        "point_id", *REGRESSION_FEATURES
    )
    return ModelSuite.load(spark, model_dir).predict(points).drop(*REGRESSION_FEATURES)


def readings_near_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings, if any, within 50 km and 25 dbar of each target point."""
    points = read_table(spark, data_dir, TARGET_POINTS)
    return nearby.readings_near(points, finite_archive(spark, data_dir))


READINGS_NEAR_POINTS_SQL = f"""
WITH {sql.FINITE}, matches AS (
    SELECT point_id, temp_adjusted, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(r.latitude - p.latitude) / 2) ^ 2 + cos(radians(r.latitude))
        * cos(radians(p.latitude)) * sin(radians(r.longitude - p.longitude) / 2) ^ 2))) AS km
    FROM (FROM clean WHERE abs(latitude) <= 90 AND abs(longitude) <= 360) r
    JOIN (FROM target_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 360) p
        ON abs(r.pres_adjusted - p.pres_adjusted) <= 25
    WHERE km <= 50
)
SELECT point_id, count(km) AS n_readings, avg(temp_adjusted) AS avg_temp,
    min(temp_adjusted) AS min_temp, max(temp_adjusted) AS max_temp, min(km) AS nearest_km
FROM target_points LEFT JOIN matches USING (point_id) GROUP BY point_id
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on the archive and compute RMSE and R-squared on new feed readings."""
    model = fit_linear(finite_archive(spark, data_dir))
    feed = read_table(spark, data_dir, FEED)
    archive = raw_archive(spark, data_dir)
    scored = model.score(new_messages(feed, archive, finite=True))
    return evaluation.regression_metrics(scored, {"linear": "prediction"}).drop("name")


REGRESSION_METRICS_SQL = f"""
WITH {sql.FINITE}, arrived AS ({sql.cleaned(sql.DISTINCT_MESSAGES, finite=True)})
SELECT count(*) AS n_rows, {_ERROR_METRICS}
FROM arrived ANTI JOIN float_readings USING (obs_id)
LEFT JOIN ({sql.least_squares("clean")}) ON true
"""


def linear_holdout_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the linear model generalises over time by leave-one-year-out cross-validation."""
    readings = finite_archive(spark, data_dir).withColumn("held_out_year", year_text())
    return linear_holdout(readings, "held_out_year")


LINEAR_HOLDOUT_BY_YEAR_SQL = f"""
WITH {sql.FINITE}, training AS (
    SELECT * FROM (SELECT DISTINCT left(time, 4) AS left_out FROM clean)
    JOIN clean ON left(time, 4) <> left_out
)
SELECT left(time, 4) AS held_out_year, coalesce(any_value(fits.n_train), 0) AS n_train,
    count(*) AS n_test, {_ERROR_METRICS}
FROM clean LEFT JOIN ({sql.least_squares("training", by="left_out")}) fits ON fold = left(time, 4)
GROUP BY held_out_year
"""


def residual_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the linear model's residuals by grid cell and depth band to show local bias."""
    readings = finite_archive(spark, data_dir)
    return evaluation.residual_map(fit_linear(readings).score(readings))


RESIDUAL_MAP_SQL = f"""
WITH {sql.FINITE}
SELECT {sql.map_cell(5)}, {sql.DEPTH_RANGE} AS depth_range, count(*) AS n,
    avg(temp_adjusted - {sql.FITTED}) AS mean_residual,
    sqrt(avg((temp_adjusted - {sql.FITTED}) ^ 2)) AS rmse
FROM clean, ({sql.least_squares("clean")}) GROUP BY ALL
"""
