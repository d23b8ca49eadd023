"""Training, persistence and inference for the four supervised models as a single unit."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.functions.values import all_of, is_finite
from hydroprofile.models.forest import (
    ForestClassifier,
    ForestRegressor,
    Growth,
    fit_forest_classifier,
    fit_forest_regressor,
)
from hydroprofile.models.linear import LinearModel, fit_linear
from hydroprofile.models.logistic import LogisticModel, fit_logistic
from hydroprofile.models.training import cached_model_input
from hydroprofile.operators.derived import with_depth
from hydroprofile.runtime import run_in_parallel
from hydroprofile.schema import DEPTH, REGRESSION_FEATURES
from hydroprofile.sources.versioned import VersionedFolder


@dataclass(frozen=True)
class ModelSuite:
    """Two temperature regressors and two classifiers. Field names are also their output columns."""

    linear_temp: LinearModel
    forest_temp: ForestRegressor
    logistic_warm: LogisticModel
    forest_warm: ForestClassifier

    @classmethod
    def fit(cls, readings: DataFrame, forest_params: Growth = Growth()) -> "ModelSuite":
        """Train the models on all finite readings."""
        with cached_model_input(readings, train_share=1.0) as data:
            train, scaling = data.train, data.scaling
            models = run_in_parallel(
                readings.sparkSession,
                lambda: fit_linear(train),
                lambda: fit_forest_regressor(
                    train, data.regression_scaling, growth=forest_params
                ),
                lambda: fit_logistic(train, scaling),
                lambda: fit_forest_classifier(train, scaling, growth=forest_params),
            )
        return cls(*models)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all models and their scalings as one new version that supersedes earlier ones."""
        models = vars(self).items()
        with VersionedFolder(spark, folder).new_version() as path:
            run_in_parallel(
                spark, *[partial(m.save, spark, f"{path}/{name}") for name, m in models]
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelSuite":
        """Load the latest version written by :meth:`save`."""
        path = VersionedFolder(spark, folder).folder()
        if path is None:
            raise FileNotFoundError(f"No complete set of models in {folder}")
        loaders = [
            partial(field.type.load, spark, f"{path}/{field.name}")
            for field in fields(cls)
        ]
        return cls(*run_in_parallel(spark, *loaders))

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the four prediction columns, null where position or pressure is null or non-finite."""
        is_valid = all_of(is_finite(name) for name in REGRESSION_FEATURES).eqNullSafe(
            True
        )
        scored = with_depth(points.filter(is_valid))
        for name, model in vars(self).items():
            scored = model.score(scored, name)
        return scored.drop(DEPTH).unionByName(
            points.filter(~is_valid), allowMissingColumns=True
        )
