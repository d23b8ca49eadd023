"""Max-depth tuning for the temperature forest, using cross-validation grouped by profile."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor

from hydroprofile.functions.draws import uniform_draw
from hydroprofile.models.forest import (
    ForestRegressor,
    Growth,
    fit_forest_regressor,
    fit_forest_regressors,
)
from hydroprofile.models.scaling import fit_scaling
from hydroprofile.models.training import DRAW, ModelInput, cached_model_input
from hydroprofile.operators.evaluation import regression_metrics
from hydroprofile.runtime import run_in_parallel, small_table
from hydroprofile.schema import PROFILE, REGRESSION_FEATURES

DEPTHS = (3, 5, 8)
FOLDS = 3


@dataclass(frozen=True)
class TunedForest:
    """Cross-validation results and the best forest, refitted on the full training set."""

    data: ModelInput
    cv_rmse: dict[int, float | None]
    depth: int
    forest: ForestRegressor
    test_rmse: float | None

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate depth. Only the best depth has a test RMSE."""
        sizes = self.data.n_rows, self.data.n_train, self.data.n_test
        test_rmse = {self.depth: self.test_rmse}
        return small_table(
            spark,
            [
                (d, *sizes, rmse, d in test_rmse, test_rmse.get(d))
                for d, rmse in self.cv_rmse.items()
            ],
            "max_depth int, n_rows bigint, n_train bigint, n_test bigint,"
            " cv_rmse double, is_best boolean, test_rmse double",
        )


def tune_forest_depth(
    readings: DataFrame,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = FOLDS,
    forest_params: Growth = Growth(),
) -> TunedForest:
    """Select the depth with the lowest mean RMSE across folds of the training profiles.

    Test profiles are held out from both training and selection. Ties go to the smaller depth. If
    any fold is empty, the cross-validation errors are null and the smallest depth is selected.
    """
    if n_folds < 2 or not depths:
        raise ValueError("Cross-validation needs at least two folds and one depth")
    depths = sorted(set(depths))
    fold = floor(uniform_draw("fold", forest_params.seed, [DRAW]) * n_folds)

    with cached_model_input(readings, key=PROFILE) as data:

        def evaluate_fold(fold_index: int) -> list[float | None]:
            train = data.train.filter(fold != fold_index)
            scaling = fit_scaling(train, REGRESSION_FEATURES)
            forests = fit_forest_regressors(
                train, scaling, depths, growth=forest_params
            )
            return _rmse_per_forest(forests, data.train.filter(fold == fold_index))

        fold_rmse = run_in_parallel(
            readings.sparkSession, *[partial(evaluate_fold, i) for i in range(n_folds)]
        )
        cv_rmse = [
            None if None in errors else fmean(errors) for errors in zip(*fold_rmse)
        ]
        best_depth = depths[0 if None in cv_rmse else cv_rmse.index(min(cv_rmse))]
        best_params = replace(forest_params, max_depth=best_depth)
        forest = fit_forest_regressor(
            data.train, data.regression_scaling, growth=best_params
        )
        (test_rmse,) = _rmse_per_forest([forest], data.test)
    return TunedForest(data, dict(zip(depths, cv_rmse)), best_depth, forest, test_rmse)


def _rmse_per_forest(
    forests: Sequence[ForestRegressor], df: DataFrame
) -> list[float | None]:
    """Compute the RMSE of every forest in a single scan."""
    names = [f"forest_{i}" for i in range(len(forests))]
    for name, forest in zip(names, forests):
        df = forest.score(df, name)
    return [
        row.rmse for row in regression_metrics(df, dict(zip(names, names))).collect()
    ]
