"""Regression metrics, model selection and residual analysis."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hydroprofile.functions.aggregates import varies
from hydroprofile.functions.keys import depth_band, map_cell
from hydroprofile.schema import BAND, TEMPERATURE


def regression_metrics(
    scored: DataFrame, prediction_cols: Mapping[str, str], target_col: str = TEMPERATURE
) -> DataFrame:
    """Return ``name, n_rows, rmse, r2`` per prediction column. For a constant target, r2 is null.

    ``prediction_cols`` maps the name to report to the column that holds the prediction.
    """
    variance = when(varies(target_col), var_pop(target_col))

    def build_metrics(name: str, prediction_col: str) -> Column:
        mse = avg((col(target_col) - col(prediction_col)) ** 2)
        return struct(
            lit(name).alias("name"),
            count("*").alias("n_rows"),
            sqrt(mse).alias("rmse"),
            (1 - try_divide(mse, variance)).alias("r2"),
        )

    rows = array(
        *[build_metrics(name, column) for name, column in prediction_cols.items()]
    )
    return scored.agg(rows.alias("rows")).select(inline("rows"))


def best_model(metric_by_model: Mapping[str, float | None]) -> str:
    """Return the highest-scoring model. List the simplest first, as ties and nulls favour it."""
    best, *candidates = metric_by_model
    for name in candidates:
        score = metric_by_model[name]
        best_score = metric_by_model[best]
        if score is not None and best_score is not None and score > best_score:
            best = name
    return best


def residual_map(
    scored: DataFrame,
    prediction_col: str = "prediction",
    target_col: str = TEMPERATURE,
    cell_degrees: float = 5.0,
) -> DataFrame:
    """Compute bias and RMSE by map cell and depth band. Positive residuals mean underprediction."""
    group_keys = {**map_cell(cell_degrees), BAND: depth_band()}
    residual = col(target_col) - col(prediction_col)
    return scored.groupBy(*[key.alias(name) for name, key in group_keys.items()]).agg(
        count("*").alias("n"),
        avg(residual).alias("mean_residual"),
        sqrt(avg(residual * residual)).alias("rmse"),
    )
