"""Linear regression model for temperature.

Scoring uses a native column expression, which runs as generated code in batch and streaming queries.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, covar_samp, lit

from hydroprofile import filesystem
from hydroprofile.models.scaling import Scaling
from hydroprofile.runtime import small_table
from hydroprofile.schema import REGRESSION_FEATURES, TEMPERATURE

# Standardised features are treated as collinear along directions with relative variance below this.
COLLINEARITY_TOLERANCE = 1e-12

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one slope per standardised feature."""

    scaling: Scaling
    slopes: dict[str, float]
    intercept: float | None

    def prediction(self) -> Column:
        """Return the prediction expression for rows in original units."""
        terms = (
            slope * self.scaling.z(feature) for feature, slope in self.slopes.items()
        )
        return sum(terms, lit(self.intercept).cast("double"))

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the model's prediction as the column ``output_col``."""
        return df.withColumn(output_col, self.prediction())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients, with one row per feature and one for the intercept."""
        terms = [*self.slopes.items(), ("intercept", self.intercept)]
        return small_table(spark, terms, "term string, coefficient double")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its scaling. The folder must not already contain a model."""
        filesystem.write_json(spark, f"{folder}/{_MODEL_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        model_dict = filesystem.read_json(spark, f"{folder}/{_MODEL_FILE}")
        return cls(
            Scaling(**model_dict["scaling"]),
            model_dict["slopes"],
            model_dict["intercept"],
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a complete model."""
        return filesystem.exists(spark, f"{folder}/{_MODEL_FILE}")


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str] = REGRESSION_FEATURES,
    target: str = TEMPERATURE,
) -> LinearModel:
    """Fit ordinary least squares on features standardised with training-set statistics.

    One aggregation computes the scaling and the normal equations, so nothing is cached or shuffled.
    A constant feature gets slope 0, and collinear features split their slope between them.
    """
    variables = [*features, target]
    pairs = combinations_with_replacement(variables, 2)
    statistics, upper_triangle = train_df.agg(
        Scaling.statistics(variables), array(*[covar_samp(a, b) for a, b in pairs])
    ).first()
    scaling = Scaling.from_statistics(statistics)

    slopes = np.zeros(len(features))
    if scaling.n_rows > 1:
        covariance = symmetric_from_upper(upper_triangle, len(variables))
        factors = np.array([scaling.factor(name) for name in features])
        active = np.flatnonzero(factors)
        correlation = covariance[np.ix_(active, active)] * np.outer(
            factors[active], factors[active]
        )
        slopes[active] = solve_normal_equations(
            correlation, covariance[active, -1] * factors[active]
        )

    intercept = scaling.mean[target] if scaling.n_rows else None
    return LinearModel(
        scaling.only(features), dict(zip(features, slopes.tolist())), intercept
    )


def symmetric_from_upper(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    rows, columns = np.triu_indices(size)
    matrix[rows, columns] = matrix[columns, rows] = upper_triangle
    return matrix


def solve_normal_equations(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution, which splits a slope across collinear features."""
    return np.linalg.lstsq(matrix, rhs, rcond=COLLINEARITY_TOLERANCE)[0]
