"""Leave-one-group-out cross-validation of the linear model, for all groups in a single scan.

A least-squares fit and its test error depend only on counts, means and covariances, so each fold is
fitted in parallel on one row of per-group moments, regardless of the number of groups. A fold's
training moments are the overall moments minus those of the held-out group. If that group accounts
for most of a variable's sum of squares, which only a few groups can, subtraction would cause
catastrophic cancellation, so the other groups' moments are merged instead.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from hydroprofile.functions.values import sql_double
from hydroprofile.models.linear import COLLINEARITY_TOLERANCE
from hydroprofile.runtime import checkpointed
from hydroprofile.schema import REGRESSION_FEATURES, TEMPERATURE

_DOMINANT_SHARE = 0.9


def linear_holdout(
    df: DataFrame,
    group_col: str,
    features: Sequence[str] = REGRESSION_FEATURES,
    target: str = TEMPERATURE,
) -> DataFrame:
    """Return the RMSE and R-squared on each held-out group of a model fitted on all other groups."""
    y = len(features)
    moments = checkpointed(_group_moments(df, group_col, [*features, target]))
    overall = _Whole.of(moments, y)
    moments = moments.withColumn("n_train", overall.n_rows - col("n_test"))
    folds = _fold_moments_by_subtraction(
        moments.filter(~overall.is_dominated()), overall
    )
    for (group_key,) in (
        moments.filter(overall.is_dominated()).select(group_col).collect()
    ):
        is_test = col(group_col).eqNullSafe(group_key)
        folds = folds.union(
            _fold_moments_by_merging(
                moments.filter(is_test), _Whole.of(moments.filter(~is_test), y)
            )
        )

    keep_cols = [
        group_col,
        "n_train",
        "n_test",
        "variance",
        *(f"negligible_{p}" for p in range(y)),
    ]
    for p in range(y):
        folds = _partial_out(folds, p, y, keep_cols)

    mse = when(col("n_train") > 0, greatest(f"test_{y}_{y}", lit(0.0)))
    metrics = {"rmse": sqrt(mse), "r2": 1 - try_divide(mse, "variance")}
    return folds.withColumns(metrics).select(group_col, "n_train", "n_test", *metrics)


@dataclass(frozen=True)
class _Whole:
    """Combined moments of a set of groups. ``scatter`` holds the sums of centred cross-products."""

    n_rows: int
    means: list[float]
    varies: list[bool]
    scatter: dict[tuple[int, int], float]

    @classmethod
    def of(cls, moments: DataFrame, last_index: int) -> "_Whole":
        indices = range(last_index + 1)
        pairs = _index_pairs(0, last_index)
        n_rows, means, varies = moments.select(
            expr("coalesce(sum(n_test), 0)"),
            _array(
                f"coalesce(sum(n_test * mean_{i}) / sum(n_test), 0)" for i in indices
            ),
            _array(f"min(min_{i}) < max(max_{i})" for i in indices),
        ).first()
        products = (
            f"cov_{i}_{j} + {_mean_offset_product(means, i, j)}" for i, j in pairs
        )
        sums = _array(f"coalesce(sum(n_test * ({product})), 0)" for product in products)
        return cls(
            n_rows, means, varies, dict(zip(pairs, moments.select(sums).first()[0]))
        )

    @property
    def leverage(self) -> str:
        """SQL for a group mean's offset from the training mean divided by that from the overall mean."""
        return f"try_divide({self.n_rows}L, n_train)"

    def owed_to_group(self, i: int, j: int) -> str:
        """Return SQL for the reduction in scatter entry ``(i, j)`` when a group is held out."""
        return f"n_test * (cov_{i}_{j} + {self.leverage} * {_mean_offset_product(self.means, i, j)})"

    def is_dominated(self) -> Column:
        """Return whether a group accounts for most of any variable's sum of squares."""
        conditions = [
            f"{self.owed_to_group(i, i)} > {sql_double(_DOMINANT_SHARE * self.scatter[i, i])}"
            for i, varies in enumerate(self.varies)
            if varies
        ]
        return expr(" OR ".join([*conditions, "false"])).eqNullSafe(True)


def _index_pairs(first: int, last: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(first, last + 1), 2))


def _array(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")


def _mean_offset_product(means: Sequence[float], i: int, j: int) -> str:
    """Return SQL for the product of the offsets of group means ``i`` and ``j`` from ``means``."""
    return f"(mean_{i} - {sql_double(means[i])}) * (mean_{j} - {sql_double(means[j])})"


def _group_moments(
    df: DataFrame, group_col: str, variables: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and moments by variable index. The target must be last."""
    y = len(variables) - 1
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max}
    moments = df.groupBy(group_col).agg(
        count("*").alias("n_test"),
        *[
            f(v).alias(f"{name}_{i}")
            for i, v in enumerate(variables)
            for name, f in agg_funcs.items()
        ],
        *[
            covar_pop(variables[i], variables[j]).alias(f"cov_{i}_{j}")
            for i, j in _index_pairs(0, y)
        ],
    )
    return moments.withColumn(
        "variance", expr(f"IF(min_{y} < max_{y}, cov_{y}_{y}, NULL)")
    )


def _fold_moments_by_subtraction(
    group_moments: DataFrame, overall: _Whole
) -> DataFrame:
    """Add cross-products centred on each fold's training means by subtracting the held-out group.

    ``train_i_j`` is their sum over the training rows and ``test_i_j`` their mean over the test rows.
    """
    columns = []
    for (i, j), total in overall.scatter.items():
        offset_product = (
            f"pow({overall.leverage}, 2) * {_mean_offset_product(overall.means, i, j)}"
        )
        columns.append(
            f"{sql_double(total)} - {overall.owed_to_group(i, j)} AS train_{i}_{j}"
        )
        columns.append(f"cov_{i}_{j} + {offset_product} AS test_{i}_{j}")
    return _with_tolerances(group_moments.selectExpr("*", *columns), overall)


def _fold_moments_by_merging(
    group_moments: DataFrame, train_moments: _Whole
) -> DataFrame:
    """Add one fold's train and test cross-products using the merged moments of the other groups."""
    columns = []
    for (i, j), total in train_moments.scatter.items():
        columns.append(f"{sql_double(total)} AS train_{i}_{j}")
        columns.append(
            f"cov_{i}_{j} + {_mean_offset_product(train_moments.means, i, j)} AS test_{i}_{j}"
        )
    return _with_tolerances(group_moments.selectExpr("*", *columns), train_moments)


def _with_tolerances(folds: DataFrame, combined_moments: _Whole) -> DataFrame:
    """Add per-fold thresholds below which a variable's residual sum of squares is treated as zero."""
    return folds.withColumns(
        {
            f"negligible_{p}": (
                COLLINEARITY_TOLERANCE * col(f"train_{p}_{p}")
                if varies
                else lit(math.inf)
            )
            for p, varies in enumerate(combined_moments.varies)
        }
    )


def _partial_out(
    folds: DataFrame, p: int, last_index: int, keep_cols: list[str]
) -> DataFrame:
    """Replace each variable after ``p`` with its residual from a training fit on variable ``p``.

    Once all features are partialled out, the target's residual equals that of the full model
    (Frisch and Waugh, 1933).
    """
    pivot = f"train_{p}_{p}"
    slopes = [
        f"IF({pivot} > negligible_{p}, train_{p}_{i} / {pivot}, 0) AS slope_{i}"
        for i in range(p + 1, last_index + 1)
    ]
    pairs = _index_pairs(p + 1, last_index)
    train_exprs = [
        f"train_{i}_{j} - slope_{i} * train_{p}_{j} AS train_{i}_{j}" for i, j in pairs
    ]
    test_exprs = [
        f"test_{i}_{j} - slope_{i} * test_{p}_{j} - slope_{j} * test_{p}_{i}"
        f" + slope_{i} * slope_{j} * test_{p}_{p} AS test_{i}_{j}"
        for i, j in pairs
    ]
    return folds.selectExpr("*", *slopes).selectExpr(
        *keep_cols, *train_exprs, *test_exprs
    )
