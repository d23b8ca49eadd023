"""Feature standardisation: fit statistics on one DataFrame and apply them to any other."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, lit, struct, when

from hydroprofile.functions import aggregates
from hydroprofile.schema import MEASURES, prefixed


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and sample standard deviations, computed over ``n_rows`` rows."""

    n_rows: int
    mean: dict[str, float]
    stddev: dict[str, float]

    @property
    def features(self) -> list[str]:
        """The feature columns, in vector order."""
        return list(self.mean)

    def only(self, features: Sequence[str]) -> "Scaling":
        """Return this scaling restricted to ``features``."""
        mean, stddev = (
            {name: stat[name] for name in features} for stat in (self.mean, self.stddev)
        )
        return Scaling(self.n_rows, mean, stddev)

    def factor(self, feature: str) -> float:
        """Return the scale factor ``1 / stddev``, or 0 for a constant feature."""
        return 1 / self.stddev[feature] if self.stddev[feature] > 0 else 0.0

    def z(self, feature: str) -> Column:
        """Return the feature's z-score, or 0 for a constant feature."""
        if self.factor(feature) == 0:
            return lit(0.0)
        return (col(feature) - self.mean[feature]) / self.stddev[feature]

    def vector(self) -> Column:
        """Assemble the z-scores into an MLlib vector."""
        return array_to_vector(array(*map(self.z, self.features)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a z-score column per feature, such as ``z_latitude`` or ``z_pres``."""
        return df.withColumns(
            {prefixed("z", name): self.z(name) for name in self.features}
        )

    @staticmethod
    def statistics(features: Sequence[str], where: Column | None = None) -> Column:
        """Build the aggregate for :meth:`from_statistics`, so other aggregates can share its scan."""
        values = {
            name: col(name) if where is None else when(where, col(name))
            for name in features
        }
        return struct(
            count("*") if where is None else count_if(where),
            struct(
                *[aggregates.mean(value).alias(name) for name, value in values.items()]
            ),
            struct(
                *[
                    aggregates.sample_stddev(value).alias(name)
                    for name, value in values.items()
                ]
            ),
        ).alias("scaling")

    @classmethod
    def from_statistics(cls, statistics: Row) -> "Scaling":
        """Create a scaling from the collected result of :meth:`statistics`."""
        n_rows, means, stddevs = statistics
        mean = {name: value or 0.0 for name, value in means.asDict().items()}
        return cls(n_rows, mean, stddevs.asDict())


def as_points(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Select ``columns`` as non-nullable so scans skip null checks. Values must be finite."""
    return df.select(*columns).fillna(0.0)


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit a scaling for ``features`` on all rows of ``df``."""
    return Scaling.from_statistics(df.agg(Scaling.statistics(features)).first()[0])


def standardize_features(
    train_df: DataFrame, target_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add z-scores to ``target_df`` using statistics from ``train_df`` only."""
    return fit_scaling(train_df, features).apply(target_df)


def assemble_features(
    df: DataFrame, features: Sequence[str], scaling: Scaling | None = None
) -> DataFrame:
    """Add the vector ``features_unscaled`` and, given a scaling, the standardised ``features``."""
    vectors = {"features_unscaled": array_to_vector(array(*features))}
    if scaling is not None:
        vectors["features"] = scaling.only(features).vector()
    return df.withColumns(vectors)
