"""The distribution of a measure: a histogram and a kernel density estimate (KDE) to overlay on it.

Both are computed from :func:`value_counts`, so the readings are scanned once and even a heavily
skewed value is aggregated to a single row.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from hydroprofile.operators.ranking import exact_quantiles, with_running_totals
from hydroprofile.runtime import checkpointed, small_table
from hydroprofile.schema import TEMPERATURE

MAX_BINS = 1000

# The KDE pre-aggregates values into this many slices per bandwidth, and truncates the kernel at
# this many bandwidths on each side. The approximation error is under 0.02% of the peak density.
_SLICES_PER_BANDWIDTH = 256
_KERNEL_REACH = 10


def value_counts(df: DataFrame, column: str = TEMPERATURE) -> DataFrame:
    """Return each distinct ``value`` of a column of finite numbers, with its row count ``n``."""
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("n"))


def automatic_bin_count(n: int, value_range: float, interquartile_range: float) -> int:
    """Return the larger of the Sturges (1926) and Freedman-Diaconis (1981) bin counts."""
    bins = math.log2(n) + 1
    if interquartile_range > 0:
        bins = max(bins, value_range * n ** (1 / 3) / (2 * interquartile_range))
    return math.ceil(min(bins, MAX_BINS))


def histogram(counts: DataFrame, bins: int | None = None) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins."""
    if bins is not None and bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    spark = counts.sparkSession
    ranked, totals = with_running_totals(counts, "value", ["n"])
    if totals["n"] == 0:
        return small_table(spark, [], "bin int, lo double, hi double, n bigint")

    low, q1, q3, high = exact_quantiles(ranked, totals["n"], (0, 0.25, 0.75, 1))
    value_range = high - low
    if value_range == 0:
        bins, bin_expr = 1, lit(0)
    else:
        bins = bins or automatic_bin_count(totals["n"], value_range, q3 - q1)
        bin_expr = least(
            floor((col("value") - low) / value_range * bins), lit(bins - 1)
        )

    bin_index = col("place").cast("int")
    return _sum_by_index(ranked.select(bin_expr.alias("place"), "n"), "n", bins).select(
        bin_index.alias("bin"),
        (low + bin_index * value_range / bins).alias("lo"),
        (low + (bin_index + 1) * value_range / bins).alias("hi"),
        "n",
    )


def density(
    counts: DataFrame, n_points: int = 200, bandwidth: float | None = None
) -> DataFrame:
    """Evaluate a Gaussian KDE at evenly spaced points from the minimum to the maximum value.

    The default bandwidth follows Scott (1992). If all values are equal, the density is null. The
    counts are read three times, so callers should checkpoint them.
    """
    if n_points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError("A density needs at least two points and a positive bandwidth")
    spark = counts.sparkSession
    value, weight = col("value"), col("n")
    n, low, high, total = counts.agg(
        F.sum(weight), F.min(value), F.max(value), F.sum(weight * value)
    ).first()
    if n is None:
        return small_table(
            spark, [], "point int, x double, bandwidth double, density double"
        )

    x = low + col("place") * (high - low) / (n_points - 1)
    if low == high:
        bandwidth = None
        kde = spark.range(n_points).selectExpr("id AS place", "double(NULL) AS density")
    else:
        if bandwidth is None:
            sum_of_squares = counts.agg(
                F.sum(weight * (value - total / n) ** 2)
            ).first()[0]
            bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n ** (-1 / 5)
        pairs = _slices_near_points(
            counts, bandwidth, low, (high - low) / (n_points - 1), n_points
        )
        kernel = exp(-0.5 * ((x - value) / bandwidth) ** 2) / (
            bandwidth * math.sqrt(math.tau)
        )
        kde = _sum_by_index(
            pairs.withColumn("density", kernel * weight / n), "density", n_points
        )

    return kde.select(
        col("place").cast("int").alias("point"),
        x.alias("x"),
        lit(bandwidth).cast("double").alias("bandwidth"),
        "density",
    )


def temperature_histogram(readings: DataFrame, bins: int | None = None) -> DataFrame:
    """Compute the temperature histogram, choosing the bin count automatically by default."""
    return histogram(value_counts(readings), bins)


def temperature_density(
    readings: DataFrame, n_points: int = 200, bandwidth: float | None = None
) -> DataFrame:
    """Compute the temperature KDE. Multiply by row count and bin width to overlay the histogram."""
    return density(checkpointed(value_counts(readings)), n_points, bandwidth)


def _slices_near_points(
    counts: DataFrame, bandwidth: float, low: float, step: float, n_points: int
) -> DataFrame:
    """Bin values into slices, then explode each to every grid index ``place`` its kernel covers."""
    offset = col("value") - low
    radius = _KERNEL_REACH * bandwidth
    first = greatest(floor((offset - radius) / step), lit(0))
    last = least(ceil((offset + radius) / step), lit(n_points - 1))
    return (
        counts.groupBy(floor(offset / bandwidth * _SLICES_PER_BANDWIDTH))
        .agg(expr("sum(n * value) / sum(n) AS value"), F.sum("n").alias("n"))
        .select("value", "n", explode(sequence(first, last)).alias("place"))
    )


def _sum_by_index(df: DataFrame, value_col: str, n_indices: int) -> DataFrame:
    """Sum ``value_col`` by ``place`` from 0 to ``n_indices - 1``, in order, filling gaps with 0."""
    zeros = df.sparkSession.range(n_indices, numPartitions=1).select("id", lit(0))
    summed = (
        df.select("place", value_col)
        .union(zeros)
        .groupBy("place")
        .agg(F.sum(value_col))
    )
    return summed.toDF("place", value_col).orderBy("place")
