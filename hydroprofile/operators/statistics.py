"""Descriptive statistics of clean readings. Each uses one scan with map-side aggregation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    inline,
    lit,
    signum,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from hydroprofile.functions.aggregates import sample_stddev
from hydroprofile.functions.keys import band_order, depth_band
from hydroprofile.operators.ranking import grouped_quantiles
from hydroprofile.schema import (
    BAND,
    BAND_EDGES,
    BAND_LABELS,
    CORE,
    MEASURES,
    PRESSURE,
    TEMPERATURE,
)


def summary_stats(df: DataFrame, columns: Sequence[str] = CORE) -> DataFrame:
    """Return each column's count, min and max, plus mean and sample stddev if it is numeric."""
    numeric_aggs = {
        "mean": avg,
        "stddev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    text_aggs = {"min_text": F.min, "max_text": F.max}

    def describe(name: str) -> Column:
        column_aggs = (
            numeric_aggs
            if isinstance(df.schema[name].dataType, NumericType)
            else text_aggs
        )
        fields = [
            (agg_fn(name) if aggs is column_aggs else lit(None))
            .cast(data_type)
            .alias(alias)
            for aggs, data_type in ((numeric_aggs, "double"), (text_aggs, "string"))
            for alias, agg_fn in aggs.items()
        ]
        return struct(lit(name).alias("column_name"), count(name).alias("n"), *fields)

    return df.agg(array(*map(describe, columns)).alias("rows")).select(inline("rows"))


def temperature_overview(readings: DataFrame) -> DataFrame:
    """Return one row with the reading count and the minimum, maximum and mean temperature."""
    return readings.agg(*_temperature_range_aggs(), avg(TEMPERATURE).alias("mean_temp"))


def temperature_by(readings: DataFrame, group_col: str) -> DataFrame:
    """Return the reading count and the minimum, maximum and mean temperature per group."""
    return readings.groupBy(group_col).agg(
        *_temperature_range_aggs(), avg(TEMPERATURE).alias("avg_temp")
    )


def depth_profile(
    readings: DataFrame,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
) -> DataFrame:
    """Return the mean temperature and reading count per non-empty band, from shallow to deep."""
    return (
        readings.groupBy(depth_band(PRESSURE, edges, labels).alias(BAND))
        .agg(avg(TEMPERATURE).alias("avg_temp"), count("*").alias("measurement_count"))
        .orderBy(band_order(BAND, labels))
    )


def depth_band_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 4000,
) -> DataFrame:
    """Return temperature percentiles per band: observed values with rank error under 1/accuracy."""
    values = readings.select(depth_band().alias(BAND), col(TEMPERATURE).alias("value"))
    quantiles = grouped_quantiles(
        values, BAND, [pct / 100 for pct in percentiles], accuracy
    )
    columns = [
        col("quantiles")[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)
    ]
    return quantiles.select(BAND, col("n").alias("measurement_count"), *columns)


def correlations(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns; null if either is constant."""
    stddevs = {name: sample_stddev(name) for name in columns}

    def correlate(a: str, b: str) -> Column:
        corr = try_divide(covar_samp(a, b), stddevs[a] * stddevs[b])
        return struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            count("*").alias("n"),
            corr.alias("correlation"),
        )

    pairs = array(*[correlate(a, b) for a, b in combinations(columns, 2)])
    corr = col("correlation")
    return (
        df.agg(pairs.alias("rows"))
        .select(inline("rows"))
        .withColumn("correlation", when(F.abs(corr) > 1, signum(corr)).otherwise(corr))
    )


def _temperature_range_aggs() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        F.min(TEMPERATURE).alias("min_temp"),
        F.max(TEMPERATURE).alias("max_temp"),
    ]
