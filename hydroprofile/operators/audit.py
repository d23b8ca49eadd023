"""Data quality audits: invalid values in a raw table and the rows dropped by cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from hydroprofile.functions.values import is_missing, is_number, try_cast_double
from hydroprofile.operators import sampling
from hydroprofile.operators.cleaning import (
    clean,
    flags_pass,
    has_flags,
    is_clean,
    passes_quality,
)
from hydroprofile.schema import CORE, FLAGS, ID, MEASURES, PLATFORM, TIME

VALUE_CLASSES_SCHEMA = (
    "measure string, n_rows bigint,"
    " n_missing bigint, n_nan bigint, n_numeric bigint, n_unparseable bigint"
)


def missing_counts(raw: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row with the count of null or empty values in each column."""
    return raw.agg(*[count_if(is_missing(name)).alias(name) for name in columns])


def nan_counts(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row with each column's count of values that parse as NaN, excluding nulls."""
    return df.agg(
        *[count_if(isnan(try_cast_double(name))).alias(name) for name in columns]
    )


def value_classes(columns: Sequence[str] = MEASURES) -> Column:
    """Build an aggregate that counts each column's missing, NaN, numeric and unparseable values."""

    def count_by_class(name: str) -> Column:
        n_rows = F.count("*")
        n_missing = count_if(is_missing(name))
        n_parsed = F.count(try_cast_double(name))
        n_nan = count_if(isnan(try_cast_double(name)))
        counts = (
            n_rows,
            n_missing,
            n_nan,
            n_parsed - n_nan,
            n_rows - n_missing - n_parsed,
        )
        return struct(lit(name), *counts).cast(f"struct<{VALUE_CLASSES_SCHEMA}>")

    return array(*map(count_by_class, columns)).alias("value_classes")


def audit_measures(raw: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row per column with its four value class counts, which sum to ``n_rows``."""
    return raw.agg(value_classes(columns)).select(inline("value_classes"))


def flag_counts(raw: DataFrame) -> DataFrame:
    """Count rows per flag combination and mark whether it passes the quality filter."""
    counts = raw.groupBy(*FLAGS).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("passes", passes_quality(counts))


def retention_counts(raw: DataFrame) -> list[Column]:
    """Build aggregates that count all rows, rows passing the quality filter and clean rows."""
    return [
        F.count("*").alias("n_raw"),
        count_if(passes_quality(raw)).alias("n_quality"),
        count_if(is_clean(raw)).alias("n_clean"),
    ]


def quality_summary(raw: DataFrame, by: str = PLATFORM) -> DataFrame:
    """Count the rows in each group retained by the quality filter and by full cleaning."""
    counts = raw.groupBy(by).agg(*retention_counts(raw))
    return counts.withColumn("clean_share", col("n_clean") / col("n_raw"))


def stage_counts(
    raw: DataFrame, key: Sequence[str] = (ID,), sample_size: int = sampling.SAMPLE_SIZE
) -> DataFrame:
    """Return one row of counts by stage: raw, quality-filtered, clean, training, test and sample.

    The sampling rate depends on the clean count, so the sample requires a second scan, which
    parses only the sampled rows.
    """
    is_train = is_clean(raw) & sampling.is_training(key=key)
    counts = (
        raw.agg(*retention_counts(raw), count_if(is_train).alias("n_train"))
        .first()
        .asDict()
    )
    counts["n_test"] = counts["n_clean"] - counts["n_train"]
    sample = sampling.sample_to_size(
        clean(raw, key), sample_size, key=key, size=counts["n_clean"]
    )
    count_columns = [
        lit(count).cast("bigint").alias(name) for name, count in counts.items()
    ]
    return sample.agg(*count_columns, F.count("*").alias("n_sample"))


def rejected_readings(raw: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
    """Return the rows dropped by cleaning, with the first failing column, reason and raw value.

    Flags are checked first, then the time, then the measures.
    """
    checks = {flag: flags_pass([flag]) for flag in FLAGS if has_flags(raw)}
    checks[TIME] = col(TIME).isNotNull()
    checks |= {name: is_number(try_cast_double(name)) for name in MEASURES}

    def build_failure(name: str) -> Column:
        raw_value = col(name).cast("string").alias("raw_value")
        return struct(lit(name).alias("failed_column"), raw_value)

    first_failure = coalesce(
        *[when(ok, None).otherwise(build_failure(name)) for name, ok in checks.items()]
    )
    reason = (
        when(col("failed_column").isin(*FLAGS), "flag")
        .when(is_missing("raw_value"), "missing")
        .when(isnan(try_cast_double("raw_value")), "nan")
        .otherwise("unparseable")
    )
    rejected = raw.select(*keep, inline(array(first_failure))).filter(
        col("failed_column").isNotNull()
    )
    return rejected.select(*keep, "failed_column", reason.alias("reason"), "raw_value")


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return each duplicated clean reading with its lowest id and number of occurrences."""
    counts = readings.groupBy(*CORE).agg(
        F.min(ID).alias(ID), F.count("*").alias("n_copies")
    )
    return counts.filter(col("n_copies") > 1).select(ID, *CORE, "n_copies")
