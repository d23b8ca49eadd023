"""Aggregates that are exact for constant columns.

Floating-point error can shift the mean of identical values and make their variance slightly
positive. That would flip comparisons with the mean and blow up divisions by the standard deviation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_samp, when


def varies(value: Column | str) -> Column:
    """Return whether the group has more than one distinct value, or null if it has no values."""
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Return the mean, with no rounding error when all values are equal."""
    return when(varies(value), avg(value)).otherwise(F.min(value))


def sample_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation, or exactly 0 for fewer than two distinct values."""
    return when(varies(value), stddev_samp(value)).otherwise(0.0)
