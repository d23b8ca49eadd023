"""Numeric parsing, value validation and SQL literal formatting."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit


def try_cast_double(column: str) -> Column:
    """Cast a column to double, returning null for non-numeric strings regardless of ANSI mode.

    Java literals are rejected explicitly. Spark's cast would otherwise treat the unit in ``54.5F``
    as a type suffix and parse ``0x1p3`` as 8.
    """
    quoted = "`" + column.replace("`", "``") + "`"
    is_java_literal = (
        f"typeof({quoted}) = 'string' AND string({quoted}) RLIKE '[0-9.][dDfFxX]'"
    )
    return expr(f"if({is_java_literal}, NULL, {quoted})").try_cast("double")


def is_missing(column: str) -> Column:
    """Return whether the value is null or empty. Whitespace is unparseable but not missing."""
    return coalesce(col(column).cast("string") == "", lit(True))


def is_number(value: Column) -> Column:
    """Return true unless ``value`` is NaN or null. Spark orders NaN above infinity."""
    return value <= math.inf


def is_finite(value: Column | str) -> Column:
    """Return true unless ``value`` is infinite, NaN or null."""
    return F.abs(value) < math.inf


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def sql_double(value: float) -> str:
    """Format a number as a Spark SQL double without loss of precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_fields(names: Iterable[str], values: Iterable[float]) -> str:
    """Format numbers as named struct fields in Spark SQL."""
    return ", ".join(
        f"{sql_double(value)} AS {name}" for name, value in zip(names, values)
    )
