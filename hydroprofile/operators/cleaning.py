"""Convert raw string columns to clean readings, for both batch and streaming DataFrames.

A reading is *clean* if it passes the quality flags, has a time, and its four measures are numeric.
There is no range check or deduplication. Models and grids also require *finite* measures.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from hydroprofile.functions.values import all_of, is_finite, is_number, try_cast_double
from hydroprofile.schema import CORE, FLAGS, GOOD_FLAGS, MEASURES, TIME

log = logging.getLogger(__name__)


def require_columns(df: DataFrame, columns: Sequence[str] = CORE) -> DataFrame:
    """Return ``df`` if it has all ``columns`` (case-sensitive), otherwise raise ``ValueError``."""
    present = df.columns
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    return df


def has_flags(df: DataFrame, flags: Sequence[str] = FLAGS) -> bool:
    """Return whether ``df`` has all the flag columns that the quality filter requires."""
    return set(flags) <= set(df.columns)


def flags_pass(
    flags: Sequence[str] = FLAGS, accept: Sequence[str] = GOOD_FLAGS
) -> Column:
    """Check that every flag exactly matches an accepted string, so ``'1.0'`` and ``' 1'`` fail."""
    return all_of(col(flag).cast("string").isin(*accept) for flag in flags)


def passes_quality(raw: DataFrame) -> Column:
    """Return a non-null predicate for the rows of ``raw`` that :func:`filter_quality` keeps."""
    return flags_pass().eqNullSafe(True) if has_flags(raw) else lit(True)


def is_clean(raw: DataFrame, finite: bool = False) -> Column:
    """Return a non-null predicate for the rows of ``raw`` that :func:`clean` keeps."""
    is_valid = is_finite if finite else is_number
    measures_valid = all_of(is_valid(try_cast_double(name)) for name in MEASURES)
    return passes_quality(raw) & col(TIME).isNotNull() & measures_valid.eqNullSafe(True)


def filter_quality(
    df: DataFrame, flags: Sequence[str] = FLAGS, accept: Sequence[str] = GOOD_FLAGS
) -> DataFrame:
    """Keep rows whose flags pass. If a flag column is missing, warn and keep every row."""
    if has_flags(df, flags):
        return df.filter(flags_pass(flags, accept))
    log.warning(
        "Quality filter skipped: it needs all of the columns %s", ", ".join(flags)
    )
    return df


def coerce_numeric(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Cast string columns to double, preserving column order. Unparseable values become null."""
    # Catalyst inlines a projected cast into every filter on it, but does not inline generator
    # output. Wrapping the casts in a single-row generator therefore parses each value only once.
    parsed = inline(
        array(struct(*[try_cast_double(name).alias(name) for name in columns]))
    )
    quoted = {name: "`" + name.replace("`", "``") + "`" for name in df.columns}
    passthrough = [quoted[name] for name in quoted if name not in columns]
    return df.select(*passthrough, parsed).select(*quoted.values())


def select_core(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, the time and the measures."""
    return require_columns(df, (*keep, *CORE)).select(*keep, *CORE)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = CORE) -> DataFrame:
    """Drop rows with a null or NaN in ``columns``. Empty strings and infinities are kept."""
    return df.dropna(subset=list(columns))


def keep_finite(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows whose ``columns`` are all finite numbers."""
    return df.filter(all_of(is_finite(name) for name in columns))


def clean(raw: DataFrame, keep: Sequence[str] = (), finite: bool = False) -> DataFrame:
    """Return clean readings with the ``keep`` columns, the unchanged time and numeric measures."""
    filtered = select_core(filter_quality(raw), keep).filter(col(TIME).isNotNull())
    typed = coerce_numeric(filtered)
    return keep_finite(typed) if finite else drop_incomplete(typed, MEASURES)
