"""Deterministic key-based splits and samples, unaffected by partitioning or task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hydroprofile.functions.draws import is_sampled, uniform_draw
from hydroprofile.operators.cleaning import clean
from hydroprofile.schema import ID, SEED, SPLIT, TRAIN_FRACTION

# The default sizes, in rows, of a preview and of a random sample.
PREVIEW_SIZE = 10_000
SAMPLE_SIZE = 50_000


def preview_rows(
    df: DataFrame, n: int = PREVIEW_SIZE, order_by: str | None = ID
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or in scan order if it is ``None``."""
    return (df if order_by is None else df.orderBy(order_by)).limit(n)


def first_clean_readings(raw: DataFrame, n: int = PREVIEW_SIZE) -> DataFrame:
    """Return the ``n`` clean readings with the lowest ids.

    An id range filter is widened until it matches enough rows. It is pushed down to the scan, so
    most of the table is never parsed, and few tasks send candidates to the final merge task.
    """
    readings = clean(raw, keep=(ID,))
    n_raw, min_id, max_id = raw.agg(count("*"), F.min(ID), F.max(ID)).first()
    fraction = 2 * max(n, 1) / max(n_raw, 1)
    while fraction < 1:
        candidates = readings.filter(
            col(ID) <= min_id + int(fraction * (max_id - min_id))
        )
        if candidates.count() >= n:
            return preview_rows(candidates, n)
        fraction *= 16
    return preview_rows(readings, n)


def split_random_value(seed: int = SEED, key: Sequence[str] = (ID,)) -> Column:
    """Return a uniform value per key. Values below the training fraction go to the training set."""
    return uniform_draw("split", seed, key)


def is_training(
    train_fraction: float = TRAIN_FRACTION, seed: int = SEED, key: Sequence[str] = (ID,)
) -> Column:
    """Return a predicate that is true for a random ``train_fraction`` of the keys."""
    return is_sampled(split_random_value(seed, key), train_fraction)


def split_name(training: Column) -> Column:
    """Return ``'train'`` where ``training`` is true, otherwise ``'test'``."""
    return when(training, "train").otherwise("test")


def split_train_test(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: Sequence[str] = (ID,),
) -> DataFrame:
    """Add ``split`` (``'train'`` or ``'test'``). Rows with the same key get the same split."""
    return df.withColumn(SPLIT, split_name(is_training(train_fraction, seed, key)))


def sample_to_size(
    df: DataFrame,
    target_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    key: Sequence[str] = (ID,),
    size: int | None = None,
) -> DataFrame:
    """Sample keys with probability ``target_size / size``, keeping all rows of a smaller input.

    ``size`` is the row count of ``df``, for callers that know it already.
    """
    size = df.count() if size is None else size
    return (
        df
        if size <= target_size
        else df.filter(uniform_draw("sample", seed, key) < target_size / size)
    )
