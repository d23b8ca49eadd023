"""Deterministic sampling based on a hash of each row's key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform_draw(salt: str, seed: int, key_columns: Sequence[str]) -> Column:
    """Hash each key to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    Different salts produce independent draws.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_columns)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def is_sampled(draw: Column, fraction: float) -> Column:
    """Return a predicate that selects the given fraction of uniform draws."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")
    return draw < fraction
