"""Numeric helpers and deterministic pseudo-random values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide ``dividend`` by ``divisor`` and round up to an integer."""
    return F.ceil(dividend / divisor).cast("int")


def floor_power_of_two(value: Column | str) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(value)) - 1
    )


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic uniform value in [0, 1).

    Unlike ``rand``, the result does not depend on partitioning, row order or task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket id from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
