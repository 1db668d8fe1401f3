"""Deterministic, hash-based random numbers.

Each value is a hash of a salt, a seed and key columns, with no RNG state. Results are therefore
independent of row order and partitioning, and identical when a task is retried. Values with
different salts are independent even when they share a seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def random_bits(salt: str, seed: int | Column, *keys: str | Column) -> Column:
    """Return a random 64-bit integer."""
    return xxhash64(lit(salt), lit(seed).cast("long"), *keys)


def random_fraction(salt: str, seed: int | Column, *keys: str | Column) -> Column:
    """Return a uniform random number in [0, 1)."""
    bits = shiftrightunsigned(random_bits(salt, seed, *keys), 64 - _FRACTION_BITS)
    return bits * 2.0**-_FRACTION_BITS


def random_index(
    size: int, salt: str, seed: int | Column, *keys: str | Column
) -> Column:
    """Return a uniform random integer from 0 to ``size - 1``."""
    return pmod(random_bits(salt, seed, *keys), size).cast("int")


def derived_fraction_sql(bits_col: str, salt: str) -> str:
    """Return SQL that derives a uniform number in [0, 1) from a column of random bits, independently per salt."""
    return f"(shiftrightunsigned(xxhash64({bits_col}, '{salt}'), {64 - _FRACTION_BITS}) / {2**_FRACTION_BITS}D)"
