"""Deterministic pseudorandom values.

Each value is derived by hashing the row id with a salt that identifies the random sequence, so
results are independent of partitioning and task retries.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, pmod, shiftrightunsigned, split, xxhash64

from starloom.functions.columns import CODE_LENGTH

_LETTERS = string.ascii_letters
_DOUBLE_BITS = 53


def _random_bits(row_id: Column, salt: str) -> Column:
    digest = hashlib.blake2b(salt.encode(), digest_size=8).digest()
    return xxhash64(row_id, lit(int.from_bytes(digest, "big", signed=True)))


def random_key(row_id: Column, salt: str, low: int, high: int) -> Column:
    """Generate a uniformly distributed integer from ``low`` to ``high`` (inclusive)."""
    if low > high:
        raise ValueError(f"no integer lies from {low} to {high}")
    return pmod(_random_bits(row_id, salt), lit(high - low + 1)) + low


def random_code(row_id: Column, salt: str, length: int = CODE_LENGTH) -> Column:
    """Generate ``length`` characters, each sampled uniformly from the 52 ASCII letters."""
    letters = split(lit(_LETTERS), "")
    size = lit(len(_LETTERS))
    return concat(
        *(
            letters[pmod(_random_bits(row_id, f"{salt}/{i}"), size)]
            for i in range(length)
        )
    )


def random_fraction(row_id: Column, salt: str) -> Column:
    """Generate a uniformly distributed double in ``[0, 1)``."""
    return (
        shiftrightunsigned(_random_bits(row_id, salt), 64 - _DOUBLE_BITS)
        * 2.0**-_DOUBLE_BITS
    )


def random_metric(row_id: Column, salt: str, low: float, high: float) -> Column:
    """Generate a uniformly distributed double between ``low`` and ``high``."""
    return random_fraction(row_id, salt) * (high - low) + low
