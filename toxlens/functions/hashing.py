"""Keyed hashes that stand in for randomness.

``unit_hash(salt, key)`` is the first 8 hex digits of
``md5('salt:seed:key')`` read as an integer and divided by 2^32. It is a
pure function of the key, so a row's draw does not depend on partitioning,
row order or the other rows, and every stage gets its own salt so samples
drawn from the same rows stay uncorrelated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1008
TWO_POW_32 = 4294967296.0


def _key_text(salt: str, key: Column | str, seed: int) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string"))


def hash_hex(salt: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hex md5 digest of 'salt:seed:key' (lower case, 32 characters)."""
    return F.md5(_key_text(salt, key, seed))


def unit_hash(salt: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A value in [0, 1): the first 8 hex digits of the digest over 2^32."""
    prefix = F.substring(hash_hex(salt, key, seed), 1, 8)
    return F.conv(prefix, 16, 10).cast("bigint") / F.lit(TWO_POW_32)
