"""Reproducible per-row randomness from a key and a seed.

A row's draw depends only on its key and the seed, never on partitioning or
file order, so splits and folds are stable across reruns and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**32


def unit_hash(key: Column, salt: str) -> Column:
    """Integer in [0, 2**32): the first 8 hex digits of md5('<salt>:<key>')."""
    text = F.concat(F.lit(f"{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
