"""Deterministic hash functions for user ids."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

# Spark's xxhash64 starts from seed 42 and seeds each argument with the previous argument's hash.
# This value hashes to 0, so the next argument gets the standard seed-0 XXH64.
_ZERO_HASH_INPUT = -365884300664092260


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Return the unsigned seed-0 XXH64 of ``key`` modulo ``num_buckets``, matching other systems.

    The hash is computed over the key's little-endian bytes, so ``int`` and ``bigint`` keys differ.
    """
    signed_hash = xxhash64(lit(_ZERO_HASH_INPUT), key)
    unsigned_offset = when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return pmod(pmod(signed_hash, num_buckets) + unsigned_offset, num_buckets).cast(
        "int"
    )


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash of the seed and keys, independent of row order or retries."""
    return xxhash64(lit(seed).cast("bigint"), *keys)
