"""The producer's partition routing: Java's String.hashCode, then abs modulo n.

Spark's own ``hash`` is Murmur3, so routing would differ. The Java hash is
rebuilt from built-in functions: the key is encoded as UTF-16 code units and
folded with ``h = 31 * h + unit`` modulo 2^32 in 64-bit arithmetic, then the
result is read back as a signed 32-bit value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(key: Column) -> Column:
    """32-bit Java ``String.hashCode`` of ``key`` (INT); null for a null key."""
    units = F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * F.lit(31) + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    signed = F.pmod(folded + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)  # names ``folded`` once, so it is computed once
    return F.when(key.isNotNull(), signed.cast("int"))


def partition_of_hash(java_hash: Column, partitions: int) -> Column:
    """Topic partition of a key with this hash: |hash| in 64-bit arithmetic, modulo ``partitions``."""
    return (F.abs(java_hash.cast("bigint")) % F.lit(partitions)).cast("int")


def partition_for(key: Column, partitions: int) -> Column:
    """Topic partition of ``key``."""
    return partition_of_hash(java_string_hash(key), partitions)
