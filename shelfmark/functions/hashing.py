"""Repeatable pseudo-random values from keys (CRC-32 based)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_crc(key: Column, salt: str) -> Column:
    """CRC-32 (IEEE) of the UTF-8 text of ``key`` followed directly by ``salt``."""
    return F.crc32(F.concat(key.cast("string"), F.lit(salt)))


def hash_uniform_value(key: Column, salt: str) -> Column:
    """(CRC-32 mod 10000) / 10000: a repeatable value in [0, 1) with 4 decimals."""
    return (F.pmod(key_crc(key, salt), F.lit(10000)).cast("decimal(10,0)") / F.lit(10000)).cast("decimal(5,4)")
