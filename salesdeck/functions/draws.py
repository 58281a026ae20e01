"""Keyed draws: reproducible pseudo-random numbers that depend on a key only.

``draw(k)`` reads the first 8 hexadecimal digits of the MD5 digest of the
decimal text of ``k`` as an unsigned 32-bit integer and divides it by 2**32,
so ``0 <= draw < 1``.  The same key gives the same draw on every engine, run,
partitioning and row order, and a sample ``draw < p`` grows with ``p``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_draw(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    digits = F.substring(F.md5(key.cast("string")), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_32)).cast("double")
