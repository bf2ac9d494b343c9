"""Seeded, partition-independent pseudo-random draws.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster size would edit different rows.  A draw here is a hash of its
inputs: the same (seed, copy, row, rule) always gives the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(k: int, *parts: Column) -> Column:
    """Integer in [0, k) from the first 32 bits of the MD5 of the joined parts."""
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(k))
