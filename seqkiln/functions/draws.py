"""Repeatable uniform draws.

A draw depends only on a salt, a seed and the row's key, never on partitioning or row
order, so samples and splits repeat on any cluster.  Each operator uses its own salt so
that, for the same seed, a sample does not correlate with a split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def uniform_draw(salt: str, seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) from the 64-bit xxHash of (salt, seed, keys...).

    Keys may be null; a null key hashes as the absence of a value.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
