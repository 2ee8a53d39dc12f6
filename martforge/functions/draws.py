"""Repeatable per-row random draws.

A draw is a pure function of a seed, a salt and key columns, so a row lands on
the same side of a split whatever the partitioning and on every rerun. It runs
as a JVM hash inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """A double in [0, 1) drawn from a 64-bit hash of seed, salt and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))
