"""A seeded train/test split that depends only on the row key.

``randomSplit`` changes with partitioning and row order even when seeded,
so the split here hashes the key instead: a row is on the test side when
the first 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned
32-bit integer fall below ``fraction * 2^32``.  Copies of a key always land
on the same side, and the assignment is a pure projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.25


def key_hash32(key: str | Column, seed: int | str = DEFAULT_SEED) -> Column:
    """The first 32 bits of md5('<seed>:<key>') as a non-negative bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_side(
    key: str | Column,
    seed: int | str = DEFAULT_SEED,
    fraction: float = DEFAULT_TEST_FRACTION,
) -> Column:
    """True when the key falls on the test side of the split."""
    threshold = int(fraction * (1 << 32))
    return key_hash32(key, seed) < F.lit(threshold)


def unit_draw(seed: int | str, trial: Column, name: str) -> Column:
    """A uniform draw in [0, 1) from md5('<seed>:<trial>:<name>'), for seeded search spaces."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), trial.cast("string"), F.lit(name)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))
