"""Deterministic random values derived from a seed and the row key.

``rand`` depends on partitioning, so a task retry or a different file layout changes its output.
These values are hash-based: the same row always gets the same value, and draws with different
salts are independent.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    greatest,
    least,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

DEFAULT_SEED = 42

_FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random number generator for rows identified by the ``key`` columns."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def uniform(self, salt: str) -> Column:
        """Draw a uniformly distributed double from the open interval (0, 1)."""
        bits = shiftrightunsigned(self._hash(salt), 64 - _FRACTION_BITS)
        return (bits.cast("double") + 0.5) / float(2**_FRACTION_BITS)

    def below(self, salt: str, upper_bound: int) -> Column:
        """Draw a uniformly distributed integer from 0 to ``upper_bound - 1``."""
        return pmod(self._hash(salt), lit(max(upper_bound, 1)))

    def normal(self, salt: str, mean: Column, stddev: float) -> Column:
        """Draw a normally distributed double using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{salt} radius")))
        angle = 2 * math.pi * self.uniform(f"{salt} angle")
        return mean + stddev * radius * cos(angle)

    def _hash(self, salt: str) -> Column:
        return xxhash64(lit(f"{self.seed}:{salt}"), *self.key)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return greatest(lit(low), least(lit(high), value))
