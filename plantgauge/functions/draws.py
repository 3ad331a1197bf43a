"""Deterministic random values derived from a row's key.

``rand()`` returns different values when the partitioning changes or a lost task is retried.
Hashing the key avoids this, so jobs that use random values are reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """A random generator keyed on one column. Samples with different labels are independent."""

    key: str
    seed: int

    def uniform(self, label: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        key_hash = xxhash64(lit(self.seed).cast("long"), lit(label), self.key)
        fraction = (
            shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return low + fraction * (high - low)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return low + floor(self.uniform(label) * (high - low + 1))

    def chance(self, label: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability (a Bernoulli trial)."""
        return self.uniform(label) < probability

    def normal(self, label: str, mean: float, deviation: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{label}/radius")))
        return mean + deviation * radius * cos(
            self.uniform(f"{label}/angle", high=math.tau)
        )

    def choice(self, label: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        *options, last_option = weights
        sample = self.uniform(label, high=sum(weights.values()))
        cases = [
            when(sample < upper_bound, option)
            for option, upper_bound in zip(options, accumulate(weights.values()))
        ]
        return coalesce(*cases, lit(last_option))
