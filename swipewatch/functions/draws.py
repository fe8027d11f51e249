"""Deterministic random values derived by hashing a seed, a salt and a row's keys.

``rand(seed)`` depends on the partitioning, so a task retry or a cluster resize would change the
data. Hashing the keys gives a row the same value regardless of where or when it is computed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from swipewatch.functions import ColumnOrName

# Up to this rate, the Poisson tail mass beyond _POISSON_TERMS is below the resolution of a uniform sample.
MAX_POISSON_RATE = 4.0
_POISSON_TERMS = 32


class KeyedRandom:
    """Deterministic per-row random generator, keyed by the given columns. Different salts give independent samples."""

    def __init__(self, seed: int, *keys: ColumnOrName):
        self._seed = seed
        self._keys = keys

    def bits(self, salt: str) -> Column:
        """Sample a uniform 64-bit integer. Sorting by it puts the rows in random order."""
        return xxhash64(lit(f"{salt}:{self._seed}"), *self._keys, lit(salt))

    def uniform(
        self, salt: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        unit_sample = (shiftrightunsigned(self.bits(salt), 12) + 0.5) / 2.0**52
        return unit_sample * (high - low) + low

    def index(self, salt: str, size: Column) -> Column:
        """Sample a uniform integer from 0 to ``size - 1``."""
        return pmod(self.bits(salt), size)

    def normal(self, salt: str, mean: Column | float, stddev: Column | float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{salt} radius")))
        return (
            radius * cos(self.uniform(f"{salt} angle", 0.0, 2 * math.pi)) * stddev
            + mean
        )

    def poisson(self, salt: str, rate: Column) -> Column:
        """Sample from a Poisson distribution by inverting its CDF. ``rate`` must not exceed ``MAX_POISSON_RATE``."""

        @arrow_udf("int")
        def poisson_quantile(probabilities: pa.Array, rates: pa.Array) -> pa.Array:
            rates = rates.to_numpy()
            pmf_factors = [
                np.exp(-rates),
                *(rates / k for k in range(1, _POISSON_TERMS)),
            ]
            cdf = np.cumprod(pmf_factors, axis=0).cumsum(axis=0)
            return pa.array((cdf < probabilities.to_numpy()).sum(axis=0), pa.int32())

        return poisson_quantile(self.uniform(salt), rate)


def bootstrap_counts(counts: Column, num_resamples: int, seed: int) -> Column:
    """Given an array of row counts per category, return the counts for ``num_resamples`` bootstrap samples."""

    @arrow_udf("array<array<bigint>>")
    def resample(observed_counts: pa.Array) -> pa.Array:
        resampled_counts = (
            np.random.default_rng(seed).multinomial(
                sum(row), np.divide(row, sum(row)), num_resamples
            )
            for row in observed_counts.to_pylist()
        )
        return pa.array(
            [samples.tolist() for samples in resampled_counts],
            pa.list_(pa.list_(pa.int64())),
        )

    return resample(counts)
