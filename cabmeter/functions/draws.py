"""Repeatable random draws.

A draw is a hash of (seed, row key, draw name) mapped to [0, 1), so the
same seed and keys give the same values however the data is partitioned
or retried, and every named draw is independent of the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, key: Column, name: str) -> Column:
    """A uniform draw in [0, 1)."""
    bits = F.xxhash64(F.lit(int(seed)).cast("long"), key.cast("long"), F.lit(name))
    return F.shiftrightunsigned(bits, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_between(seed: int, key: Column, name: str, low: float, high: float) -> Column:
    """A uniform draw in [low, high)."""
    return F.lit(float(low)) + uniform(seed, key, name) * F.lit(float(high - low))


def uniform_int(seed: int, key: Column, name: str, low: int, high: int) -> Column:
    """A uniform whole number from low to high inclusive."""
    return (F.lit(low) + F.floor(uniform(seed, key, name) * F.lit(high - low + 1))).cast("int")


def weighted_pick(u: Column, values: list, weights: list[float]) -> Column:
    """The value whose share of the cumulative weights holds ``u``."""
    total = float(sum(weights))
    expr = None
    running = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        running += weight
        cond = u < F.lit(running / total)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(value))
    return expr.otherwise(F.lit(values[-1])) if expr is not None else F.lit(values[-1])
