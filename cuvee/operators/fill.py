"""Estimates of each measurement from the others of the same row.

One pass over the training rows gives the means and covariances of the
measurements. From these follows, for every set of measurements that a row has, the
best linear estimate of each one from the rest. Extreme values are clipped before
they are used, so that a unit error in one measurement does not spoil the estimates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The shares of training values below and above which values are clipped.
LOW, HIGH = 0.005, 0.995
# Added to each variance (of 1), so that measurements that say the same do not upset the estimates.
RIDGE = 1e-6


def finite(name: str) -> Column:
    """A measurement as a double; null if it is missing, NaN or infinite."""
    x = F.col(name).cast("double")
    return F.when(F.abs(x) < float("inf"), x)


class Relations:
    """Limits, means, spreads and correlations of the measurements: a few hundred numbers."""

    def __init__(self, limits: np.ndarray, means: np.ndarray, covariances: np.ndarray):
        self.limits, self.means = limits, means
        self.spreads = np.sqrt(np.maximum(np.diag(covariances), 0))
        scale = np.where(self.spreads > 0, self.spreads, 1)
        self.correlations = covariances / np.outer(scale, scale) * (1 - np.eye(len(means))) + np.eye(len(means)) * (1 + RIDGE)

    def factors(self, target: int, known: tuple[int, ...]) -> np.ndarray:
        """How much each known measurement, in spreads from its mean, moves the estimate of ``target``."""
        return np.linalg.lstsq(self.correlations[np.ix_(known, known)], self.correlations[list(known), target], rcond=None)[0]


def learn(rows: DataFrame, features: list[str]) -> Relations:
    """Learn how the measurements of ``rows`` depend on each other; without any values all estimates are 0."""
    values = rows.select(*[finite(c).alias(f"v{i}") for i, c in enumerate(features)])
    names = values.columns
    found = values.agg(*[F.percentile_approx(c, [LOW, HIGH], 10_000).alias(c) for c in names]).first()
    limits = np.array([found[c] or [0.0, 0.0] for c in names])
    clipped = values.select(*[F.when(F.col(c).isNotNull(), F.greatest(F.least(c, F.lit(float(high))), F.lit(float(low)))).alias(c)
                              for c, (low, high) in zip(names, limits)])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = clipped.agg(*[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    covariances = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[len(names):]):
        covariances[i, j] = covariances[j, i] = value or 0.0
    return Relations(limits, np.array([m or 0.0 for m in sums[:len(names)]]), covariances)


def estimate(rows: DataFrame, features: list[str], relations: Relations, keep: list[str]) -> DataFrame:
    """``keep``, ``estimates``, ``filled`` and ``is_estimate`` of each row, the last three in the order of ``features``.

    An estimate never depends on the row's own value of that measurement. ``filled``
    has the stored value where it is finite, and else the estimate.
    """
    n = len(features)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = cache(relations.factors)
        scale = np.where(relations.spreads > 0, relations.spreads, 1)
        for batch in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[len(keep):]], axis=1)
            missing = np.isnan(values)
            off = (np.clip(values, *relations.limits.T) - relations.means) / scale
            estimates = np.tile(relations.means, (len(values), 1))
            patterns, pattern = np.unique(missing, axis=0, return_inverse=True)
            for number, gaps in enumerate(patterns):
                own = np.flatnonzero(pattern.ravel() == number)
                for target in range(n):
                    known = tuple(i for i in range(n) if i != target and not gaps[i])
                    # Added up in a fixed order, so that equal rows get equal estimates.
                    for i, factor in zip(known, factors(target, known) if known else ()):
                        estimates[own, target] += off[own, i] * factor * relations.spreads[target]
            lists = [pa.array(list(a)) if len(a) else pa.array([], pa.list_(kind)) for a, kind in (
                (estimates, pa.float64()), (np.where(missing, estimates, values), pa.float64()), (missing, pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *lists], [*keep, "estimates", "filled", "is_estimate"])

    chosen = rows.select(*keep, *[finite(c).alias(f"v{i}") for i, c in enumerate(features)])
    schema = (chosen.select(*keep).schema.add("estimates", T.ArrayType(T.DoubleType())).add("filled", T.ArrayType(T.DoubleType()))
              .add("is_estimate", T.ArrayType(T.BooleanType())))
    return chosen.mapInArrow(fill, schema)
