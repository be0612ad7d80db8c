"""Approximate profiles stay within their stated error of exact answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from compare import duckdb_rows
from cuvee.operators import profile
from cuvee.plans import quality
from cuvee.spec import WINE


def _finite_values(folder, feature):
    df = duckdb_rows(folder, f"SELECT CAST({feature} AS DOUBLE) AS v FROM wine_samples "
                             f"WHERE isfinite(CAST({feature} AS DOUBLE))")
    return np.sort(df["v"].to_numpy())


def test_quantiles_are_values_within_rank_error(spark, medium):
    rows = quality.feature_quantiles(spark, medium).collect()
    assert len(rows) == 77
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["probability"], r["value"]))
    for feature, pairs in by_feature.items():
        values = _finite_values(medium, feature)
        n = len(values)
        prev = -math.inf
        for p, v in sorted(pairs):
            assert v >= prev
            prev = v
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert hi >= lo, (feature, p, v)
            target = math.ceil(p * n)
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.001 * n, (feature, p, v, gap)


def test_distinct_counts_within_five_percent(spark, medium):
    rows = {r["feature"]: r["n_distinct"] for r in quality.feature_distinct_counts(spark, medium).collect()}
    assert set(rows) == set(WINE.features)
    for feature, est in rows.items():
        exact = len(np.unique(_finite_values(medium, feature)))
        assert abs(est - exact) <= 0.05 * exact
        if exact <= 32:
            assert est == exact


def test_small_distinct_counts_are_exact(spark):
    # Made-up rows for the test: 20 distinct values, with -0.0, NaN, null and infinity mixed in.
    data = [(float(i % 20) * 1.5,) for i in range(400)] + [(-0.0,), (float("nan"),), (None,), (float("inf"),)]
    df = spark.createDataFrame(data, "v double").select(*[F.col("v").alias(c) for c in WINE.features])
    rows = {r["feature"]: r["n_distinct"] for r in profile.feature_distinct_counts(df).collect()}
    assert set(rows.values()) == {20}
