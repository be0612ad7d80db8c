"""Estimates of missing measurements: close to the truth, and free of the value they stand for."""

from __future__ import annotations

from math import isfinite, nan

import numpy as np
import pytest
from cuvee.operators import fill
from cuvee.plans import upkeep
from cuvee.spec import WINE


def test_estimates_come_closer_than_the_median(spark, medium):
    found = {(r[0], r[1]): r for r in upkeep.fill_missing_measurements(spark, medium).collect()}
    rows = spark.read.parquet(f"{medium}/wine_samples.parquet").dropDuplicates(["sample_id", "measured_at"]).collect()
    assert len(found) == len(rows) and all(isfinite(x) for r in found.values() for x in r["estimates"] + r["filled"])
    for name in ("density", "alcohol"):
        at = WINE.features.index(name)
        known = [r for r in rows if r[name] is not None and isfinite(r[name])]
        middle = np.median([r[name] for r in known if r["data_role"] == "training"])
        own = [(r[name], found[r["sample_id"], r["measured_at"]]) for r in known if r["data_role"] == "validation"]
        assert all(f["filled"][at] == x for x, f in own)
        assert np.median([abs(x - f["estimates"][at]) for x, f in own]) <= 0.7 * np.median([abs(x - middle) for x, _ in own])


def test_exact_relations_gaps_and_rows_without_values(spark):
    schema = "id long, a double, b double, c int"
    train = spark.createDataFrame([(i, float(i), 3.0 * i + 1, i % 2) for i in range(1000)], schema)
    relations = fill.learn(train, ["a", "b", "c"])
    rows = [(1, 100.0, None, 1), (2, nan, 301.0, None), (3, 100.0, 9e9, 1), (4, None, float("inf"), None), (5, 100.0, None, 1)]
    got = {r["id"]: r for r in fill.estimate(spark.createDataFrame(rows, schema), ["a", "b", "c"], relations, ["id"]).collect()}
    assert got[1]["filled"] == [100.0, pytest.approx(301, rel=0.01), 1.0] and got[1]["is_estimate"] == [False, True, False]
    assert got[2]["filled"][0] == pytest.approx(100, rel=0.01) and got[3]["filled"][1] == 9e9
    assert got[1]["estimates"] == got[5]["estimates"] and got[3]["estimates"][1] == got[1]["estimates"][1]
    assert got[4]["filled"] == got[4]["estimates"] == pytest.approx(relations.means.tolist())
    nothing = fill.learn(train.where("false"), ["a", "b", "c"])
    assert fill.estimate(train.limit(1), ["a", "b", "c"], nothing, ["id"]).first()["estimates"] == [0.0, 0.0, 0.0]
