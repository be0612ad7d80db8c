"""Isolation forest: odd rows come first, and scores depend on values alone."""

from __future__ import annotations

import numpy as np
from cuvee.operators import isolation
from cuvee.plans import upkeep
from pyspark.sql import functions as F


def test_trees_set_every_row_apart():
    chance = np.random.default_rng(1)
    values = np.round(chance.normal(size=(300, 3)), 1)
    values[0], values[1] = 1.7e308, -1.7e308
    nodes = isolation.grow(np.concatenate([values, values[:50]]), 4)
    reached = set()
    for row in np.unique(values, axis=0):
        at = 0
        while nodes[at][1] >= 0:
            at = nodes[at][3] + int(row[nodes[at][1]] > nodes[at][2])
        reached.add(at)
    assert len(reached) == len(np.unique(values, axis=0)) == sum(n[1] < 0 for n in nodes)


def test_density_in_other_units_stands_out(spark, medium):
    found = upkeep.unusual_samples(spark, medium)
    rows = spark.read.parquet(f"{medium}/wine_samples.parquet").select("sample_id", "measured_at", "density").distinct()
    cut = found.agg(F.percentile_approx("score", 0.99, 100_000)).first()[0]
    top = found.join(rows.where("density > 100"), ["sample_id", "measured_at"]).agg(F.avg((F.col("score") >= cut).cast("int"))).first()[0]
    assert top >= 0.9
    low, high, n, distinct = found.agg(F.min("score"), F.max("score"), F.count("*"), F.countDistinct("sample_id", "measured_at")).first()
    assert 0 < low < high < 1 and n == distinct


def test_equal_rows_have_equal_scores_and_few_rows_will_do(spark):
    rows = spark.createDataFrame([(i, float(i % 5), 1.0 if i < 19 else 50.0) for i in range(20)], "id long, a double, b double")
    nodes = isolation.fit(rows, ["a", "b"], trees=50)
    got = {r["id"]: r["score"] for r in isolation.score(rows, ["a", "b"], nodes, ["id"]).collect()}
    assert got[0] == got[5] == got[10] and max(got, key=got.get) == 19
    none = isolation.fit(rows.where("false"), ["a", "b"])
    assert {r["score"] for r in isolation.score(rows, ["a", "b"], none, ["id"]).collect()} == {0.5}
