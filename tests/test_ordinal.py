"""The ordinal model: closer to the true grade than the forest, saved as one unit, and sound on odd scales."""

from __future__ import annotations

import pytest
from cuvee.operators import forest
from cuvee.plans import ordinal, quality
from cuvee.spec import WINE
from pyspark.sql import functions as F


def test_ordinal_predictions_stay_closer_than_the_forest(spark, medium):
    rows = {r["learner"]: r for r in ordinal.train_ordinal_model(spark, medium).collect()}
    plain, ordered = rows["forest"], rows["ordinal"]
    accuracy = quality.holdout_accuracy(spark, medium).first()
    assert plain["n_rows"] == ordered["n_rows"] == accuracy["n_rows"] and plain["n_correct"] == accuracy["n_correct"]
    assert ordered["mean_error"] < plain["mean_error"] and ordered["n_far"] < plain["n_far"]


def test_a_single_grade_and_a_gap_in_the_scale(spark, small, scratch):
    train = quality.usable_rows(spark, small, "training")
    one = ordinal.fit(train.where("quality = 5"), numTrees=2)
    assert {r["prediction"] for r in one.transform(train).select("prediction").collect()} == {5.0}
    two = ordinal.fit(train.where("quality IN (4, 7)"), numTrees=5)
    forest.save(two, f"{scratch}/model")
    got = forest.load(f"{scratch}/model").transform(train.select(*WINE.features)).select("prediction").collect()
    assert {r["prediction"] for r in got} == {4.0, 7.0}
    with pytest.raises(Exception, match="exists"):
        forest.save(two, f"{scratch}/model")


def test_forests_share_their_rows_and_equal_those_fitted_alone(spark, monkeypatch):
    # Made-up samples with repeats, and with equal measurements under different grades.
    train = spark.range(3000).select(
        *[(F.pmod(F.hash("id", F.lit(i)), F.lit(40)) / 4).alias(c) for i, c in enumerate(WINE.features)],
        (F.lit(4) + F.pmod(F.hash("id"), F.lit(4))).alias(WINE.label))
    train = train.union(train.limit(500)).union(train.limit(500).withColumn(WINE.label, F.lit(6)))
    alone = [forest.fit(train.withColumn(WINE.label, (F.col(WINE.label) < g).cast("int")), numTrees=3) for g in (5, 6, 7)]
    checks, check = [], forest.check_training_labels
    monkeypatch.setattr(forest, "check_training_labels", lambda *a: checks.append(a) or check(*a))
    together = ordinal.fit(train, numTrees=3).stages[1:-1]
    assert len(checks) == 1

    def nodes(trees):
        return trees.toDebugString.split("\n", 1)[1]
    assert [nodes(t) for t in together] == [nodes(m.stages[-1]) for m in alone]
