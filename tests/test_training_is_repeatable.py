"""A model depends on the training rows, the seed and the parameters, and on nothing else."""

from __future__ import annotations

import pytest
from cuvee.operators import forest, profile
from cuvee.plans import quality
from cuvee.spec import WINE
from pyspark.sql import functions as F


def trees(model) -> str:
    return forest.classifier(model).toDebugString.split("\n", 1)[1]


def test_shuffled_and_repartitioned_rows_give_the_same_forest(spark, small):
    rows = quality.usable_rows(spark, small, "training")
    one = forest.fit(rows.coalesce(1), WINE)
    other = forest.fit(rows.repartition(7).orderBy(F.rand(3)), WINE)
    assert trees(one) == trees(other)


def test_training_partitions_follow_from_the_number_of_rows(spark, small, monkeypatch):
    counts = [0, 1, 8_000, 90_000, 1_000_000, 10**9, 10**12]
    assert [forest.training_partitions(n) for n in counts] == [1, 1, 1, 12, 32, 500, 500_000]
    monkeypatch.setattr(forest, "SMALL_PARTITION", 100)
    rows = quality.usable_rows(spark, small, "training")
    own = forest.fit(rows)
    assert trees(own) == trees(forest.fit(rows, partitions=forest.training_partitions(rows.count()))) != trees(forest.fit(rows, partitions=2))


def test_a_changed_table_gives_a_new_model(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/wine_samples.parquet")
    rows.write.parquet(f"{scratch}/wine_samples.parquet")
    before = quality.holdout_accuracy(spark, scratch).first()
    rows.withColumn("quality", F.lit(4)).write.mode("overwrite").parquet(f"{scratch}/wine_samples.parquet")
    after = quality.holdout_accuracy(spark, scratch).first()
    assert before["accuracy"] < 1 and after["accuracy"] == 1


def test_features_without_values_keep_their_rows(spark, small):
    none = spark.read.parquet(f"{small}/wine_samples.parquet").limit(0)
    assert profile.feature_profile(none).count() == 11
    assert profile.feature_quantiles(none).count() == 77
    assert [r["n_distinct"] for r in profile.feature_distinct_counts(none).collect()] == [0] * 11
