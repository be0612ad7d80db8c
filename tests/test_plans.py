"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from cuvee.operators import forest
from cuvee.operators import requests as R
from cuvee.plans import quality
from cuvee.sources import tables
from cuvee.spec import WINE


def plan_of(df) -> str:
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_role_filter_and_column_pruning_reach_the_scan(spark, small):
    plan = plan_of(quality.usable_rows(spark, small, "validation").select(*WINE.features))
    assert "EqualTo(data_role,validation)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "lab_note" not in schema and "loaded_at" not in schema and "sample_id" not in schema


def test_scoring_is_one_stage_without_python(spark, small):
    model = quality.trained_model(spark, small)
    rows = quality.usable_rows(spark, small, "validation").select(*WINE.features)
    plan = plan_of(forest.predict(model, rows, keep=[]))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_first_arrivals_aggregate_partially_before_the_shuffle(spark, small):
    plan = plan_of(R.first_arrivals(tables.score_requests(spark, small)))
    partial = plan.find("partial_min")
    exchange = plan.find("Exchange hashpartitioning(request_id")
    assert partial > exchange > 0


def test_broadcast_only_within_the_checked_bound(spark):
    from pyspark.sql import functions as F
    from cuvee.session import broadcast_if_small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 10)
        side = spark.range(10).withColumnRenamed("id", "k")
        within = plan_of(big.join(broadcast_if_small(side, max_rows=10), "k"))
        beyond = plan_of(big.join(broadcast_if_small(side, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond


def test_spread_shuffles_only_inputs_with_fewer_partitions_than_cores(spark):
    from cuvee.session import spread
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(0, 100, numPartitions=1)
    many = spark.range(0, 100, numPartitions=cores)
    assert spread(few).rdd.getNumPartitions() == cores
    assert "Exchange" not in plan_of(spread(many))
