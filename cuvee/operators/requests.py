"""Scoring requests: one judgement per request, from its first arrival.

A request may be re-sent (same id and content, later arrival) or delivered
twice. The first arrival of each id is taken with a ``min`` aggregate over
(arrived_at, ...), which Spark computes partially in every task before the
shuffle, so a request sent very many times never piles up in one task.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.operators import forest
from cuvee.spec import WINE, FeatureSpec


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: its row with the earliest arrived_at."""
    first = F.min(F.struct("arrived_at", "producer_id", "submitted_at", "features"))
    return (requests.groupBy("request_id").agg(first.alias("r"))
            .select("request_id", "r.arrived_at", "r.producer_id", "r.submitted_at", "r.features"))


def feature_list_problem(features: Column, spec: FeatureSpec = WINE) -> Column:
    """Why a feature list cannot be scored, or null when it can."""
    return (F.when(features.isNull(), F.lit("null_features"))
            .when(F.size(features) != spec.n_features, F.lit("wrong_length"))
            .when(F.exists(features, lambda x: x.isNull()), F.lit("null_element"))
            .when(F.exists(features, lambda x: F.isnan(x)), F.lit("nan_element")))


def rejects(firsts: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """Requests whose feature list cannot be scored, with the first reason that applies."""
    reason = feature_list_problem(F.col("features"), spec)
    return (firsts.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("request_id", "arrived_at", "reason"))


def valid(firsts: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """First arrivals whose feature list can be scored."""
    return firsts.filter(feature_list_problem(F.col("features"), spec).isNull())


def score(model: PipelineModel, requests: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """Prediction and class probabilities of each request with a valid feature list."""
    cols = [F.col("features")[i].alias(c) for i, c in enumerate(spec.features)]
    rows = requests.select("request_id", "producer_id", "submitted_at", *cols)
    scored = forest.predict(model, rows, keep=["request_id", "producer_id", "submitted_at"])
    return scored.select("request_id", "producer_id", "submitted_at", "prediction", "probability")
