"""Unlabelled requests: batch scoring with the trained classifier, and what the lab knew at the time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import requests as R
from cuvee.operators import timeline
from cuvee.plans.quality import trained_model
from cuvee.session import scratch_path, stored
from cuvee.sources import tables
from cuvee.spec import WINE


def score_requests_job(model: PipelineModel, requests: DataFrame,
                       predictions_path: str, quarantine_path: str) -> None:
    """Score each request once, from its first arrival, and write predictions and rejects.

    Both writes start from the same first-arrival table, so every distinct
    request id lands in exactly one of the two outputs.
    """
    firsts = stored(R.first_arrivals(requests), "first-arrivals")
    R.score(model, R.valid(firsts)).write.mode("errorifexists").parquet(predictions_path)
    R.rejects(firsts).write.mode("errorifexists").parquet(quarantine_path)


def request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose first arrival carries a feature list that cannot be scored."""
    return R.rejects(R.first_arrivals(tables.score_requests(spark, folder)))


def score_requests_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction per request with valid features, written to a table and read back."""
    out, quarantine = scratch_path(spark, "request-scores"), scratch_path(spark, "request-rejects")
    score_requests_job(trained_model(spark, folder), tables.score_requests(spark, folder),
                       out, quarantine)
    return spark.read.parquet(out)


def lab_result_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the latest lab result of its producer that was loaded when it was submitted.

    A result loaded later never changes a request's row, even if it was measured
    earlier, so the rows can train a model on what was known at the time.
    """
    requests = R.first_arrivals(tables.read_table(spark, folder, "score_requests")).select("request_id", "producer_id", "submitted_at")
    samples = tables.wine_samples(spark, folder)
    measurements = F.array(*[F.col(c).cast("double") for c in WINE.features])
    result = F.struct("measured_at", "sample_id", measurements.alias("measurements"), F.col(WINE.label).alias("quality"))
    facts = samples.select("producer_id", "loaded_at", result.alias("fact"))
    found = timeline.known_at(requests, facts, "producer_id", "submitted_at", "loaded_at")
    return found.select("request_id", "producer_id", "submitted_at", "fact.sample_id", "fact.measured_at", "fact.measurements", "fact.quality")
