"""Data-quality and drift reports around the classifier.

- Re-measured samples show how often a sample's grade changes when it is
  measured again, an upper bound on the accuracy any model can reach.
- Late loads per producer show where measurements reach the table long
  after they were taken, which delays retraining.
- Calibration of the forest's probabilities tells how far its confidence
  can be trusted when a prediction is acted on.
- The monthly mix of predicted grades for scoring requests, and the monthly
  shift of each measurement's mean against the training rows, show drift
  between the data the model learnt from and the data it scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cuvee.operators import requests as R
from cuvee.operators.samples import usable
from cuvee.plans.quality import scored_validation, trained_model
from cuvee.session import broadcast_if_small
from cuvee.sources import tables
from cuvee.spec import WINE

LATE_AFTER_DAYS = 30


def remeasurement_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample measured at more than one time: measurement count, first and latest grade.

    Exact repeats (same sample and time) count once. Measurements are first
    reduced to one row per (sample, time) with a partial aggregate, so a
    sample delivered very many times never piles up before the shuffle.
    """
    rows = tables.wine_samples(spark, folder, "sample_id", "measured_at", "quality")
    per_time = rows.groupBy("sample_id", "measured_at").agg(F.first("quality").alias("quality"))
    per_sample = per_time.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.min(F.struct("measured_at", "quality")).alias("first"),
        F.max(F.struct("measured_at", "quality")).alias("latest"))
    first_q, latest_q = F.col("first.quality"), F.col("latest.quality")
    return (per_sample.filter(F.col("n_measurements") > 1)
            .select("sample_id", F.col("n_measurements").cast("bigint"),
                    first_q.alias("first_quality"), latest_q.alias("latest_quality"),
                    (~first_q.eqNullSafe(latest_q)).alias("grade_changed")))


def late_loads_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer (null as its own row): rows, rows loaded 30 days or more after measurement."""
    rows = tables.wine_samples(spark, folder, "producer_id", "measured_at", "loaded_at")
    late = F.col("loaded_at") >= F.col("measured_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    per = rows.groupBy("producer_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_if(late).alias("n_late"))
    names = broadcast_if_small(tables.producers(spark, folder))
    return (per.join(names, "producer_id", "left")
            .select("producer_id", "producer_name", F.col("n_rows").cast("bigint"),
                    F.col("n_late").cast("bigint"),
                    (F.col("n_late") / F.col("n_rows")).alias("late_share")))


def prediction_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of submission: requests predicted as each grade and their share of the month."""
    firsts = R.first_arrivals(tables.score_requests(spark, folder))
    scored = R.score(trained_model(spark, folder), R.valid(firsts))
    per = scored.groupBy(F.date_trunc("month", "submitted_at").alias("month"),
                         F.col("prediction").cast("int").alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n_requests"))
    # The window runs over the aggregated table: months x grades rows.
    month_total = F.sum("n_requests").over(Window.partitionBy("month"))
    return per.select(F.col("month").cast("date").alias("month"), "prediction",
                      F.col("n_requests").cast("bigint"),
                      (F.col("n_requests") / month_total).alias("share"))


def _finite(x):
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of submission and measurement: request mean against the training mean.

    ``shift`` is the difference of the means in training standard deviations.
    Requests count once, from their first arrival, when their feature list
    can be scored; only finite values enter the statistics. Values are
    stacked into (month, feature, value) rows and aggregated partially, so
    no month or producer lands on one task.
    """
    names = F.array(*[F.lit(c) for c in WINE.features])
    valid = R.valid(R.first_arrivals(tables.score_requests(spark, folder)))
    req = (valid.select(F.date_trunc("month", "submitted_at").cast("date").alias("month"),
                        F.posexplode("features").alias("pos", "value"))
           .filter(_finite(F.col("value")))
           .groupBy("month", F.element_at(names, F.col("pos") + 1).alias("feature"))
           .agg(F.count(F.lit(1)).alias("n_requests"), F.avg("value").alias("request_mean")))
    train = usable(tables.wine_samples(spark, folder), WINE, role="training")
    stacked = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in WINE.features])))
    base = (stacked.filter(_finite(F.col("value"))).groupBy("feature")
            .agg(F.avg("value").alias("training_mean"),
                 F.stddev_samp("value").alias("training_stddev")))
    out = req.join(broadcast_if_small(base), "feature", "left")
    sd = F.col("training_stddev")
    return out.select("month", "feature", F.col("n_requests").cast("bigint"), "request_mean",
                      "training_mean", "training_stddev",
                      F.when(sd > 0, (F.col("request_mean") - F.col("training_mean")) / sd)
                      .alias("shift"))


CONFIDENCE_BINS = 10


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How far the forest's confidence can be trusted, on usable validation rows.

    Rows are binned by the probability of their predicted grade (tenths from
    0.0 to 0.9, the last bin including 1.0). Per bin: rows, mean confidence
    and the share predicted right; a calibrated model has the two close.
    """
    scored = scored_validation(spark, folder)
    confidence = F.array_max("probability")
    edge = F.least(F.floor(confidence * CONFIDENCE_BINS), F.lit(CONFIDENCE_BINS - 1))
    per_bin = scored.groupBy((edge / CONFIDENCE_BINS).alias("confidence_bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(confidence).alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col(WINE.label)).cast("double")).alias("accuracy"))
    return per_bin.select(F.col("confidence_bin").cast("double"), F.col("n_rows").cast("bigint"),
                          "mean_confidence", "accuracy")
