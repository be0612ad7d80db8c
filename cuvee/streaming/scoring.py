"""Continuous scoring of requests as they arrive, once per request.

The requests table is read as a stream. Every micro-batch takes the first
arrival of each request id in it, drops ids that earlier batches already
scored or set aside, and writes predictions and rejects for the rest. A narrow
table of these ids is the job's memory across restarts, so a request re-sent
hours later, or after a restart, adds no row and changes none.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cuvee.operators import requests as R
from cuvee.streaming import sinks

def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, model: PipelineModel,
                out_dir: str) -> None:
    """Score one micro-batch: requests not scored or set aside by earlier batches, once each."""
    out = out_dir.rstrip("/")
    attempt = sinks.new_attempt()
    seen = sinks.already_written(spark, out, "seen", batch_id, batch, "request_id")
    firsts = R.first_arrivals(batch).join(seen, "request_id", "left_anti").persist()
    try:
        sinks.write_batch(R.score(model, R.valid(firsts)), f"{out}/predictions", batch_id, attempt)
        sinks.write_batch(R.rejects(firsts), f"{out}/rejects", batch_id, attempt)
        sinks.write_ledger(firsts, f"{out}/seen", "request_id", batch_id, attempt)
        sinks.commit_batch(spark, out, batch_id, attempt)
    finally:
        firsts.unpersist()


def start_scoring(spark: SparkSession, requests_source: str, model: PipelineModel, out_dir: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring requests that arrive under ``requests_source`` (Parquet files)."""
    schema = spark.read.parquet(requests_source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(requests_source).writeStream
              .foreachBatch(lambda df, bid: score_batch(spark, df, bid, model, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("producer_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType()))])

REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType())])


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every committed prediction the scorer has written."""
    return sinks.read_table(spark, out_dir, "predictions", PREDICTION_SCHEMA).drop("batch_id")


def rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every committed request the scorer has set aside, with the reason."""
    return sinks.read_table(spark, out_dir, "rejects", REJECT_SCHEMA).drop("batch_id")
