"""Alerts on producers that stop sending requests while others go on.

The job remembers, for each producer, the spans of time in which its requests follow
each other closely. These few spans are all it needs: whatever lies between two of
them is a silence, and a late request that falls into one shortens, splits or closes
it. Merging requests into spans gives the same result in any order, and again when a
micro-batch is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuvee.streaming import sinks

DAYS = 30
SPANS = "producer_id long, first timestamp_ntz, last timestamp_ntz"


def merged(spans: DataFrame, days: int = DAYS) -> DataFrame:
    """Join spans of a producer that are at most ``days`` apart."""
    own = Window.partitionBy("producer_id").orderBy("first", "last")
    before = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.col("first") > before + F.make_dt_interval(F.lit(days)))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(own))
    return numbered.groupBy("producer_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def spans_before(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The spans after the last committed micro-batch, or the last one before ``batch_id``."""
    schema = spark.createDataFrame([], SPANS).schema
    done = sinks.committed_attempts(spark, out_dir)
    last = (done if batch_id is None else done.where(F.col("batch_id") < batch_id)).agg(F.max("batch_id")).first()[0]
    return sinks.read_table(spark, out_dir, "spans", schema).where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def update(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Merge one micro-batch of requests into the spans."""
    at, day = F.col("submitted_at").cast("timestamp_ntz"), F.to_date("submitted_at")
    # Requests of one day are one span, so a busy producer has few rows to sort.
    new = batch.where("submitted_at IS NOT NULL").groupBy("producer_id", day.alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    attempt = sinks.new_attempt()
    spans = merged(spans_before(spark, out_dir, batch_id).union(new.drop("day")))
    sinks.write_batch(spans, f"{out_dir}/spans", batch_id, attempt)
    sinks.commit_batch(spark, out_dir, batch_id, attempt)


def start_watching(spark: SparkSession, requests_source: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in all requests that have arrived under ``requests_source`` (Parquet files) since the last run."""
    reader = spark.readStream.schema(spark.read.parquet(requests_source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(requests_source).select("producer_id", "submitted_at").writeStream
            .foreachBatch(lambda df, batch_id: update(spark, df, batch_id, out_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def silences(spark: SparkSession, out_dir: str, days: int = DAYS) -> DataFrame:
    """All silences so far; ``resumed_at`` is null while one lasts.

    Requests without a producer only show that time goes on.
    """
    spans = spans_before(spark, out_dir)
    latest = spans.agg(F.max("last").alias("latest"))
    own = Window.partitionBy("producer_id").orderBy("first")
    known = spans.where("producer_id IS NOT NULL").withColumn("resumed_at", F.lead("first").over(own))
    lasting = F.col("latest") > F.col("last") + F.make_dt_interval(F.lit(days))
    return known.join(F.broadcast(latest)).where(F.col("resumed_at").isNotNull() | lasting).select(
        "producer_id", F.col("last").alias("last_submitted_at"), "resumed_at")
