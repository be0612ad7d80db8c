"""Jobs that keep the samples table trustworthy: its history of grades, unusual rows and missing values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import fill, history, isolation
from cuvee.operators.samples import valid_label
from cuvee.plans.quality import KEY
from cuvee.session import scratch_path, spread, stored
from cuvee.sources import tables
from cuvee.spec import WINE


def grade_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every grade of every sample, with the time it holds for and the load time for which this was known.

    The rows of the last month of loading are added to a history of all earlier ones, as a monthly job would do.
    """
    path = scratch_path(spark, "grade-history")
    stated = tables.wine_samples(spark, folder, *KEY, "loaded_at", WINE.label).where(valid_label())
    last = stated.agg(F.date_trunc("month", F.max("loaded_at")).alias("month")).first()["month"]
    if last is not None:
        history.add(stated.where(F.col("loaded_at") < last), path, 1)
        history.add(stated.where(F.col("loaded_at") >= last), path, 2)
    found = history.read(spark, path)
    return history.versions(stated.withColumnRenamed("measured_at", "valid_from")) if found is None else found


def unusual_samples(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual the measurements of each sample are together, graded or not."""
    finite = [F.abs(F.col(c).cast("double")) < float("inf") for c in WINE.features]
    rows = tables.wine_samples(spark, folder, *KEY, "data_role", *WINE.features).where(reduce(lambda a, b: a & b, finite))
    rows = stored(rows.dropDuplicates(KEY), "measured-samples")
    nodes = isolation.fit(rows.where("data_role = 'training'"), list(WINE.features))
    return isolation.score(spread(rows), list(WINE.features), nodes, KEY)


def fill_missing_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements of every sample with gaps filled from the others, and what each one would be estimated at.

    The table that is written also marks which values are estimates.
    """
    rows, path = tables.wine_samples(spark, folder, *KEY, "data_role", *WINE.features), scratch_path(spark, "filled-samples")
    relations = fill.learn(rows.where("data_role = 'training'"), list(WINE.features))
    fill.estimate(rows.dropDuplicates(KEY), list(WINE.features), relations, KEY).write.parquet(path)
    return spark.read.parquet(path).select(*KEY, "estimates", "filled")
