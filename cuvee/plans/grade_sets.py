"""Sets of grades that hold the true one about nine times in ten, for every grade.

A single predicted grade hides how sure the forest is, and rare grades are hardly ever
predicted. Each grade therefore gets a cut-off of its own on validation rows, such that
nine in ten rows of that grade have at least this probability for it. A sample's set is
every grade whose cut-off it reaches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.operators import forest
from cuvee.operators.samples import missing_feature, nan_feature
from cuvee.plans.quality import KEY, trained_model, usable_rows
from cuvee.session import scratch_path
from cuvee.sources import tables
from cuvee.spec import WINE

# Rows of a grade, in tenths, whose set holds it.
TENTHS = 9


def cut_offs(model: PipelineModel, train: DataFrame, validation: DataFrame) -> DataFrame:
    """The lowest probability with which each training grade is in a set: grade and cut_off.

    Of n validation rows with a grade, it is the k-th largest probability that they
    have for it, where k is 9(n + 1) / 10, rounded up, and 0 if there are fewer rows.
    Equal probabilities are counted before they are ranked.
    """
    scored = forest.predict(model, validation.select(*WINE.features, WINE.label), keep=[WINE.label])
    counts = (scored.select(F.col(WINE.label).cast("int").alias("grade"), F.get("probability", F.col(WINE.label).cast("int")).alias("p"))
              .groupBy("grade", "p").agg(F.count("*").alias("rows")))
    own = Window.partitionBy("grade")
    ranked = counts.withColumns({"n": F.sum("rows").over(own), "rank": F.sum("rows").over(own.orderBy(F.desc("p")))})
    k = F.expr(f"({TENTHS} * (n + 1) + 9) DIV 10")
    found = ranked.where(F.col("rank") >= k).groupBy("grade").agg(F.max("p").alias("cut_off"))
    grades = train.select(F.col(WINE.label).cast("int").alias("grade")).distinct()
    return grades.join(found, "grade", "left").select("grade", F.coalesce("cut_off", F.lit(0.0)).alias("cut_off"))


def save(model: PipelineModel, limits: DataFrame, path: str) -> None:
    """Write a model and its cut-offs to a new path."""
    forest.save(model, f"{path}/model")
    limits.coalesce(1).write.parquet(f"{path}/cut-offs")


def add_sets(spark: SparkSession, path: str, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The set of grades of each row, in ascending order, by the model and cut-offs at ``path``."""
    # One row for each of at most a hundred grades.
    limits = spark.read.parquet(f"{path}/cut-offs").orderBy("grade").collect()
    scored = forest.predict(forest.load(f"{path}/model"), rows, keep=keep)
    held = [F.when(F.get("probability", F.lit(r["grade"])) >= r["cut_off"], r["grade"]) for r in limits]
    return scored.select(*keep, F.array_compact(F.array(*held)).alias("grades"))


def grade_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The set of grades of every distinct test sample with complete measurements, graded or not."""
    model, path = trained_model(spark, folder), scratch_path(spark, "grade-sets")
    save(model, cut_offs(model, usable_rows(spark, folder, "training"), usable_rows(spark, folder, "validation")), path)
    rows = tables.wine_samples(spark, folder).where((F.col("data_role") == "test") & ~missing_feature() & ~nan_feature())
    return add_sets(spark, path, rows.select(*KEY, *WINE.features).dropDuplicates(KEY), KEY)
