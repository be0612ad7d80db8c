"""Classification metrics as DataFrame aggregates.

Every metric starts from the confusion counts ``(label, prediction) -> n``,
which Spark computes with a map-side partial aggregation: each task ships at
most one row per grade pair, so a hot grade or producer never lands on one
task. Everything after that works on a table of at most 100 x 100 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators.samples import usable
from cuvee.spec import WINE, FeatureSpec


def stand_in_prediction(alcohol: str = "alcohol") -> Column:
    """A fixed rule used in place of a model to exercise the metrics: 5, 6 or 7 by alcohol."""
    a = F.col(alcohol)
    return (F.when(a < 10.5, F.lit(5.0))
            .when(a < 12.5, F.lit(6.0))
            .otherwise(F.lit(7.0)))


def stand_in_scored(samples: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """Usable rows of every role with the stand-in prediction."""
    return usable(samples, spec).select(
        F.col(spec.label).alias("label"), stand_in_prediction().alias("prediction"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def _reject_null_labels(n_null: Column) -> Column:
    return F.when(n_null > 0, F.raise_error(F.lit("labels must not be null for evaluation")))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_rows, n_correct and their ratio (null for no rows).

    Every row weighs the same. A null label fails the job, since it can be
    neither a hit nor a miss.
    """
    lab, pred = F.col(label), F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(lab == pred).alias("n_correct"),
                 F.count_if(lab.isNull()).alias("_n_null"))
    return agg.select(
        F.coalesce(_reject_null_labels(F.col("_n_null")), F.col("n_rows")).cast("bigint").alias("n_rows"),
        F.col("n_correct").cast("bigint").alias("n_correct"),
        _ratio(F.col("n_correct"), F.col("n_rows")).alias("accuracy"))


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Row count per pair of true and predicted grade; pairs that never occur are absent."""
    return (df.groupBy(F.col(label).cast("int").alias("quality"),
                       F.col(prediction).cast("int").alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n_rows")))


def class_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per true grade: support, predicted, hits, precision, recall and F1.

    Each confusion pair counts once towards its true grade (support, hits)
    and once towards its predicted grade (predicted); regrouping those rows
    by grade needs a single pass over the data.
    """
    conf = confusion(df, label, prediction)
    n, q, p = F.col("n_rows"), F.col("quality"), F.col("prediction")
    zero = F.lit(0).cast("bigint")
    as_true = F.struct(q.alias("grade"), n.alias("support"),
                       F.when(q == p, n).otherwise(zero).alias("hits"), zero.alias("predicted"))
    as_pred = F.struct(p.alias("grade"), zero.alias("support"), zero.alias("hits"),
                       n.alias("predicted"))
    per_grade = (conf.select(F.inline(F.array(as_true, as_pred)))
                 .groupBy("grade").agg(F.sum("support").alias("support"),
                                       F.sum("hits").alias("hits"),
                                       F.sum("predicted").alias("predicted"))
                 .filter(F.col("support") > 0))
    predicted = F.col("predicted")
    return per_grade.select(
        F.col("grade").cast("int").alias("quality"),
        F.col("support").cast("bigint").alias("support"),
        predicted.cast("bigint").alias("predicted"),
        F.col("hits").cast("bigint").alias("hits"),
        F.coalesce(_ratio(F.col("hits"), predicted), F.lit(0.0)).alias("class_precision"),
        _ratio(F.col("hits"), F.col("support")).alias("class_recall"),
        _ratio(2 * F.col("hits"), F.col("support") + predicted).alias("f1"))


def weighted_summary(per_class: DataFrame) -> DataFrame:
    """Support-weighted precision, recall and F1 over the rows of ``class_metrics``."""
    n = F.sum("support")
    return per_class.agg(
        _ratio(F.sum(F.col("class_precision") * F.col("support")), n).alias("weighted_precision"),
        _ratio(F.sum(F.col("class_recall") * F.col("support")), n).alias("weighted_recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), n).alias("weighted_f1"))


def majority_baseline(train: DataFrame, holdout: DataFrame, label: str = "quality") -> DataFrame:
    """Accuracy of always predicting the commonest training grade on ``holdout``."""
    tagged = (train.select(F.lit(True).alias("_train"), F.col(label).alias("grade"))
              .unionByName(holdout.select(F.lit(False).alias("_train"), F.col(label).alias("grade"))))
    return majority_baseline_from_counts(
        tagged.groupBy("_train", "grade").agg(F.count(F.lit(1)).alias("n")))


def majority_baseline_from_counts(counts: DataFrame) -> DataFrame:
    """The majority baseline from row counts per (_train, grade).

    The counts table has at most two rows per grade, so the whole-table
    window that finds the commonest training grade runs over a few hundred
    rows; the data itself is scanned once, to build the counts.
    """
    train, n, grade = F.col("_train"), F.col("n"), F.col("grade")
    best = F.max(F.when(train, F.struct(n, (-grade).alias("neg")))).over(Window.partitionBy())
    tagged = counts.withColumn("_major", (-best["neg"]).cast("int"))
    out = tagged.agg(
        F.max("_major").alias("majority_class"),
        F.coalesce(F.sum(F.when(train, n)), F.lit(0)).cast("bigint").alias("n_training"),
        F.coalesce(F.sum(F.when(~train, n)), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(~train & (grade == F.col("_major")), n)), F.lit(0))
        .cast("bigint").alias("n_correct"))
    return out.select("majority_class", "n_training", "n_rows", "n_correct",
                      _ratio(F.col("n_correct"), F.col("n_rows")).alias("accuracy"))
