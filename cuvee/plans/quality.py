"""Quality-classifier jobs over the ``wine_samples`` table.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Usable training rows train the model, usable validation rows
measure it. Models and scratch tables go under the session's shared folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import forest, metrics, profile, samples
from cuvee.session import broadcast_if_small, scratch_path
from cuvee.sources import tables
from cuvee.spec import WINE

KEY = ["sample_id", "measured_at"]

def usable_rows(spark: SparkSession, folder: str, role: str | None = None) -> DataFrame:
    """Usable wine_samples rows, optionally of one data role."""
    return samples.usable(tables.wine_samples(spark, folder), WINE, role)


def trained_model(spark: SparkSession, folder: str, learner: str = "forest",
                  seed: int = forest.DEFAULT_SEED) -> PipelineModel:
    """The classifier fitted on the usable training rows as they are now."""
    return forest.fit(usable_rows(spark, folder, "training"), WINE, learner, seed)


def distinct_validation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable validation rows, one per (sample_id, measured_at); such rows are copies."""
    return usable_rows(spark, folder, "validation").dropDuplicates(KEY)


def scored_validation(spark: SparkSession, folder: str, learner: str = "forest",
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable validation rows, repeats included, with the model's scores and prediction."""
    model = trained_model(spark, folder, learner)
    rows = usable_rows(spark, folder, "validation").select(*KEY, *extra, *WINE.features, WINE.label)
    return forest.predict(model, rows, keep=[*KEY, *extra, WINE.label])


# --- Flagship ----------------------------------------------------------------------------


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the forest on usable validation rows it was not trained on."""
    return metrics.accuracy(scored_validation(spark, folder), WINE.label, "prediction")


# --- Data checks and projections ---------------------------------------------------------


def validate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Split the samples into new clean and quarantine tables; return the quarantined rows
    with the first failing check."""
    clean, quarantine = scratch_path(spark, "clean-samples"), scratch_path(spark, "sample-rejects")
    write_clean_and_quarantine(spark, folder, clean, quarantine)
    return spark.read.parquet(quarantine).select("sample_id", "measured_at", "data_role", "reason")


def write_clean_and_quarantine(spark: SparkSession, folder: str, clean_path: str,
                               quarantine_path: str) -> None:
    """Write usable rows to a clean table and the others, with their reason, to a quarantine."""
    clean, quarantine = samples.split_clean_and_quarantine(tables.wine_samples(spark, folder))
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 11 measurements as one array, null when one is missing or NaN."""
    return samples.assemble(tables.wine_samples(spark, folder))


def project_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """(label, features) examples from usable training rows."""
    return samples.labeled(tables.wine_samples(spark, folder))


# --- Metrics on stand-in predictions ----------------------------------------------------


def _stand_in(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.stand_in_scored(tables.wine_samples(spark, folder))


def stand_in_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stand-in rule on usable rows of every role."""
    return metrics.accuracy(_stand_in(spark, folder))


def stand_in_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-grade precision, recall and F1 of the stand-in rule."""
    return metrics.class_metrics(_stand_in(spark, folder))


def stand_in_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (true grade, predicted grade) of the stand-in rule."""
    return metrics.confusion(_stand_in(spark, folder))


def stand_in_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision, recall and F1 of the stand-in rule."""
    return metrics.weighted_summary(metrics.class_metrics(_stand_in(spark, folder)))


def majority_class_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of always predicting the commonest usable training grade on validation rows."""
    rows = usable_rows(spark, folder).filter(F.col("data_role").isin("training", "validation"))
    counts = rows.groupBy((F.col("data_role") == "training").alias("_train"),
                          F.col(WINE.label).alias("grade")).agg(F.count(F.lit(1)).alias("n"))
    return metrics.majority_baseline_from_counts(counts)


# --- Profiles ---------------------------------------------------------------------------


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (data role, stored grade) and their share of the role."""
    return profile.label_distribution(tables.wine_samples(spark, folder, "data_role", "quality"))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, NaN and infinite counts and statistics of each measurement."""
    return profile.feature_profile(tables.wine_samples(spark, folder, *WINE.features))


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the finite values of each measurement."""
    return profile.feature_quantiles(tables.wine_samples(spark, folder, *WINE.features))


def feature_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct finite values of each measurement, exact when few."""
    return profile.feature_distinct_counts(tables.wine_samples(spark, folder, *WINE.features))


# --- Model queries ----------------------------------------------------------------------


def fit_with_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted grade of each distinct usable validation row, from raw columns."""
    model = trained_model(spark, folder)
    rows = distinct_validation_rows(spark, folder).select(*KEY, *WINE.features)
    return model.transform(rows).select(*KEY, "prediction")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class scores, probabilities and grade of each distinct usable validation row."""
    model = trained_model(spark, folder)
    rows = distinct_validation_rows(spark, folder).select(*KEY, *WINE.features)
    return forest.predict(model, rows, keep=KEY)


def _saved_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, str]:
    """The fitted forest, and the new path it has been saved to."""
    model, path = trained_model(spark, folder), scratch_path(spark, "quality-model")
    forest.save(model, path)
    return model, path


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted pipeline to a new path and describe it as read back."""
    _, path = _saved_model(spark, folder)
    return forest.describe_model(spark, forest.load(path))


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions before saving and after loading in a separate session, side by side."""
    model, path = _saved_model(spark, folder)
    loaded = forest.load(path, spark.newSession())
    rows = distinct_validation_rows(spark, folder).select(*KEY, *WINE.features)
    before = model.transform(rows).select(*KEY, F.col("prediction").alias("prediction_before"),
                                          *WINE.features)
    both = loaded.transform(before).select(*KEY, "prediction_before",
                                           F.col("prediction").alias("prediction_after"))
    return both


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of each of the forest's trees."""
    return forest.describe_trees(spark, trained_model(spark, folder))


def tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a single decision tree on distinct usable validation rows."""
    model = trained_model(spark, folder, "tree")
    rows = distinct_validation_rows(spark, folder).select(*KEY, *WINE.features)
    return model.transform(rows).select(*KEY, "prediction")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's feature importances, ranked."""
    return forest.feature_importance(spark, trained_model(spark, folder))


def misclassified_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Usable validation rows the forest gets wrong, repeats included."""
    scored = scored_validation(spark, folder, extra=("producer_id",))
    return (scored.filter(F.col("prediction") != F.col(WINE.label))
            .select(*KEY, "producer_id", F.col(WINE.label).alias("quality"), "prediction"))


def compare_forest_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Validation accuracy of the forest and of the single tree, scored in one pass."""
    rows = usable_rows(spark, folder, "validation").select(*WINE.features, WINE.label)
    by_forest = (trained_model(spark, folder, "forest").transform(rows)
                 .select(*WINE.features, WINE.label, F.col("prediction").alias("_forest")))
    both = (trained_model(spark, folder, "tree").transform(by_forest)
            .select(WINE.label, "_forest", F.col("prediction").alias("_tree")))
    q = F.col(WINE.label)
    agg = both.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col("_forest") == q).alias("forest"),
                   F.count_if(F.col("_tree") == q).alias("tree"))
    per = agg.select("n_rows", F.inline(F.array(
        F.struct(F.lit("forest").alias("learner"), F.col("forest").alias("n_correct")),
        F.struct(F.lit("tree").alias("learner"), F.col("tree").alias("n_correct")))))
    return per.select("learner", F.col("n_rows").cast("bigint"), F.col("n_correct").cast("bigint"),
                      F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).alias("accuracy"))


def accuracy_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy per producer, null producer as its own row."""
    scored = scored_validation(spark, folder, extra=("producer_id",))
    per = scored.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == F.col(WINE.label)).alias("n_correct"))
    names = broadcast_if_small(tables.producers(spark, folder))
    return (per.join(names, "producer_id", "left")
            .select("producer_id", "producer_name",
                    F.col("n_rows").cast("bigint"), F.col("n_correct").cast("bigint"),
                    (F.col("n_correct") / F.col("n_rows")).alias("accuracy")))


def tree_walk_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions obtained by walking the saved model's stored trees as data."""
    _, path = _saved_model(spark, folder)
    rows = distinct_validation_rows(spark, folder).select(*KEY, samples.feature_array(WINE).alias("features"))
    return forest.walk_stored_trees(spark, path, rows, KEY)


def test_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on usable test rows of a model saved and loaded back in a separate session."""
    _, path = _saved_model(spark, folder)
    loaded = forest.load(path, spark.newSession())
    rows = usable_rows(spark, folder, "test").select(*WINE.features, WINE.label)
    return metrics.accuracy(loaded.transform(rows), WINE.label, "prediction")
