"""The end-to-end jobs over files named by URI.

``train_from_files`` fits the classifier on training files, reports
accuracy on validation files and saves the model; ``score_files`` loads a
saved model and reports accuracy on test files. ``predict_files`` keeps the
prediction of every line, with or without a grade. All read every file under
the given URIs with the loading rules of delivered files: columns bind by
position, files that do not bind and bad lines are set aside, and scoring
runs across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import forest, metrics
from cuvee.plans import files
from cuvee.sources import delimited
from cuvee.spec import WINE


def _deliveries(spark: SparkSession, uri: str, role: str) -> tuple[DataFrame, DataFrame]:
    return delimited.deliveries_from_files(spark, uri, role)


def train_from_files(spark: SparkSession, train_uri: str, validation_uri: str, model_uri: str,
                     overwrite: bool = False, strict: bool = False,
                     quarantine_uri: str | None = None, partitions: int | None = None) -> DataFrame:
    """Train on the files under ``train_uri``, save to ``model_uri``, return validation accuracy.

    ``partitions`` sets the number of training partitions, which else follows from that of the rows.
    """
    d_train, l_train = _deliveries(spark, train_uri, "training")
    d_val, l_val = _deliveries(spark, validation_uri, "validation")
    _, acc = files.train_from_deliveries(d_train.unionByName(d_val), l_train.unionByName(l_val),
                                         model_uri, overwrite=overwrite, strict=strict,
                                         quarantine_path=quarantine_uri, partitions=partitions)
    return acc


def score_files(spark: SparkSession, test_uri: str, model_uri: str) -> DataFrame:
    """Load the model at ``model_uri`` and return its accuracy on the files under ``test_uri``."""
    deliveries, lines = _deliveries(spark, test_uri, "test")
    scored = files.score_deliveries(forest.load(model_uri), deliveries, lines, "test")
    return metrics.accuracy(scored, WINE.label, "prediction")


def predict_files(spark: SparkSession, uri: str, model_uri: str, out_uri: str) -> DataFrame:
    """Write a prediction for every line of the files under ``uri``, graded or not, to ``out_uri``.

    Returns the files that could not be scored, with the reason. A missing model fails.
    """
    model = forest.load(model_uri)
    deliveries, lines = _deliveries(spark, uri, "test")
    status = files.file_status(deliveries, lines)
    files.predict_lines(model, status, lines).write.mode("errorifexists").parquet(out_uri)
    return status.select("file_path", files.unscorable().alias("reason")).filter("reason IS NOT NULL")
