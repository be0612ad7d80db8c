"""Edge cases of binding, loading, training and evaluation on small inline rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuvee.operators import forest, metrics
from cuvee.spec import WINE, FeatureSpec

HEADER = ";".join(WINE.header_names)
GOOD = "7.4;0.70;0.00;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"
DELIVERY_SCHEMA = "file_id long, file_path string, data_role string, landed_at timestamp"
LINE_SCHEMA = "file_id long, line_no int, line string"


def test_label_among_features_is_refused():
    with pytest.raises(ValueError, match="label"):
        FeatureSpec(features=("a", "quality"), label="quality", header_names=("a", "b", "c"))


def _rows(spark, data):
    cols = ", ".join(f"{c} double" for c in WINE.features)
    return spark.createDataFrame(data, f"{cols}, quality double")


def test_training_refuses_bad_labels_and_empty_tables(spark):
    base = [0.5] * 11
    for bad in (-1.0, 3.5, 100.0, None):
        with pytest.raises(ValueError, match="label"):
            forest.fit(_rows(spark, [(*base, 5.0), (*base, bad)]))
    with pytest.raises(ValueError, match="empty"):
        forest.fit(_rows(spark, []))


def test_one_class_training_predicts_that_class(spark):
    data = [(*[float(i % 7)] * 11, 6.0) for i in range(40)]
    model = forest.fit(_rows(spark, data))
    preds = {r[0] for r in model.transform(_rows(spark, data)).select("prediction").collect()}
    assert preds == {6.0}


def test_sparse_and_integer_rows_score_like_dense_doubles(spark):
    data = [(*[float(i % 5)] * 10, float(i % 3), float(3 + i % 4)) for i in range(120)]
    model = forest.fit(_rows(spark, data))
    zeros = _rows(spark, [(*[0.0] * 10, 1.0, 5.0)])
    assert model.transform(zeros).count() == 1
    as_int = _rows(spark, data).select(*[F.col(c).cast("int") for c in WINE.features], "quality")
    a = [r[0] for r in model.transform(_rows(spark, data)).select("prediction").collect()]
    b = [r[0] for r in model.transform(as_int).select("prediction").collect()]
    assert a == b


def test_unseen_holdout_label_is_a_miss(spark):
    df = spark.createDataFrame([(5.0, 5.0), (9.0, 5.0)], "label double, prediction double")
    row = metrics.accuracy(df).first()
    assert (row["n_rows"], row["n_correct"]) == (2, 1)


def test_empty_evaluation_has_null_accuracy(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    row = metrics.accuracy(df).first()
    assert row["n_rows"] == 0 and row["accuracy"] is None
    w = metrics.weighted_summary(metrics.class_metrics(df)).first()
    assert w["weighted_f1"] is None


def test_null_label_in_evaluation_fails(spark):
    df = spark.createDataFrame([(None, 5.0), (5.0, 5.0)], "label double, prediction double")
    with pytest.raises(Exception, match="null"):
        metrics.accuracy(df).collect()


def test_class_metrics_handle_never_predicted_classes(spark):
    df = spark.createDataFrame([(3, 5.0), (5, 5.0), (5, 6.0), (6, 6.0)], "label int, prediction double")
    rows = {r["quality"]: r for r in metrics.class_metrics(df).collect()}
    assert rows[3]["predicted"] == 0 and rows[3]["class_precision"] == 0.0 and rows[3]["f1"] == 0.0
    assert rows[5]["class_precision"] == 0.5 and rows[5]["class_recall"] == 0.5
    assert set(rows) == {3, 5, 6}


def test_infinite_measurements_train_and_score(spark):
    data = [(*[float(i % 5)] * 10, float(i % 3), float(3 + i % 4)) for i in range(60)]
    data.append((*[0.5] * 3, float("inf"), *[0.5] * 7, 5.0))
    model = forest.fit(_rows(spark, data))
    assert model.transform(_rows(spark, data)).count() == len(data)


def test_scoring_a_row_with_a_missing_value_names_the_data(spark):
    data = [(*[float(i % 5)] * 10, float(i % 3), float(3 + i % 4)) for i in range(60)]
    model = forest.fit(_rows(spark, data))
    bad = _rows(spark, [(*[0.5] * 10, None, 5.0)])
    with pytest.raises(Exception, match="(?i)null|nan|invalid"):
        model.transform(bad).collect()


def test_decimal_commas_read_as_text_and_cannot_be_assembled(spark, scratch):
    from cuvee.sources import csv
    with open(f"{scratch}/comma.csv", "w") as fh:
        fh.write(";".join(WINE.header_names) + "\n")
        fh.write("7,4;0,70;0,00;1,9;0,076;11;34;0,9978;3,51;0,56;9,4;5\n")
    df = csv.bind_columns(csv.read_delimited(spark, f"{scratch}/comma.csv"))
    assert dict(df.dtypes)["fixed_acidity"] == "string"
    data = [(*[float(i % 5)] * 10, float(i % 3), float(3 + i % 4)) for i in range(60)]
    model = forest.fit(_rows(spark, data))
    with pytest.raises(Exception):
        model.transform(df).collect()
