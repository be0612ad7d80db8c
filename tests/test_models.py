"""Laws of the model queries on the sf0.01 tables, which SQL cannot state exactly."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from cuvee.operators import forest
from cuvee.plans import quality
from cuvee.spec import WINE

USABLE_SQL = """
  fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
  AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
  AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
  AND sulphates IS NOT NULL AND alcohol IS NOT NULL
  AND NOT (isnan(fixed_acidity) OR isnan(volatile_acidity) OR isnan(citric_acid)
        OR isnan(residual_sugar) OR isnan(chlorides) OR isnan(density) OR isnan(ph)
        OR isnan(sulphates) OR isnan(alcohol))
  AND quality BETWEEN 0 AND 99"""


def _count(folder, where):
    return int(duckdb_rows(folder, f"SELECT count(*) AS n FROM wine_samples WHERE {where}")["n"][0])


@pytest.fixture(scope="module")
def baseline(spark, medium):
    return quality.majority_class_baseline(spark, medium).first()


def test_holdout_accuracy_beats_majority(spark, medium, baseline):
    row = quality.holdout_accuracy(spark, medium).first()
    assert row["n_rows"] == _count(medium, f"data_role = 'validation' AND {USABLE_SQL}")
    assert row["n_correct"] / row["n_rows"] == pytest.approx(row["accuracy"])
    assert row["accuracy"] > baseline["accuracy"] + 0.1


def test_predict_scores_sum_to_tree_count(spark, medium):
    rows = quality.predict(spark, medium).collect()
    max_grade = int(duckdb_rows(medium, f"SELECT max(quality) AS m FROM wine_samples "
                                        f"WHERE data_role = 'training' AND {USABLE_SQL}")["m"][0])
    n_key = int(duckdb_rows(
        medium, f"SELECT count(*) AS n FROM (SELECT DISTINCT sample_id, measured_at FROM wine_samples "
                f"WHERE data_role = 'validation' AND {USABLE_SQL})")["n"][0])
    assert len(rows) == n_key
    for r in rows[:500]:
        assert len(r["raw_scores"]) == max_grade + 1
        assert sum(r["raw_scores"]) == pytest.approx(20.0, abs=1e-9)
        assert r["probability"] == pytest.approx([x / 20 for x in r["raw_scores"]], abs=1e-12)
        best = max(r["probability"])
        assert r["prediction"] == float(r["probability"].index(best))


def test_column_order_does_not_change_predictions(spark, medium):
    model = quality.trained_model(spark, medium)
    rows = quality.distinct_validation_rows(spark, medium).select(*quality.KEY, *WINE.features)
    shuffled = rows.select(*quality.KEY, *reversed(WINE.features))
    a = model.transform(rows).select(*quality.KEY, F.col("prediction").alias("a"))
    b = model.transform(shuffled).select(*quality.KEY, F.col("prediction").alias("b"))
    assert a.join(b, quality.KEY).filter("a != b").count() == 0


def test_model_save_describes_the_model(spark, medium, scratch):
    row = quality.model_save(spark, medium).first()
    max_grade = int(duckdb_rows(medium, f"SELECT max(quality) AS m FROM wine_samples "
                                        f"WHERE data_role = 'training' AND {USABLE_SQL}")["m"][0])
    assert (row["n_trees"], row["n_features"], row["n_classes"]) == (20, 11, max_grade + 1)
    assert row["max_depth"] <= 5
    assert row["feature_names"] == list(WINE.features)


def test_save_refuses_existing_path_unless_overwrite(spark, medium, scratch):
    model = quality.trained_model(spark, medium)
    path = f"{scratch}/model"
    forest.save(model, path)
    with pytest.raises(Exception):
        forest.save(model, path)
    forest.save(model, path, overwrite=True)


def test_loading_a_missing_path_fails(spark, scratch):
    with pytest.raises(Exception, match="(?i)path|exist"):
        forest.load(f"{scratch}/no-such-model")


def test_model_load_predicts_as_before(spark, medium):
    df = quality.model_load(spark, medium)
    assert df.count() > 0
    assert df.filter(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_saved_model_predicts_the_same_in_a_new_process(spark, medium, scratch):
    model = quality.trained_model(spark, medium)
    path = f"{scratch}/model"
    forest.save(model, path)
    rows = quality.distinct_validation_rows(spark, medium).select(*quality.KEY, *WINE.features)
    rows.write.parquet(f"{scratch}/rows")
    before = {(r[0], str(r[1])): r[2] for r in model.transform(rows).select(
        *quality.KEY, "prediction").collect()}
    script = f"""
import json, sys
sys.path.insert(0, {str(Path(__file__).resolve().parents[1])!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from cuvee.operators import forest
m = forest.load({path!r})
out = m.transform(spark.read.parquet({scratch + '/rows'!r})).select("sample_id", "measured_at", "prediction")
print(json.dumps([[r[0], str(r[1]), r[2]] for r in out.collect()]))
"""
    res = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert res.returncode == 0, res.stderr[-2000:]
    after = {(a, b): c for a, b, c in json.loads(res.stdout.strip().splitlines()[-1])}
    assert after == before


def test_forest_fit_laws(spark, medium):
    rows = quality.forest_fit(spark, medium).collect()
    assert sorted(r["tree_id"] for r in rows) == list(range(20))
    for r in rows:
        assert r["depth"] <= 5
        assert r["n_nodes"] == 2 * r["n_leaves"] - 1
        assert r["n_leaves"] <= 32


def test_tree_fit_predicts_training_grades(spark, medium):
    grades = {float(g) for g in duckdb_rows(
        medium, f"SELECT DISTINCT quality FROM wine_samples WHERE data_role = 'training' AND {USABLE_SQL}"
    )["quality"]}
    preds = {r[0] for r in quality.tree_fit(spark, medium).select("prediction").distinct().collect()}
    assert preds <= grades
    model = quality.trained_model(spark, medium, "tree")
    assert forest.classifier(model).numNodes <= 63


def test_feature_importance_ranks_the_grade_drivers(spark, medium):
    rows = {r["feature"]: r for r in quality.feature_importance(spark, medium).collect()}
    assert len(rows) == 11
    assert sum(r["importance"] for r in rows.values()) == pytest.approx(1.0)
    assert rows["alcohol"]["importance_rank"] == 1
    unrelated = ["fixed_acidity", "citric_acid", "chlorides", "free_sulfur_dioxide",
                 "total_sulfur_dioxide", "ph"]
    for f in ("volatile_acidity", "sulphates"):
        for u in unrelated:
            assert rows[f]["importance"] > rows[u]["importance"]


def test_misclassified_count_matches_accuracy(spark, medium):
    acc = quality.holdout_accuracy(spark, medium).first()
    wrong = quality.misclassified_samples(spark, medium)
    assert wrong.count() == acc["n_rows"] - acc["n_correct"]
    assert wrong.filter(F.col("prediction") == F.col("quality")).count() == 0


def test_compare_forest_tree_beats_majority(spark, medium, baseline):
    rows = {r["learner"]: r for r in quality.compare_forest_tree(spark, medium).collect()}
    assert rows["forest"]["n_rows"] == rows["tree"]["n_rows"] == baseline["n_rows"]
    for r in rows.values():
        assert r["accuracy"] > baseline["accuracy"]


def test_accuracy_by_producer_adds_up(spark, medium):
    acc = quality.holdout_accuracy(spark, medium).first()
    per = quality.accuracy_by_producer(spark, medium)
    sums = per.agg(F.sum("n_rows"), F.sum("n_correct")).first()
    assert (sums[0], sums[1]) == (acc["n_rows"], acc["n_correct"])
    assert per.filter(F.col("producer_id").isNull()).count() <= 1


def test_tree_walk_equals_model_predictions(spark, medium):
    walked = quality.tree_walk_predictions(spark, medium).withColumnRenamed("prediction", "walked")
    direct = quality.fit_with_assembly(spark, medium)
    joined = walked.join(direct, quality.KEY)
    assert joined.count() == direct.count() == walked.count()
    assert joined.filter(F.col("walked") != F.col("prediction")).count() == 0


def test_test_accuracy_beats_majority(spark, medium, baseline):
    row = quality.test_accuracy(spark, medium).first()
    assert row["n_rows"] == _count(medium, f"data_role = 'test' AND {USABLE_SQL}")
    share = _count(medium, f"data_role = 'test' AND {USABLE_SQL} AND quality = "
                           f"{baseline['majority_class']}") / row["n_rows"]
    assert row["accuracy"] > share


WALK_SQL = """
WITH RECURSIVE nodes AS (
  SELECT treeID AS tree_id, nodeData.id AS node_id, nodeData.leftChild AS l,
         nodeData.rightChild AS r, nodeData.split.featureIndex AS fi,
         nodeData.split.leftCategoriesOrThreshold[1] AS thr, nodeData.impurityStats AS stats
  FROM read_parquet('{model}/stages/1_*/data/*.parquet')
),
input AS (SELECT * FROM read_parquet('{rows}/*.parquet')),
walk AS (
  SELECT i.sample_id, i.measured_at, i.features, t.tree_id, 0 AS node_id
  FROM input i, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.sample_id, w.measured_at, w.features, w.tree_id,
         CASE WHEN w.features[n.fi + 1] <= n.thr THEN n.l ELSE n.r END
  FROM walk w JOIN nodes n ON w.tree_id = n.tree_id AND w.node_id = n.node_id
  WHERE n.l >= 0
),
leaves AS (
  SELECT w.sample_id, w.measured_at, n.stats
  FROM walk w JOIN nodes n ON w.tree_id = n.tree_id AND w.node_id = n.node_id
  WHERE n.l < 0
),
shares AS (
  SELECT sample_id, measured_at, UNNEST(range(len(stats))) AS cls,
         UNNEST(stats) / list_sum(stats) AS share
  FROM leaves
),
totals AS (
  SELECT sample_id, measured_at, cls, sum(share) AS total FROM shares
  GROUP BY sample_id, measured_at, cls
)
SELECT sample_id, measured_at, CAST(cls AS DOUBLE) AS prediction FROM totals
QUALIFY row_number() OVER (PARTITION BY sample_id, measured_at ORDER BY total DESC, cls) = 1
"""


def test_duckdb_walk_of_the_saved_trees_matches_the_model(spark, medium, scratch):
    import duckdb
    from cuvee.operators import samples
    model = quality.trained_model(spark, medium)
    forest.save(model, f"{scratch}/model")
    rows = quality.distinct_validation_rows(spark, medium)
    rows.select(*quality.KEY, samples.feature_array(WINE).alias("features")) \
        .write.parquet(f"{scratch}/rows")
    walked = duckdb.connect().execute(
        WALK_SQL.format(model=f"{scratch}/model", rows=f"{scratch}/rows")).fetchall()
    direct = {(r[0], r[1]): r[2] for r in model.transform(rows.select(*quality.KEY, *WINE.features))
              .select(*quality.KEY, "prediction").collect()}
    assert len(walked) == len(direct)
    mismatches = [w for w in walked if direct[(w[0], w[1])] != w[2]]
    assert not mismatches, mismatches[:3]


def test_metrics_agree_with_the_spark_evaluator(spark, medium):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from cuvee.operators import metrics
    scored = quality.scored_validation(spark, medium).select(
        F.col(WINE.label).cast("double").alias("label"), "prediction").cache()
    ours = metrics.accuracy(scored).first()
    weighted = metrics.weighted_summary(metrics.class_metrics(scored)).first()
    for name, value in [("accuracy", ours["accuracy"]),
                        ("weightedPrecision", weighted["weighted_precision"]),
                        ("weightedRecall", weighted["weighted_recall"]),
                        ("f1", weighted["weighted_f1"])]:
        spark_value = MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        assert value == pytest.approx(spark_value, abs=1e-12), name
    scored.unpersist()


def test_probability_calibration_adds_up(spark, medium):
    from cuvee.plans import monitoring
    acc = quality.holdout_accuracy(spark, medium).first()
    rows = monitoring.probability_calibration(spark, medium).collect()
    assert sum(r["n_rows"] for r in rows) == acc["n_rows"]
    assert round(sum(r["accuracy"] * r["n_rows"] for r in rows)) == acc["n_correct"]
    for r in rows:
        assert r["confidence_bin"] <= r["mean_confidence"] <= r["confidence_bin"] + 0.1 + 1e-12
