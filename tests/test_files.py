"""Loading, training and scoring from delivered files, and scoring requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from cuvee.plans import quality, requests
from cuvee.streaming import scoring


def test_requests_batch_and_rejects_partition_the_ids(spark, medium):
    scored = requests.score_requests_batch(spark, medium)
    rejected = requests.request_rejects(spark, medium)
    all_ids = duckdb_rows(medium, "SELECT DISTINCT request_id FROM score_requests")["request_id"]
    s_ids = {r[0] for r in scored.select("request_id").collect()}
    r_ids = {r[0] for r in rejected.select("request_id").collect()}
    assert scored.count() == len(s_ids)
    assert not (s_ids & r_ids)
    assert s_ids | r_ids == set(int(x) for x in all_ids)
    grades = {float(g) for g in duckdb_rows(medium, "SELECT DISTINCT quality FROM wine_samples "
                                                    "WHERE data_role = 'training'")["quality"].dropna()}
    for r in scored.limit(300).collect():
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["prediction"] == float(r["probability"].index(max(r["probability"])))
        assert r["prediction"] in grades


def test_request_scoring_does_not_depend_on_input_order(spark, small):
    model = quality.trained_model(spark, small)
    reqs = quality.tables.score_requests(spark, small)
    a = requests.R.score(model, requests.R.valid(requests.R.first_arrivals(reqs)))
    b = requests.R.score(model, requests.R.valid(requests.R.first_arrivals(
        reqs.repartition(7).orderBy(F.rand(3)))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, col, dest, k, n):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    span = (hi - lo) / n
    part = df.filter(F.col(col) >= F.lit(lo + span * k))
    if k < n - 1:
        part = part.filter(F.col(col) < F.lit(lo + span * (k + 1)))
    part.coalesce(1).write.parquet(f"{dest}/drop-{k:03d}")


def test_score_stream_equals_batch_and_scores_once(spark, small, scratch):
    model = quality.trained_model(spark, small)
    reqs = quality.tables.read_table(spark, small, "score_requests")
    for k in range(2):
        _land(reqs, "arrived_at", f"{scratch}/landing", k, 4)
    scoring.start_scoring(spark, f"{scratch}/landing/*", model, f"{scratch}/out", f"{scratch}/ckpt",
                          max_files_per_trigger=1).awaitTermination()
    for k in range(2, 4):
        _land(reqs, "arrived_at", f"{scratch}/landing", k, 4)
    # Every request is sent again a day later.
    reqs.withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 1 DAY")).coalesce(1) \
        .write.parquet(f"{scratch}/landing/drop-999")
    scoring.start_scoring(spark, f"{scratch}/landing/*", model, f"{scratch}/out", f"{scratch}/ckpt",
                          max_files_per_trigger=1).awaitTermination()
    got = scoring.scored_requests(spark, f"{scratch}/out").select(
        "request_id", "producer_id", "submitted_at", "prediction", "probability")
    want = requests.R.score(model, requests.R.valid(requests.R.first_arrivals(
        quality.tables.score_requests(spark, small))))
    assert got.count() == got.select("request_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_prediction_mix_shares_add_up(spark, small):
    from cuvee.plans import monitoring
    mix = monitoring.prediction_mix_by_month(spark, small)
    per_month = mix.groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert per_month and all(abs(r["s"] - 1.0) < 1e-9 for r in per_month)
    total = mix.agg(F.sum("n_requests")).first()[0]
    assert total == requests.score_requests_batch(spark, small).count()


def test_clean_and_quarantine_tables_cover_the_samples(spark, small, scratch):
    quality.write_clean_and_quarantine(spark, small, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    total = quality.tables.wine_samples(spark, small).count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.filter("reason IS NULL").count() == 0
    assert clean.count() == quality.usable_rows(spark, small).count()


def test_request_scoring_job_writes_once_and_refuses_existing_outputs(spark, small, scratch):
    model = quality.trained_model(spark, small)
    reqs = quality.tables.score_requests(spark, small)
    requests.score_requests_job(model, reqs, f"{scratch}/p", f"{scratch}/q")
    scored, rejected = spark.read.parquet(f"{scratch}/p"), spark.read.parquet(f"{scratch}/q")
    assert scored.count() + rejected.count() == reqs.select("request_id").distinct().count()
    with pytest.raises(Exception, match="(?i)exist"):
        requests.score_requests_job(model, reqs, f"{scratch}/p", f"{scratch}/q2")
