"""Model laws on the smallest export: reloaded models score identically; splits and metrics hold."""

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F
from fincairn.plans import model_jobs as MJ
from fincairn.plans.feature_jobs import feature_table


def test_reloaded_model_scores_identically(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = MJ.model_roundtrip(spark, folder).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.score_before <= 1.0
        assert abs(r.score_before - r.score_after) <= 1e-12 * max(1.0, abs(r.score_before))


def test_batch_score_reuses_the_saved_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trained = {r[0]: r[1] for r in MJ.train_mlp(spark, folder).collect()}
    scored = {r[0]: r[1] for r in MJ.batch_score(spark, folder).collect()}
    assert trained.keys() == scored.keys()
    assert all(abs(trained[k] - scored[k]) < 1e-12 for k in trained)


def test_search_reports_every_trial(spark, data_dir):
    rows = MJ.hyperparameter_search(spark, os.path.join(data_dir, "sf0.001"), trials=3, max_rounds=4).collect()
    drawn = MJ.draw_search_space(3, 123)
    assert [(r.trial, r.max_depth, r["lambda"]) for r in rows] == [(p["trial"], p["max_depth"], p["lambda"]) for p in drawn]
    assert all(r.seconds > 0 and (r.auc is None or 0 <= r.auc <= 1) for r in rows)


def test_search_draws_are_seeded_and_in_range():
    a, b = MJ.draw_search_space(8, 123), MJ.draw_search_space(8, 123)
    assert a == b
    for p in a:
        assert 1 <= p["max_depth"] <= 30
        assert 0.5 <= p["subsample"] <= 1 and 0.5 <= p["colsample_bytree"] <= 1
        assert 0 < p["learning_rate"] <= 1


def test_evaluation_counts_each_row_once(spark):
    """Two rows of one applicant stay two rows, each with its own label."""
    known = PipelineModel([SQLTransformer(statement="SELECT *, 1 - p AS q FROM __THIS__"),
                           VectorAssembler(inputCols=["q", "p"], outputCol="probability")])
    rows = spark.createDataFrame([(1, 1, 0.9), (1, 0, 0.2), (2, 0, 0.4)], "id long, y int, p double")
    loss, auc = MJ._evaluate(known, rows, "id", "y")
    assert loss == pytest.approx(-(math.log(0.9) + math.log(0.8) + math.log(0.6)) / 3)
    assert auc == 1


def test_retrieved_training_rows_are_written_before_they_are_used(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 0, 0.5), (2, None, 0.7)], "sk_id_curr long, target int, x double")
    fitted_on = []

    def fit(labelled, *_):
        fitted_on.append(labelled)
        raise InterruptedError

    monkeypatch.setattr(MJ.SJ, "retrieve_training_rows", lambda *_, **__: rows)
    monkeypatch.setattr(MJ, "fit_validated_mlp", fit)
    with pytest.raises(InterruptedError):
        MJ.train_from_store(spark, "no folder is read")
    assert fitted_on[0].inputFiles() and [tuple(r) for r in fitted_on[0].collect()] == [(1, 0, 0.5)]


def test_written_scores_are_returned_as_they_were(spark, tmp_path):
    preds = spark.createDataFrame([(1, 0.1 + 0.2), (2, 1e-17)], "id long, p double")
    scored = MJ._write_scores(preds, str(tmp_path / "scores"))
    assert scored.inputFiles() and scored.schema == preds.schema
    assert sorted(scored.collect()) == sorted(preds.collect())
    assert spark.read.option("header", True).csv(str(tmp_path / "scores")).count() == 2


def test_a_fold_is_scored_without_its_own_labels(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id AS SK_ID_CURR", "cast(id % 7 < 3 AS int) AS TARGET", "cast(id % 7 AS double) AS a", "cast(id % 5 AS double) AS b").repartition(2).checkpoint()
    monkeypatch.setattr(MJ, "feature_table", lambda *_: (rows, None))
    before = {r.SK_ID_CURR: r for r in MJ.cross_validated_scores(spark, "", folds=2, rounds=3).collect()}
    assert len(before) == 60 and all(r.label == (k % 7 < 3) and 0 <= r.probability <= 1 for k, r in before.items())
    assert min(r.probability for r in before.values() if r.label) > max(r.probability for r in before.values() if not r.label)
    changed = [k for k, r in before.items() if r.fold == 0]
    rows = rows.withColumn("TARGET", F.when(F.col("SK_ID_CURR").isin(changed), 1 - F.col("TARGET")).otherwise(F.col("TARGET")))
    after = {r.SK_ID_CURR: r for r in MJ.cross_validated_scores(spark, "", folds=2, rounds=3).collect()}
    assert all(after[k].probability == before[k].probability for k in changed)
