"""Training, validation and scoring jobs on the applicant feature table and the store.

Preparation and classifier are fitted once on labelled rows and saved
together as one Spark ``PipelineModel``; scoring jobs load that model and
never refit anything on the rows they score.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from fincairn.modeling import boosting
from fincairn.modeling import classifiers as C
from fincairn.modeling import dense_training
from fincairn.modeling.metrics import log_loss, roc_auc
from fincairn.modeling.preparation import FEATURES, Preparation, column_statistics
from fincairn.modeling.screening import correlated_pairs, population_stability, reference_profile
from fincairn.operators.reshape import to_long
from fincairn.operators.sampling import hash_bucket, random_split, tail_validation_split
from fincairn.plans import store as ST
from fincairn.plans import store_jobs as SJ
from fincairn.plans.feature_jobs import feature_table
from fincairn.session import fresh_path, input_tag, run_path
from fincairn.sources.files import path_exists, write_csv, write_json, write_parquet

log = logging.getLogger(__name__)

KEY, LABEL = "SK_ID_CURR", "TARGET"


def model_dir(spark: SparkSession, name: str, folder: str) -> str:
    return run_path(spark, input_tag(folder), "models", name)


def predictions_dir(spark: SparkSession, name: str, folder: str) -> str:
    return run_path(spark, input_tag(folder), "predictions", name)


def feature_columns(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    """Model inputs: every column but keys, label and times, in table order."""
    return [c for c in df.columns if c not in exclude]


def save_model(spark: SparkSession, model: PipelineModel, path: str, metrics: dict | None = None) -> None:
    """Save preparation and classifier together, replacing earlier output, with metrics beside."""
    model.write().overwrite().save(path)
    if metrics is not None:
        write_json(spark, metrics, path.rstrip("/") + ".metrics")


def _evaluate(model: Model, rows: DataFrame, key: str, label: str) -> tuple[float | None, float | None]:
    """Log loss and AUC of a model; the rows are scored once, and both read the written scores."""
    scored = C.score(model, rows.withColumn("__row", F.struct(key, label)), "__row", "__p")
    path = fresh_path(rows.sparkSession, "validation_scores")
    scored.select(F.col("__row").getField(label).alias(label), "__p").write.parquet(path)
    scored = rows.sparkSession.read.parquet(path)
    return log_loss(scored, "__p", label).first()["log_loss"], roc_auc(scored, "__p", label).first()["auc"]


def fit_validated_mlp(labelled: DataFrame, key: str, label: str, exclude: tuple[str, ...],
                      max_iter: int = 2) -> tuple[PipelineModel, dict]:
    """Fit preparation on all labelled rows and the network on all but the last tenth by key.

    The rows are prepared once and written, so that fitting and evaluating read finished feature vectors.
    Returns the saved-ready pipeline and a metrics dict (row counts, log loss
    and AUC on the training part and on the validation tenth).
    """
    feats = feature_columns(labelled, exclude)
    prep = Preparation.fit(labelled, feats)
    path = fresh_path(labelled.sparkSession, "prepared_rows")
    write_parquet(prep.transform(labelled, key, label), path, dictionary=False)
    prepared = labelled.sparkSession.read.parquet(path).withColumn(FEATURES, array_to_vector(FEATURES))
    marked = tail_validation_split(prepared, [key])
    fit_rows = marked.where(~F.col("validation")).drop("validation")
    val_rows = marked.where(F.col("validation")).drop("validation")
    model = C.fit_mlp(fit_rows, prep, label, max_iter=max_iter)
    n_fit, n_val = fit_rows.count(), val_rows.count()
    network = model.stages[-1]
    train_ll, _ = _evaluate(network, fit_rows, key, label) if n_fit else (None, None)
    val_ll, val_auc = _evaluate(network, val_rows, key, label) if n_val else (None, None)
    metrics = {"rows_train": n_fit, "rows_validation": n_val, "train_log_loss": train_ll,
               "validation_log_loss": val_ll, "validation_auc": val_auc}
    log.info("network fitted: %s", metrics)
    return model, metrics


def _write_scores(preds: DataFrame, path: str) -> DataFrame:
    """Write predictions as CSV and return them as written rows, so that nothing is scored again when they are used."""
    kept = fresh_path(preds.sparkSession, "scores")
    write_parquet(preds, kept)
    scored = preds.sparkSession.read.parquet(kept)
    write_csv(scored, path)
    return scored


def train_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on labelled applicants, save the model, and predict (and write) the unlabelled ones."""
    wide, _ = feature_table(spark, folder)
    labelled = wide.where(F.col(LABEL).isNotNull())
    model, metrics = fit_validated_mlp(labelled, KEY, LABEL, (KEY, LABEL))
    save_model(spark, model, model_dir(spark, "mlp", folder), metrics)
    preds = C.score(model, wide.where(F.col(LABEL).isNull()), KEY, LABEL)
    return _write_scores(preds, predictions_dir(spark, "mlp", folder))


def _load_or_train(spark: SparkSession, folder: str, name: str, trainer) -> PipelineModel:
    path = model_dir(spark, name, folder)
    if not path_exists(spark, path):
        trainer(spark, folder)
    return PipelineModel.load(path)


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unlabelled applicants with the saved network and write the predictions as CSV."""
    model = _load_or_train(spark, folder, "mlp", train_mlp)
    wide, _ = feature_table(spark, folder)
    preds = C.score(model, wide.where(F.col(LABEL).isNull()), KEY, LABEL)
    write_csv(preds, predictions_dir(spark, "batch", folder))
    return spark.read.option("header", True).schema(f"{KEY} bigint, {LABEL} double").csv(predictions_dir(spark, "batch", folder))


STORE_EXCLUDE = (ST.STORE_KEY, "target", ST.EVENT_TIME, ST.CREATED)


def train_from_store(spark: SparkSession, folder: str, now: str = SJ.NOW) -> DataFrame:
    """Retrieve point-in-time training rows, fit and validate the network, save it."""
    path = fresh_path(spark, "training_rows")
    write_parquet(SJ.retrieve_training_rows(spark, folder, now=now), path, dictionary=False)
    rows = spark.read.parquet(path)
    labelled = rows.where(F.col("target").isNotNull())
    model, metrics = fit_validated_mlp(labelled, ST.STORE_KEY, "target", STORE_EXCLUDE)
    save_model(spark, model, model_dir(spark, "store_mlp", folder), metrics)
    unlabelled = rows.where(F.col("target").isNull())
    write_csv(C.score(model, unlabelled, ST.STORE_KEY, "target"), predictions_dir(spark, "store_train", folder))
    schema = StructType([StructField("rows_train", LongType()), StructField("rows_validation", LongType()),
                         StructField("validation_log_loss", DoubleType()), StructField("validation_auc", DoubleType())])
    return spark.createDataFrame([(metrics["rows_train"], metrics["rows_validation"],
                                   metrics["validation_log_loss"], metrics["validation_auc"])], schema)


def score_from_store(spark: SparkSession, folder: str, now: str = SJ.NOW) -> DataFrame:
    """Retrieve the rows to score as of one time, score with the saved store model, write CSV."""
    model = _load_or_train(spark, folder, "store_mlp", lambda *at: train_from_store(*at, now=now))
    rows = SJ.retrieve_scoring_rows(spark, folder, now=now)
    preds = C.score(model, rows, ST.STORE_KEY, "target")
    return _write_scores(preds, predictions_dir(spark, "store_score", folder))


def raw_to_scores(spark: SparkSession, folder: str, now: str = SJ.NOW) -> DataFrame:
    """End to end: features, offline store, trained model, and scores of the applicants to score."""
    from fincairn.plans import feature_jobs as FJ

    FJ.applicant_feature_table(spark, folder)
    SJ.load_store(spark, folder, now, force=True)
    train_from_store(spark, folder, now)
    return score_from_store(spark, folder, now)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Fit preparation on labelled applicants and turn every applicant into a feature vector."""
    wide, _ = feature_table(spark, folder)
    feats = feature_columns(wide, (KEY, LABEL))
    prep = Preparation.fit(wide.where(F.col(LABEL).isNotNull()), feats)
    prep.model().write().overwrite().save(model_dir(spark, "design_matrix", folder))
    write_json(spark, prep.to_json(), model_dir(spark, "design_matrix", folder) + ".constants")
    return prep.transform(wide, KEY, F.col(LABEL).cast("int").alias(LABEL))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, score, save, load in a new session and score again: both scores per applicant."""
    wide, _ = feature_table(spark, folder)
    labelled = wide.where(F.col(LABEL).isNotNull())
    model, metrics = fit_validated_mlp(labelled, KEY, LABEL, (KEY, LABEL))
    unlabelled = wide.where(F.col(LABEL).isNull())
    before = C.score(model, unlabelled, KEY, "score_before")
    path = model_dir(spark, "roundtrip", folder)
    save_model(spark, model, path, metrics)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    after = C.score(reloaded, other.read.parquet(*wide.inputFiles()).where(F.col(LABEL).isNull()), KEY, "score_after")
    return before.join(after, KEY)


def _holdout_split(spark: SparkSession, folder: str):
    wide, _ = feature_table(spark, folder)
    labelled = random_split(wide.where(F.col(LABEL).isNotNull()), KEY, seed=42, test_percent=25)
    train = labelled.where(F.col("split") == "train").drop("split")
    holdout = labelled.where(F.col("split") == "test").drop("split")
    return train, holdout, feature_columns(wide, (KEY, LABEL))


def _auc(scored: DataFrame, rows: DataFrame) -> float | None:
    return roc_auc(scored.join(rows.select(KEY, LABEL), KEY), "__p", LABEL).first()["auc"]


def train_gbt(spark: SparkSession, folder: str, max_rounds: int = 5000, patience: int = 50) -> DataFrame:
    """Boosted trees with early stopping on the seeded 25% holdout; rounds kept and holdout AUC."""
    train, holdout, feats = _holdout_split(spark, folder)
    model, losses = boosting.fit(train, holdout, LABEL, KEY, feats, max_rounds=max_rounds, patience=patience)
    path = model_dir(spark, "gbt", folder)
    model.save(spark, path)
    write_json(spark, {"rounds": len(model.trees), "holdout_losses": losses}, path + ".metrics")
    auc = _auc(model.score(holdout, KEY, "__p"), holdout)
    schema = StructType([StructField("rounds", IntegerType()), StructField("validation_auc", DoubleType())])
    return spark.createDataFrame([(len(model.trees), auc)], schema)


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of every feature between the labelled applicants and those to score.

    The cut points and shares of the labelled ones are saved, to hold later batches against.
    """
    wide, _ = feature_table(spark, folder)
    feats = feature_columns(wide, (KEY, LABEL))
    labelled, unlabelled = (to_long(wide.where(rows), [KEY], feats).drop(KEY) for rows in (f"{LABEL} is not null", f"{LABEL} is null"))
    path = fresh_path(spark, "feature_profile")
    reference_profile(labelled).write.parquet(path)
    report = population_stability(spark.read.parquet(path), unlabelled)
    if not report.isEmpty():
        return report
    # Without labelled applicants there is nothing to compare with; missing values can still be counted.
    nulls = unlabelled.groupBy("feature").agg(F.avg(F.col("value").isNull().cast("double")).alias("null_actual"))
    return nulls.select("feature", F.lit(None).cast("double").alias("psi"), F.lit(None).cast("double").alias("null_expected"), "null_actual")


def redundant_features(spark: SparkSession, folder: str, threshold: float = 0.95) -> DataFrame:
    """Pairs of features that say nearly the same about the labelled applicants."""
    wide, _ = feature_table(spark, folder)
    labelled = wide.where(F.col(LABEL).isNotNull())
    return correlated_pairs(labelled, Preparation.fit(labelled, feature_columns(wide, (KEY, LABEL))), threshold)


def cross_validated_scores(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42, rounds: int = 10) -> DataFrame:
    """Every labelled applicant scored by boosted trees, and a preparation, that were fitted without its fold."""
    wide, _ = feature_table(spark, folder)
    labelled = wide.where(F.col(LABEL).isNotNull()).withColumn("fold", hash_bucket(KEY, seed, folds).cast("int"))
    feats = feature_columns(wide, (KEY, LABEL))
    path = fresh_path(spark, "cross_validated_scores")
    statistics = column_statistics(labelled, feats, F.col("fold"))
    for fold in range(folds):
        others, held_out = labelled.where(F.col("fold") != fold), labelled.where(F.col("fold") == fold)
        classes = [r[0] for r in others.select(LABEL).distinct().collect()]
        if len(classes) == 2:
            prep = Preparation.of_statistics(feats, [numbers for n, numbers in statistics.items() if n != fold])
            model = boosting.fit_rounds(others, prep, LABEL, KEY, boosting.Growth(seed=seed), rounds)
            scores = model.score(held_out.withColumn("__row", F.struct(KEY, "fold", LABEL)), "__row", "probability")
        else:
            only = float(classes[0]) if classes else 0.0
            scores = held_out.select(F.struct(KEY, "fold", LABEL).alias("__row"), F.lit(only).alias("probability"))
        scores.select(f"__row.{KEY}", "__row.fold", F.col(f"__row.{LABEL}").cast("int").alias("label"), "probability").write.mode("append").parquet(path)
    scored = spark.read.parquet(path)
    for name, rows in [(f"fold {n}", scored.where(F.col("fold") == n)) for n in range(folds)] + [("all folds", scored)]:
        print(f"{name}: AUC {roc_auc(rows, 'probability', 'label').first()['auc']}, "
              f"log loss {log_loss(rows, 'probability', 'label').first()['log_loss']}")
    return scored


def draw_search_space(trials: int, seed: int = 123) -> list[dict]:
    """Seeded draws from the boosted-tree search space (same seed, same parameters)."""
    rng = np.random.RandomState(seed)
    out = []
    for t in range(1, trials + 1):
        depth = int(rng.randint(1, 101))
        out.append({
            "trial": t,
            "learning_rate": float(np.exp(rng.uniform(-7, 0))),
            "max_depth": min(depth, 30),
            "min_child_weight": float(np.exp(rng.uniform(-2, 3))),
            "subsample": float(rng.uniform(0.5, 1)),
            "colsample_bytree": float(rng.uniform(0.5, 1)),
            "gamma": float(np.exp(rng.uniform(-10, 10))),
            "alpha": float(np.exp(rng.uniform(-10, 10))),
            "lambda": float(np.exp(rng.uniform(-10, 10))),
        })
    return out


def hyperparameter_search(spark: SparkSession, folder: str, trials: int = 8, seed: int = 123, max_rounds: int = 5000,
                          patience: int = 50, fit_rows: int = 1000) -> DataFrame:
    """Fit and evaluate one boosted-tree ensemble per sampled parameter set; one row per trial.

    The rows are prepared and binned once, and every trial is one task's work.  A trial is fitted on at most
    ``fit_rows`` labelled applicants and stops by the loss of at most as many of the holdout, drawn by a hash of their keys.
    Its AUC is that of the whole holdout.
    """
    train, holdout, feats = _holdout_split(spark, folder)
    prep = Preparation.fit(train, feats)
    some, others = (rows.orderBy(F.xxhash64(KEY)).limit(fit_rows) for rows in (train, holdout))
    borders = boosting.bin_borders(some, prep)
    drawn = draw_search_space(trials, seed)
    fitted = boosting.fit_trials(boosting.training_matrix(some, others, prep, borders, LABEL, KEY), [
        boosting.Growth(**{("lambda_" if k == "lambda" else k): v for k, v in p.items() if k != "trial"}, seed=seed) for p in drawn], max_rounds, patience)
    models = [boosting.BoostedTrees(prep, borders, trees) for trees, _ in fitted]
    scored = boosting.score_all(models, holdout, KEY).checkpoint()
    columns = ["trial", "learning_rate", "max_depth", "min_child_weight", "subsample", "colsample_bytree", "gamma", "alpha", "lambda"]
    rows = []
    for n, (p, (_, seconds)) in enumerate(zip(drawn, fitted, strict=True)):
        auc = _auc(scored.select(KEY, F.col("probabilities")[n].alias("__p")), holdout)
        rows.append((*(p[c] for c in columns), auc, seconds))
    return spark.createDataFrame(rows, "trial int, learning_rate double, max_depth int, min_child_weight double, subsample double, "
                                       "colsample_bytree double, gamma double, alpha double, `lambda` double, auc double, seconds double")


def dense_net_score(spark: SparkSession, folder: str, weights: C.DenseNetWeights) -> DataFrame:
    """Score the unlabelled applicants' design-matrix rows with supplied dense-network weights."""
    rows = design_matrix(spark, folder).where(F.col(LABEL).isNull())
    return C.dense_net_score(rows, weights, KEY, "features", LABEL)


def train_declared_network(spark: SparkSession, folder: str, how: dense_training.Schedule = dense_training.Schedule()) -> DataFrame:
    """Train the declared dense network, save it with its preparation, predict the unlabelled applicants; its numbers.

    The last tenth of the labelled applicants by key only validates.  Log losses per pass are kept beside the network.
    """
    wide, _ = feature_table(spark, folder)
    prep = Preparation.fit(wide.where(F.col(LABEL).isNotNull()), feature_columns(wide, (KEY, LABEL)))
    path = fresh_path(spark, "prepared_applicants")
    prep.transform(wide, KEY, LABEL).write.parquet(path)
    prepared = spark.read.parquet(path)
    marked = tail_validation_split(prepared.where(F.col(LABEL).isNotNull()), [KEY])
    network, report = dense_training.fit(marked.where("not validation"), marked.where("validation"), prep, KEY, LABEL, "features", how)
    for line in report:
        print(line)
    saved = model_dir(spark, "declared_network", folder)
    network.save(spark, saved)
    write_json(spark, report, saved + ".metrics")
    unlabelled = prepared.where(F.col(LABEL).isNull())
    write_csv(C.dense_net_score(unlabelled, network.weights(), KEY, "features", LABEL), predictions_dir(spark, "declared_network", folder))
    return network.numbers(spark)


def random_split_job(spark: SparkSession, folder: str, seed: int = 42, test_percent: int = 25) -> DataFrame:
    """Seeded hash split of the labelled applicants into train and test."""
    from fincairn.sources.files import read_raw

    app = read_raw(spark, folder, "application_train").where(F.col(LABEL).isNotNull()).select(KEY)
    return random_split(app, KEY, seed, test_percent)


def tail_validation_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last tenth of labelled applicants by key, marked for validation."""
    from fincairn.sources.files import read_raw

    app = read_raw(spark, folder, "application_train").where(F.col(LABEL).isNotNull()).select(KEY)
    return tail_validation_split(app, [KEY])


def _risk_rows(spark: SparkSession, folder: str) -> DataFrame:
    from fincairn.sources.files import read_raw

    app = read_raw(spark, folder, "application_train")
    return app.where(F.col(LABEL).isNotNull() & F.col("EXT_SOURCE_3").isNotNull()).select(
        (-F.col("EXT_SOURCE_3")).alias("score"), (1 - F.col("EXT_SOURCE_3")).alias("p"), F.col(LABEL).alias("y"))


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tie-aware AUC of minus the third external score against default."""
    return roc_auc(_risk_rows(spark, folder), "score", "y")


def roc_auc_binned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Binned approximate AUC of the same score, for very large scored tables."""
    from fincairn.modeling.metrics import roc_auc_binned

    return roc_auc_binned(_risk_rows(spark, folder), "score", "y")


def log_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss of one minus the third external score as a default probability."""
    return log_loss(_risk_rows(spark, folder), "p", "y")
