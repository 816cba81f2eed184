"""Recommendation runs: cross-validated, seed-bagged and holdout-stopped.

Each run materialises its assembled feature table once in the shared folder,
then fits MLlib models on it.  Outputs are keyed tables (never positional):
fold ids, out-of-fold and test probabilities, recommendation files, the run
history and importances.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.ml import boosting
from wayfarer.ml import metrics as M
from wayfarer.ml import models as ML
from wayfarer.ml.validation import stratified_folds, tail_holdout
from wayfarer.operators.sessions import TEST_LABEL
from wayfarer.plans.feature_sets import level_features
from wayfarer.sources import sinks

# Seeds of the bagged run: the base seed plus fixed offsets.
BASE_SEED = 2019
BAG_OFFSETS = [0, 17, 23, 29]


@dataclass
class Prepared:
    train: DataFrame      # sid, req_time, fold, label, features (assembled)
    test: DataFrame       # sid, features
    features: list[str]


def with_folds(sessions: DataFrame, k: int = 5, seed: int = BASE_SEED) -> DataFrame:
    """``sessions`` with the ``fold`` of each training session.  Joined here,
    where rows are narrow, it spares every fit a join of the feature table."""
    labelled = sessions.where(F.col("click_mode") != TEST_LABEL).select("sid", "click_mode")
    return sessions.join(stratified_folds(labelled, "click_mode", "sid", k, seed), "sid", "left")


def prepare(features: DataFrame, out_dir: str) -> Prepared:
    """Train and test rows of a feature table that has each session's ``req_time``
    and ``fold``.  The table is written once to ``out_dir``, as columns, which
    take far less room than vectors; these are put together when rows are read."""
    table = ML.materialize(features, f"{out_dir}/features")
    names = ML.feature_columns(table)
    train = ML.assemble(table.where(F.col("click_mode") != TEST_LABEL), names, "click_mode", ("sid", "req_time", "fold"))
    return Prepared(train, ML.assemble(table.where(F.col("click_mode") == TEST_LABEL), names, None), names)


def cv_recommend(spark: SparkSession, prepared: Prepared, out_dir: str, history_path: str,
                 model_name: str = "forest", feature_name: str = "f2", k: int = 5, seed: int = BASE_SEED,
                 make=None, when: datetime | None = None) -> dict:
    """The ``k`` stratified folds of the rows, out-of-fold scores, fold-averaged and refitted
    test scores, recommendations, a metrics row and importances."""
    make = make or (lambda i: ML.forest(seed=seed))
    folds = ML.materialize(prepared.train.select("sid", "fold"), f"{out_dir}/folds")
    oof, tests, models = ML.out_of_fold_predict(prepared.train, make, k, prepared.test)
    oof = ML.materialize(oof, f"{out_dir}/oof_probabilities")
    avg = M.average_probabilities(tests)
    sinks.write_probabilities(avg, f"{out_dir}/test_probabilities_folds")
    refit = ML.score(ML.fit(make(k), prepared.train), prepared.test)
    sinks.write_probabilities(refit, f"{out_dir}/test_probabilities_refit")
    rec = M.recommend_mode(avg)
    sinks.write_recommendations(rec, f"{out_dir}/recommendations")
    scored = oof.join(prepared.train.select("sid", "label"), "sid").select(
        "label", M.argmax_class(F.col("probability")).cast("double").alias("prediction"))
    f1 = M.weighted_f1_value(scored)
    history = sinks.append_metrics(spark, history_path, model_name, feature_name, f1,
                                   when or datetime.now(timezone.utc).replace(tzinfo=None))
    importances = ML.rank_importances(models[-1], prepared.features)
    importances.write.mode("overwrite").parquet(f"{out_dir}/importances")
    return {"recommendations": sinks.read_recommendations(spark, f"{out_dir}/recommendations"),
            "oof": oof, "folds": folds, "f1": f1, "history": history, "importances": importances,
            "models": models}


def compare_feature_sets(spark: SparkSession, features: DataFrame, out_dir: str, history_path: str,
                         levels: tuple[str, ...] = ("base", "f1", "f2"), k: int = 5, seed: int = BASE_SEED,
                         make=None, when: datetime | None = None) -> DataFrame:
    """Cross-validated scores of several feature sets over the same folds.

    ``features`` is an f2 table with each session's ``fold``; the narrower sets are
    columns of it, so it is built and stored once.  Each set's out-of-fold probabilities are stored under
    ``out_dir`` and its pooled score is appended to the run history.  One row for
    each set and fold: feature_set, fold, n_sessions, weighted_f1, and the set's
    mean_f1 over folds and pooled_f1 over all its predictions."""
    make = make or (lambda i: ML.forest(seed=seed))
    table = ML.materialize(features.where(F.col("click_mode") != -1), f"{out_dir}/features")
    names, scored = ML.feature_columns(table), []
    for level in levels:
        train = ML.assemble(table, level_features(names, level), "click_mode", ("sid", "fold"))
        oof = ML.cross_predict(train, k, make)
        oof = ML.materialize(oof, f"{out_dir}/oof_probabilities_{level}")
        scored.append(oof.select(F.lit(level).alias("feature_set"), "fold", "label", M.argmax_class(F.col("probability")).alias("prediction")))
    scored = reduce(DataFrame.unionByName, scored)
    by_fold, pooled = (M.weighted_f1_by(scored, by) for by in (["feature_set", "fold"], ["feature_set"]))
    result = by_fold.join(pooled.select("feature_set", F.col("weighted_f1").alias("pooled_f1")), "feature_set").select(
        "feature_set", "fold", F.col("n_rows").alias("n_sessions"), "weighted_f1",
        F.avg("weighted_f1").over(Window.partitionBy("feature_set")).alias("mean_f1"), "pooled_f1")
    result = ML.materialize(result, f"{out_dir}/comparison")
    when = when or datetime.now(timezone.utc).replace(tzinfo=None)
    for row in result.select("feature_set", "pooled_f1").distinct().orderBy("feature_set").collect():
        sinks.append_metrics(spark, history_path, "forest", row["feature_set"], row["pooled_f1"], when)
    return result


def bagged_recommend(spark: SparkSession, prepared: Prepared, out_dir: str, make=None,
                     seeds: list[int] | None = None) -> DataFrame:
    """Mean of four full-data fits that differ only in seed."""
    seeds = seeds or [BASE_SEED + o for o in BAG_OFFSETS]
    make = make or (lambda s: ML.forest(seed=s))
    scored = ML.seed_bagging(prepared.train, prepared.test, make, seeds)
    avg = ML.materialize(M.average_probabilities(scored), f"{out_dir}/bagged_probabilities")
    out = avg.select("sid", M.argmax_class(F.col("probability")).alias("recommend_mode"), "probability")
    sinks.write_recommendations(out, f"{out_dir}/recommendations")
    return out


def boosted_on_holdout(prepared: Prepared, out_dir: str, n: int = 63388, patience: int = 100, **boost):
    """(rounds, validation loss by round, model at the best round, validation
    rows) of boosted trees that stop early on the latest ``n`` training
    sessions, or on a fifth of all if that is fewer."""
    data = tail_holdout(prepared.train, min(n, prepared.train.count() // 5))
    model, losses = boosting.boost(data, f"{out_dir}/boosting", patience=patience, **boost)
    rounds = ML.best_round(losses, patience)
    return rounds, losses, model.first(rounds), data.where("is_validation")


def holdout_recommend(spark: SparkSession, prepared: Prepared, out_dir: str, n: int = 63388,
                      patience: int = 100, **boost) -> dict:
    """Latest training sessions as validation, boosting with early stopping,
    a per-class report on validation and test recommendations."""
    rounds, losses, model, validation = boosted_on_holdout(prepared, out_dir, n, patience, **boost)
    scores = boosting.predict(model, validation, ("sid", "label"))
    pred = ML.materialize(scores.select(F.col("label").cast("int").alias("label"), M.argmax_class(F.col("probability")).alias("prediction")),
                          f"{out_dir}/validation_predictions")
    report = M.classification_report(pred)
    report.write.mode("overwrite").parquet(f"{out_dir}/validation_report")
    test = ML.materialize(boosting.predict(model, prepared.test), f"{out_dir}/test_probabilities")
    sinks.write_recommendations(M.recommend_mode(test), f"{out_dir}/recommendations")
    return {"recommendations": sinks.read_recommendations(spark, f"{out_dir}/recommendations"), "test": test,
            "rounds": rounds, "curve": losses, "report": report, "validation": pred}
