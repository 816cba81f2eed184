"""Categories, grouped scores, features from the past, and the jobs on them."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_models import _weighted_f1
from wayfarer.ml import metrics
from wayfarer.operators import sessions as S
from wayfarer.plans import jobs
from wayfarer.sources.tables import read_trip_logs


def test_grouped_f1_equals_each_groups_own(spark):
    r = np.random.default_rng(6)
    rows = pd.DataFrame({"g": r.integers(0, 4, 500), "label": r.integers(0, 5, 500).astype(float), "prediction": r.integers(1, 7, 500)})
    found = {x.g: x for x in metrics.weighted_f1_by(spark.createDataFrame(rows), ["g"]).collect()}
    for g, own in rows.groupby("g"):
        assert found[g].n_rows == len(own)
        assert found[g].weighted_f1 == pytest.approx(_weighted_f1(own["label"].to_numpy(int), own["prediction"].to_numpy()))


@pytest.fixture(scope="module")
def labelled(spark, sf0001):
    return S.session_plans(read_trip_logs(spark, sf0001)).where(~F.col("is_test")).checkpoint()


def test_weekly_refits_beat_the_usual_label(spark, sf0001, labelled):
    rows = jobs.weekly_backtest(spark, sf0001).toPandas()
    assert rows["n_sessions"].sum() < labelled.count()
    assert np.average(rows["weighted_f1"], weights=rows["n_sessions"]) > np.average(rows["baseline_f1"], weights=rows["n_sessions"])


def test_feature_sets_share_their_folds(spark, sf0001, labelled):
    rows = jobs.compare_feature_sets(spark, sf0001).toPandas()
    assert sorted(zip(rows["feature_set"], rows["fold"])) == [(s, f) for s in ("base", "f1", "f2") for f in range(5)]
    folds = jobs.stratified_folds(spark, sf0001).groupBy("fold").count().toPandas().set_index("fold")["count"]
    truth = labelled.select("click_mode").toPandas()["click_mode"].to_numpy()
    usual = _weighted_f1(truth, np.full_like(truth, np.bincount(truth).argmax()))
    for _, own in rows.groupby("feature_set"):
        assert dict(zip(own["fold"], own["n_sessions"])) == folds.to_dict() and own["n_sessions"].sum() == len(truth)
        assert own["mean_f1"].iloc[0] == pytest.approx(own["weighted_f1"].mean()) and own["pooled_f1"].iloc[0] > usual
