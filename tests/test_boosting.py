"""Boosted trees: splits by brute force, stops and restarts, and the holdout run."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_models import _weighted_f1
from wayfarer.plans import jobs, recommend
from wayfarer.plans.storage import output_path


def test_holdout_run_beats_the_most_frequent_label(spark, sf0001):
    prepared, _ = jobs._prepared(spark, sf0001, "f2", "holdout")
    run = recommend.holdout_recommend(spark, prepared, output_path(spark, "runs/holdout", fresh=True), patience=3, step=0.2)
    assert run["rounds"] == int(np.argmin(run["curve"])) + 1 and len(run["curve"]) == run["rounds"] + 3
    rows = run["validation"].toPandas()
    truth, pred = rows["label"].to_numpy(), rows["prediction"].to_numpy()
    assert len(rows) == prepared.train.count() // 5
    assert _weighted_f1(truth, pred) > _weighted_f1(truth, np.full_like(truth, np.bincount(truth).argmax()))
    assert run["recommendations"].select("sid").distinct().count() == run["recommendations"].count() == prepared.test.count()
