"""Model jobs have no fixed output; they are held to the laws of their
results: complete and valid probability vectors, every session once, and
out-of-fold quality above always predicting the most frequent label."""

import numpy as np
import pytest

from tests.compare import duck
from wayfarer.plans import jobs

SQL = jobs.oracle_queries()


def _weighted_f1(truth, pred):
    total = 0.0
    for k in np.union1d(truth, pred):
        tp = np.sum((truth == k) & (pred == k))
        p = tp / max(np.sum(pred == k), 1)
        r = tp / max(np.sum(truth == k), 1)
        total += (2 * p * r / (p + r) if p + r else 0.0) * np.sum(truth == k)
    return total / len(truth)


@pytest.fixture(scope="module")
def sessions(sf0001):
    return duck(sf0001, SQL["build_sessions"])


def test_out_of_fold_predict(spark, sf0001, sessions):
    oof = jobs.out_of_fold_predict(spark, sf0001).toPandas()
    train = sessions[~sessions["is_test"].astype(bool)].set_index("sid")
    assert oof["sid"].is_unique and sorted(oof["sid"]) == sorted(train.index)
    probs = np.vstack(oof["probability"].to_numpy())
    assert probs.shape[1] == 12 and (probs >= 0).all() and (probs <= 1).all()
    np.testing.assert_allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    folds = jobs.stratified_folds(spark, sf0001).toPandas().set_index("sid")
    assert (oof.set_index("sid")["fold"] == folds.loc[oof["sid"], "fold"]).all()
    truth = train.loc[oof["sid"], "click_mode"].to_numpy()
    majority = np.full_like(truth, np.bincount(truth).argmax())
    assert _weighted_f1(truth, probs.argmax(axis=1)) > _weighted_f1(truth, majority)


def test_cv_recommend_covers_every_test_session(spark, sf0001, sessions):
    rec = jobs.cv_recommend(spark, sf0001).toPandas()
    test = sessions[sessions["is_test"].astype(bool)]
    assert rec["sid"].is_unique and sorted(rec["sid"]) == sorted(test["sid"])
    assert rec["recommend_mode"].between(0, 11).all()


def test_rank_importances_are_descending(spark, sf0001):
    imp = jobs.rank_importances(spark, sf0001).toPandas()
    assert imp["feature"].is_unique and len(imp) > 100
    assert (np.diff(imp["importance"].to_numpy()) <= 0).all()
    assert imp["importance"].sum() == pytest.approx(1.0)
