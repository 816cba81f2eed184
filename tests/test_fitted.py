"""Fitted features and validation splits, checked against brute-force
numpy versions built from the reference SQL of their inputs, and against
the properties their splits promise."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.compare import duck
from wayfarer.ml import embeddings
from wayfarer.plans import jobs

SQL = jobs.oracle_queries()


def _documents(root: str) -> pd.DataFrame:
    return duck(root, SQL["mode_sequence_text"])


def _tfidf(docs: pd.DataFrame) -> pd.DataFrame:
    """Term weights computed document by document in plain Python."""
    terms_of = {}
    for sid, text in zip(docs["sid"], docs["mode_text"]):
        words = re.findall(r"\b\w\w+\b", (text or "").lower())
        terms_of[int(sid)] = Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])
    n = len(terms_of)
    df = Counter(t for c in terms_of.values() for t in c)
    rows = []
    for sid, c in terms_of.items():
        w = {t: k * (np.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items()}
        norm = np.sqrt(sum(v * v for v in w.values()))
        rows += [(sid, t, v / norm) for t, v in w.items()]
    return pd.DataFrame(rows, columns=["sid", "term", "weight"])


def _training(spark, root):
    sessions = duck(root, SQL["build_sessions"])
    return sessions[~sessions["is_test"].astype(bool)][["sid", "click_mode"]]


def test_stratified_folds_spread_every_label(spark, sf001):
    train = _training(spark, sf001)
    folds = jobs.stratified_folds(spark, sf001).toPandas()
    assert sorted(folds["sid"]) == sorted(train["sid"])
    assert set(folds["fold"]) == set(range(5))
    counts = train.merge(folds, on="sid").groupby(["click_mode", "fold"]).size().unstack(fill_value=0)
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1
    by_sid = folds.sort_values("sid")["fold"].to_numpy()
    assert not (np.diff(by_sid) >= 0).all()


def test_texts_are_projected_a_batch_at_a_time(spark):
    rows = spark.createDataFrame([(1, "word_2 word_5 word_2"), (2, None), (3, "word_9"), (4, "")], "sid long, mode_text string")
    fitted = embeddings.ModeSvd({"word_2": 1.5, "word_5": 2.0}, ["word_2", "word_5"], np.array([[1.0, 0.0], [0.5, 3.0]]))
    out = embeddings.with_mode_svd(rows, fitted)
    assert "ArrowEvalPython" in out._jdf.queryExecution().executedPlan().toString()
    got = {r["sid"]: (r["svd_mode_0"], r["svd_mode_1"]) for r in out.collect()}
    norm = np.hypot(3.0, 2.0)
    np.testing.assert_allclose(got[1], (4.0 / norm, 6.0 / norm))
    assert got[2] == got[3] == got[4] == (0.0, 0.0)  # no text, no known term
