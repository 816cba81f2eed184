"""The feature tables assemble many features in one pass; every column they
share with a separately checked job must hold that job's values."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.compare import duck
from wayfarer.plans import jobs

SQL = jobs.oracle_queries()
KEYS = {"sid", "pid", "click_mode"}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def f2(spark, root) -> pd.DataFrame:
    return jobs.feature_table_f2(spark, root).toPandas()


def _same(got: pd.Series, expected: pd.Series) -> np.ndarray:
    if pd.api.types.is_numeric_dtype(got) and pd.api.types.is_numeric_dtype(expected):
        return np.isclose(got.astype(float), expected.astype(float), rtol=1e-7, atol=1e-9, equal_nan=True)
    return (got.astype(str) == expected.astype(str)).to_numpy()


def _assert_columns_agree(table: pd.DataFrame, expected: pd.DataFrame, keys: list[str]) -> int:
    shared = sorted((set(expected.columns) & set(table.columns)) - KEYS - set(keys))
    merged = table[keys + shared].merge(expected[keys + shared], on=keys, suffixes=("", "_e"))
    assert len(merged) > 0
    bad = {c: int((~_same(merged[c], merged[f"{c}_e"])).sum()) for c in shared}
    assert not any(bad.values()), {c: n for c, n in bad.items() if n}
    return len(shared)


def test_one_row_per_session(f2, root):
    sessions = duck(root, SQL["build_sessions"])
    assert f2["sid"].is_unique
    assert sorted(f2["sid"]) == sorted(sessions["sid"])
    assert f2.shape[1] >= 150


def test_session_columns_match_their_jobs(f2, root):
    checked = 0
    for name, sql in SQL.items():
        expected = duck(root, sql)
        if "sid" in expected.columns and expected["sid"].is_unique:
            if (set(expected.columns) & set(f2.columns)) - KEYS:
                checked += _assert_columns_agree(f2, expected, ["sid"])
    assert checked >= 90


def test_user_and_time_slot_columns(f2, root):
    known = f2[f2["pid"].notna()]
    assert _assert_columns_agree(known, duck(root, SQL["user_session_count"]).dropna(subset=["pid"]),
                                 ["pid"]) == 1
    assert (f2.loc[f2["pid"].isna(), "sid_count"] == 0).all()
    assert _assert_columns_agree(f2, duck(root, SQL["time_slot_diversity"]), ["hour", "weekday"]) == 3


def test_fitted_columns_match_their_jobs(f2, spark, root):
    for job in (jobs.mode_svd, jobs.profile_svd):
        expected = job(spark, root).toPandas()
        assert _assert_columns_agree(f2, expected, ["sid"]) == expected.shape[1] - 1


def _joined_columns(plan) -> int:
    """The most columns of a row that enters a join of an optimised plan."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [b.output().size() for b in below] if plan.nodeName() == "Join" else []
    return max([0, *own, *map(_joined_columns, below)])


@pytest.mark.parametrize("level", ["f1"])
def test_rows_are_joined_while_narrow(spark, sf0001, level):
    table = getattr(jobs, f"feature_table_{level}")(spark, sf0001)
    assert 0 < _joined_columns(table._jdf.queryExecution().optimizedPlan()) < 0.75 * len(table.columns)


def test_widest_table_joins_nothing_by_session(spark, sf0001):
    table = jobs.feature_table_f2a(spark, sf0001)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "Join " in plan and not re.search(r"Join .*\bsid#", plan)
    assert table.columns[-6:] == ["o_coord_cluster", "d_coord_cluster", *[f"{e}_coord_pca{i}" for e in "od" for i in (0, 1)]]
