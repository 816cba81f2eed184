"""Rows that the tables rarely hold, made up for the test."""

from pyspark.sql import functions as F

from wayfarer.functions import plans
from wayfarer.ml.metrics import search_thresholds
from wayfarer.operators import aggregates, screening
from wayfarer.operators import session_features as SF


def test_plan_lists_are_whole_arrays(spark):
    plan = '{"distance": 5, "price": "", "eta": 7, "transport_mode": 3}'
    texts = {f"[{plan}]": 1, f" [{plan}, {plan}]\n": 2, plan: 0, f"[{plan}] more": 0, f"[{plan}": 0, "[]": 0, "": 0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select("t", F.size(plans.parse_plan_list(F.col("t"))).alias("n")).collect():
        assert r.n == texts[r.t], r.t


def test_flags_are_zero_where_a_mode_is_missing(spark):
    rows = spark.createDataFrame([('[{"distance": 5, "eta": 7}, {"distance": 6, "eta": 7, "transport_mode": 3}]',)], "t string")
    flags = plans.mode_flags(plans.parse_plan_list(F.col("t")))
    got = rows.select(*[c.alias(n) for n, c in flags.items()]).first().asDict()
    assert got["mode_feas_3"] == 1 and all(v == 0 for n, v in got.items() if n != "mode_feas_3")
    modes = {n: F.lit(None).cast("int") for n in ("first_mode", "min_dist_mode", "min_eta_mode", "min_price_mode")}
    assert set(rows.select(*SF.agreement_columns(modes).values()).first()) == {0}


def test_equal_thresholds_take_the_first(spark):
    scored = spark.createDataFrame([(0, [0.9] + [0.0] * 11)] * 7, "label int, probability array<double>")
    assert search_thresholds(scored)[0] == 0.0


def test_screening_sets_rows_aside_with_all_their_problems(spark):
    rows = spark.createDataFrame([(1, "[]"), (1, "[]"), (2, "[{}] more"), (3, None), (4, "[]"), (None, "{}")], "sid long, plans string")
    found = screening.screened(rows, screening.plan_checks(), spark.range(1, 4).toDF("sid"))
    got = sorted((r.sid or 0, r.plans or "", sorted(r.problems), r.n_rows) for r in found.collect())
    assert got == [(0, "{}", ["bad_plans", "no_request"], 1), (1, "[]", ["repeated"], 2), (1, "[]", ["repeated"], 2),
                   (2, "[{}] more", ["bad_plans"], 1), (3, "", ["bad_plans"], 1), (4, "[]", ["no_request"], 1)]


def test_attached_features_leave_out_columns_by_pattern(spark):
    base = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "sid long, pid long")
    table = spark.createDataFrame([(5, 10, 11), (None, 12, 13)], "pid long, n_days long, n_click long")
    got = aggregates.attach_features(base, table, ["pid"], "click$")
    assert set(got.columns) == {"sid", "pid", "n_days"}
    assert sorted((r.sid, r.n_days) for r in got.collect()) == [(1, 10), (2, None), (3, None)]


def test_whole_arrays_are_plan_lists_whatever_they_hold(spark):
    # Made-up texts: brackets inside a valid array, and things that are no array.
    plan = '{"distance": 5, "price": "", "eta": "7", "transport_mode": 2'
    texts = {f'[{plan}, "via": [1, 2]}}]': 1, f'[{plan}, "name": "a ] b ["}}, {plan}}}]': 2, " [ ] ": 0,
             f"{plan}}}": None, f"[{plan}}}] x": None, f"[{plan}}}": None, "[1] [2]": None, "": None, "null": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", plans.parse_plan_list(F.col("t")).alias("plans"), plans.is_plan_list(F.col("t")).alias("whole")).collect()
    for r in rows:
        assert (r.whole, len(r.plans)) == (texts[r.t] is not None, texts[r.t] or 0), r.t
        assert all(tuple(p) == (5, None, 7, 2) for p in r.plans)
