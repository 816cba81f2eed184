"""Named jobs: each reads the tables under a data folder and returns one
result DataFrame.

These are the entry points a scheduler or notebook calls with a session and
the folder holding the Parquet tables.  They only wire readers to operators;
the work itself lives in ``wayfarer.operators`` and ``wayfarer.ml``.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import aggregates as A
from wayfarer.operators import click_history
from wayfarer.operators import graph as G
from wayfarer.operators import pivots as V
from wayfarer.operators import screening
from wayfarer.operators import session_features as SF
from wayfarer.operators import sessions as S
from wayfarer.operators import spatial
from wayfarer.plans.storage import written
from wayfarer.sources import side_docs
from wayfarer.sources.tables import read_stream, read_table, read_trip_logs

CITY = "metro_a"
# What the plan statistics are built from.
PLAN_TABLES = ("trip_queries_train", "trip_queries_test", "trip_plans_train", "trip_plans_test", "trip_choices")


def _logs(spark: SparkSession, root: str):
    return read_trip_logs(spark, root)


def _session_plans(spark, root) -> DataFrame:
    return S.session_plans(_logs(spark, root))


def _queries(spark, root) -> DataFrame:
    return S.distinct_queries(_logs(spark, root))


def _plan_lists(spark, root) -> DataFrame:
    return S.with_plan_list(S.distinct_plan_lists(_logs(spark, root)))


def _stored_plan_lists(spark, root) -> DataFrame:
    """Parsed once here: a filter on a list's size would parse it again."""
    return written(_plan_lists(spark, root).select("sid", "plan_list"), "plan_lists")


def _context(spark, root):
    """Sessions with their plan lists, stored, and their plan rows.  Jobs that
    aggregate either and join it back would otherwise repeat the deduplication,
    the joins and the JSON parsing for every branch."""
    sp = written(_session_plans(spark, root).drop("plans"), "session_plans")
    return sp, S.plan_context(sp)


# Sessions and plan rows --------------------------------------------------

def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The labelled session table, stored."""
    return written(S.build_sessions(_logs(spark, root)), "sessions")


def explode_plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """The plan-row table, stored."""
    return written(S.explode_plans(_logs(spark, root)), "plan_rows")


def plan_context(spark: SparkSession, root: str) -> DataFrame:
    return S.plan_context(_session_plans(spark, root))


def filter_cohort(spark: SparkSession, root: str) -> DataFrame:
    ctx = S.labelled_plan_context(_session_plans(spark, root))
    return S.filter_cohort(ctx).select("sid", "planid", "transport_mode", "distance", "price", "eta",
                                       "pid", "o", "d", "click_mode")


def profiles_with_default(spark: SparkSession, root: str) -> DataFrame:
    return S.profiles_with_default(_logs(spark, root).profiles)


def distinct_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    return S.distinct_od_pairs(_queries(spark, root))


def endpoint_pool(spark: SparkSession, root: str) -> DataFrame:
    return S.endpoint_pool(_queries(spark, root), distinct=True)


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    sp = _session_plans(spark, root)
    stats = sp.select("sid", "pid", "click_mode", *[c.alias(n) for n, c in SF.plan_stat_columns().items()])
    return S.split_train_test(stats)


def screen_logs(spark: SparkSession, root: str) -> DataFrame:
    """Problems of log rows by table and sid.  The rows themselves are set
    aside, unchanged, in a quarantine table for each log."""
    tables = {name: read_table(spark, root, name) for name in PLAN_TABLES}
    requests = tables["trip_queries_train"].select("sid").union(tables["trip_queries_test"].select("sid"))
    reports = []
    for name, rows in tables.items():
        if name.startswith("trip_queries"):
            found = screening.screened(rows, screening.request_checks())
        else:
            checks = screening.plan_checks() if name.startswith("trip_plans") else {}
            found = screening.screened(rows, checks, requests)
        reports.append(screening.problem_report(written(found, f"quarantine/{name}"), name))
    return reduce(DataFrame.unionByName, reports)


# Side documents ----------------------------------------------------------

def subway_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station table, stored."""
    return written(side_docs.flatten_stations(read_table(spark, root, "subway_lines")), "stations")


def weather_table(spark: SparkSession, root: str) -> DataFrame:
    return side_docs.flatten_weather(read_table(spark, root, "weather_days"))


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    weather = side_docs.flatten_weather(read_table(spark, root, "weather_days"))
    return spatial.weather_features(_queries(spark, root), weather, CITY)


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    stations = side_docs.flatten_stations(read_table(spark, root, "subway_lines"))
    return spatial.nearest_station(_queries(spark, root), stations, CITY)


# Per-session features ----------------------------------------------------

def plan_mode_flags(spark, root):
    return SF.plan_mode_flags(_session_plans(spark, root))


def plan_stats(spark, root):
    return SF.plan_stats(_session_plans(spark, root))


def plan_extreme_modes(spark, root):
    return SF.plan_extreme_modes(_session_plans(spark, root))


def mode_sequence_text(spark, root):
    return SF.mode_sequence_text(_session_plans(spark, root))


def first_plan(spark, root):
    return SF.first_plan(S.explode_plans(_logs(spark, root)))


def plan_mode_codes(spark, root):
    return SF.plan_mode_codes(_plan_lists(spark, root))


def parse_coordinates(spark, root):
    return SF.parse_coordinates(_queries(spark, root))


def grid_cells(spark, root):
    return SF.grid_cells(_queries(spark, root))


def time_parts(spark, root):
    return SF.time_parts(_queries(spark, root))


def time_buckets(spark, root):
    return SF.time_buckets(_queries(spark, root))


def daypart(spark, root):
    return SF.daypart(_queries(spark, root))


def trip_ratios(spark, root):
    return SF.trip_ratios(_session_plans(spark, root))


def fly_distance(spark, root):
    return SF.fly_distance(_session_plans(spark, root))


def od_shape(spark, root):
    return SF.od_shape(_queries(spark, root))


def first_mode_agreement(spark, root):
    return SF.first_mode_agreement(_session_plans(spark, root))


def trip_haversine(spark, root):
    return SF.trip_haversine(_queries(spark, root))


def trip_manhattan_km(spark, root):
    return SF.trip_manhattan_km(_queries(spark, root))


def trip_bearing(spark, root):
    return SF.trip_bearing(_queries(spark, root))


def trip_manhattan_degrees(spark, root):
    return SF.trip_manhattan_degrees(_queries(spark, root))


# Keyed aggregates and pivots ---------------------------------------------

def user_session_count(spark, root):
    return A.user_session_count(_queries(spark, root))


def user_diversity(spark, root):
    return A.user_diversity(_queries(spark, root))


def od_diversity(spark, root):
    labelled = S.build_sessions(_logs(spark, root)).select("sid", "pid", "req_time", "o", "d", "click_mode")
    return A.od_diversity(written(labelled, "labelled_requests"))


def time_slot_diversity(spark, root):
    return A.time_slot_diversity(_queries(spark, root))


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Each session with the features of its user, route and time slot; none
    of them counts labels."""
    requests = written(_queries(spark, root), "requests")
    out = A.with_time_keys(requests).select("sid", "pid", "o", "d", "hour", "weekday")
    out = A.attach_features(out, A.user_diversity(requests), ["pid"])
    out = A.attach_features(out, A.od_diversity(requests, with_clicks=False), ["o", "d"])
    out = A.attach_features(out, A.time_slot_diversity(requests), ["hour", "weekday"])
    return out.drop("pid", "o", "d", "hour", "weekday")


def prior_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Earlier choices of each offered plan's mode by its user and on its route."""
    clicks = click_history.training_clicks(_queries(spark, root), _logs(spark, root).choices)
    return click_history.prior_clicks(written(plan_context(spark, root), "plan_context"), written(clicks, "clicks"))


def od_mode_counts(spark, root):
    sp, ctx = _context(spark, root)
    return V.od_mode_counts(sp, ctx)


def clustering_coefficient(spark, root):
    return G.clustering_coefficient(_queries(spark, root))


def attach_node_features(spark, root):
    q = written(_queries(spark, root).select("sid", "o", "d"), "trips")
    return G.attach_node_features(q, written(G.clustering_coefficient(q), "trip_points"))


def od_mode_diversity(spark, root):
    return A.od_mode_diversity(*_context(spark, root))


def od_distance_spread(spark, root):
    return A.od_distance_spread(*_context(spark, root))


def relative_plan_distance(spark, root):
    return A.relative_plan_distance(*_context(spark, root))


def centroid_distances(spark, root):
    return A.centroid_distances(*_context(spark, root))


def endpoint_hour_range(spark, root):
    return A.endpoint_hour_range(*_context(spark, root))


def period_plan_stats(spark, root):
    return A.period_plan_stats(*_context(spark, root))


def hourly_mode_summary(spark, root):
    return A.hourly_mode_summary(*_context(spark, root))


def user_period_stats(spark, root):
    return A.user_period_stats(*_context(spark, root))


def origin_period_stats(spark, root):
    return A.origin_period_stats(*_context(spark, root))


def destination_period_stats(spark, root):
    return A.destination_period_stats(*_context(spark, root))


def route_habit_ratio(spark, root):
    return A.route_habit_ratio(_session_plans(spark, root))


def route_habit_distribution(spark, root):
    return A.route_habit_distribution(_session_plans(spark, root))


def plan_to_od_ratios(spark, root):
    return A.plan_to_od_ratios(*_context(spark, root))


def first_mode_click_rate(spark, root):
    return A.first_mode_click_rate(_session_plans(spark, root))


def click_distribution(spark, root):
    return A.click_distribution(_logs(spark, root).choices)


def table_profile(spark, root):
    names = ["trip_queries_train", "trip_queries_test", "trip_plans_train", "trip_plans_test",
             "trip_choices", "user_profiles"]
    return A.table_profile({n: read_table(spark, root, n) for n in names})


def plan_count_summary(spark, root):
    logs = _logs(spark, root)
    return A.plan_count_summary(logs.plans_train.unionByName(logs.plans_test).distinct())


def mode_distance_spread(spark, root):
    return V.mode_distance_spread(*_context(spark, root))


def endpoint_peak_hours(spark, root):
    return V.endpoint_peak_hours(*_context(spark, root))


def mode_pair_ratios(spark, root):
    return V.mode_pair_ratios(_stored_plan_lists(spark, root))


def mode_pair_differences(spark, root):
    return V.mode_pair_differences(_stored_plan_lists(spark, root))


def rank_pair_features(spark, root):
    return V.rank_pair_features(_stored_plan_lists(spark, root))


# Fitted features ---------------------------------------------------------

def _docs(spark, root) -> DataFrame:
    from wayfarer.functions.plans import mode_text
    return _session_plans(spark, root).select("sid", mode_text(F.col("plan_list")).alias("mode_text"))


def mode_tfidf(spark, root):
    from wayfarer.ml import text
    return text.mode_tfidf(_docs(spark, root))


def mode_svd(spark, root):
    from wayfarer.ml import embeddings as E
    return E.mode_svd(_docs(spark, root))


def profile_svd(spark, root):
    from wayfarer.ml import embeddings as E
    logs = _logs(spark, root)
    return E.profile_svd(S.distinct_queries(logs), logs.profiles)


def coordinate_pca(spark, root):
    from wayfarer.ml import embeddings as E
    return E.coordinate_pca(_queries(spark, root))


def coordinate_clusters(spark, root):
    from wayfarer.ml import embeddings as E
    return E.coordinate_clusters(_queries(spark, root))


def label_encode(spark, root):
    from wayfarer.functions.temporal import daypart as daypart_of
    from wayfarer.ml import embeddings as E
    q = _queries(spark, root).select("sid", "o", "d", daypart_of(F.col("req_time")).alias("daypart"))
    return E.label_encode(q, ["o", "d", "daypart"]).select("sid", "o_code", "d_code", "daypart_code")


# Validation splits -------------------------------------------------------

def _training_sessions(spark, root) -> DataFrame:
    return S.build_sessions(_logs(spark, root)).where(~F.col("is_test")).select("sid", "click_mode", "req_time")


def stratified_folds(spark, root):
    from wayfarer.ml.validation import stratified_folds as folds
    return folds(_training_sessions(spark, root), "click_mode", "sid", 5, 2019)


def tail_holdout(spark, root, n: int = 63388):
    from wayfarer.ml.validation import tail_holdout as holdout
    rows = _training_sessions(spark, root)
    return holdout(rows, n).select("sid", "click_mode", "is_validation")


# Feature tables ----------------------------------------------------------

def feature_table_base(spark, root):
    from wayfarer.plans.feature_sets import feature_table
    return feature_table(_logs(spark, root), "base")


def feature_table_f1(spark, root):
    from wayfarer.plans.feature_sets import feature_table
    return feature_table(_logs(spark, root), "f1")


def feature_table_f2(spark, root):
    from wayfarer.plans.feature_sets import feature_table
    return feature_table(_logs(spark, root), "f2")


def feature_table_f2a(spark, root):
    from wayfarer.plans.feature_sets import feature_table
    return feature_table(_logs(spark, root), "f2a")


def feature_table_extended(spark, root):
    from wayfarer.plans.feature_sets import feature_table_extended as extended
    weather = side_docs.flatten_weather(read_table(spark, root, "weather_days"))
    return extended(_logs(spark, root), weather, CITY)


def materialize_feature_table(spark, root, name: str = "plan_stats"):
    """Store the plan statistics table once under the shared folder and
    reuse the completed copy on later runs over the same data."""
    from wayfarer.plans.storage import data_mark, output_path
    from wayfarer.sources.sinks import materialize_features
    mark = data_mark(spark, [f"{root}/{t}.parquet" for t in PLAN_TABLES])
    return materialize_features(spark, output_path(spark, f"features/{name}-{mark}"),
                                lambda: plan_stats(spark, root))


# Models ------------------------------------------------------------------

def _prepared(spark, root, level: str, run: str):
    from wayfarer.plans.recommend import prepare
    from wayfarer.plans.storage import output_path
    out = output_path(spark, f"runs/{run}", fresh=True)
    return prepare(_features_with_folds(spark, root, level), out), out


def _features_with_folds(spark, root, level: str) -> DataFrame:
    """The feature table with each session's request time and fold."""
    from wayfarer.plans.feature_sets import checkpointed_sessions, feature_table
    from wayfarer.plans.recommend import with_folds
    logs = _logs(spark, root)
    sessions = written(with_folds(checkpointed_sessions(logs)), "sessions_with_folds")
    return feature_table(logs, level, sessions=sessions, keep=("req_time", "fold"))


def cv_recommend(spark, root):
    from wayfarer.plans import recommend as R
    from wayfarer.plans.storage import output_path
    prepared, out = _prepared(spark, root, "f2", "cv")
    res = R.cv_recommend(spark, prepared, out, output_path(spark, "metrics_history"))
    return res["recommendations"]


def compare_feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """How well the classifier does on feature sets base, f1 and f2, by fold."""
    from wayfarer.plans import recommend as R
    from wayfarer.plans.storage import output_path
    out = output_path(spark, "runs/feature_sets", fresh=True)
    return R.compare_feature_sets(spark, _features_with_folds(spark, root, "f2"), out, output_path(spark, "metrics_history"))


def weekly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well weekly refits would have done, week by week."""
    from wayfarer.plans import backtest
    logs = _logs(spark, root)
    return backtest.weekly_backtest(S.session_plans(logs).where(~F.col("is_test")), logs.profiles)


def recommend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for the test requests, read as a stream and scored by a
    model that was fitted on the training sessions and stored."""
    from wayfarer.plans.storage import output_path
    from wayfarer.streaming import recommend as stream
    out = output_path(spark, "streams/recommend", fresh=True)
    stream.train(_logs(spark, root), f"{out}/model")
    requests, plans = (read_stream(spark, root, name) for name in ("trip_queries_test", "trip_plans_test"))
    stream.recommend(requests, plans, f"{out}/model", f"{out}/served").awaitTermination()
    return stream.recommendations(spark, f"{out}/served")


def out_of_fold_predict(spark, root):
    from wayfarer.ml import models as ML
    prepared, _ = _prepared(spark, root, "f2", "oof")
    oof, _, _ = ML.out_of_fold_predict(prepared.train, lambda i: ML.forest(seed=2019), 5)
    return oof


def bagged_recommend(spark, root):
    from wayfarer.plans import recommend as R
    prepared, out = _prepared(spark, root, "f2a", "bagged")
    return R.bagged_recommend(spark, prepared, out)


def holdout_recommend(spark, root):
    from wayfarer.plans import recommend as R
    prepared, out = _prepared(spark, root, "f2", "holdout")
    return R.holdout_recommend(spark, prepared, out)["recommendations"]


def early_stopping(spark: SparkSession, root: str, patience: int = 100) -> DataFrame:
    """Validation loss per boosting round on the time holdout, with the best
    round under the given patience.  The test sessions' probabilities at that
    round are stored beside the run's other tables."""
    from wayfarer.plans import recommend as R
    prepared, out = _prepared(spark, root, "f2", "early_stopping")
    run = R.holdout_recommend(spark, prepared, out, patience=patience)
    rows = [(i + 1, v, i + 1 == run["rounds"]) for i, v in enumerate(run["curve"])]
    return spark.createDataFrame(rows, "round int, validation_loss double, is_best boolean")


def rank_importances(spark, root):
    from wayfarer.ml import models as ML
    prepared, _ = _prepared(spark, root, "f2", "importances")
    return ML.rank_importances(ML.fit(ML.forest(seed=2019), prepared.train), prepared.features)


def append_metrics(spark, root):
    """Run the cross-validated recommender and return the run history with
    its new row."""
    from wayfarer.plans import recommend as R
    from wayfarer.plans.storage import output_path
    prepared, out = _prepared(spark, root, "f2", "cv")
    return R.cv_recommend(spark, prepared, out, output_path(spark, "metrics_history"))["history"]


# Reference SQL -------------------------------------------------------------

def oracle_queries() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what a job returns: one file
    per job beside this module, named after it, run over the same tables
    registered as views under their names."""
    here = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
