"""Per-session feature tables, from the narrowest (base) to the widest.

Construction follows one rule for scale: everything that depends only on a
session's own row (coordinates, plan statistics, modes, time, ratios,
geometry, fitted projections such as the mode SVD and coordinate PCA) is
computed in one projection over the session table, with no shuffle.  Only
features keyed by something else (user, point, route, time slot) are
aggregated at their own grain and joined back, once per key.  These joins come
first, while a row is still little more than its request and plan list: what
travels is narrow, and the wide rows are made where they are written.

Anonymous sessions match no user; they take their user features as literals (0
sessions, zero profile).

Fitting and applying are apart.  ``fit_features`` learns everything that is not
in the session's own row from one set of sessions; what it returns can be
stored, loaded by another job and applied to sessions it has never seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import plans as P
from wayfarer.ml import decomposition as D
from wayfarer.ml import embeddings as E
from wayfarer.operators import aggregates as A
from wayfarer.operators import graph as G
from wayfarer.operators import pivots as V
from wayfarer.operators import session_features as SF
from wayfarer.operators import sessions as S
from wayfarer.operators import spatial
from wayfarer.plans.storage import written, written_by
from wayfarer.schemas import MODES
from wayfarer.sources.tables import TripLogs

KEYS = ["sid", "pid", "click_mode"]
# Columns derived from the label; they are computed but never used as features.
LABEL_DERIVED = ["o_nunique_click", "d_nunique_click", "od_nunique_click"]
# Tables by session that are joined at once.
TOGETHER = 3


def _named(cols: dict[str, Column]) -> dict[str, Column]:
    return {n: F.col(n) for n in cols}


def _row_features(level: str) -> tuple[dict[str, Column], dict[str, Column], list[str]]:
    """In-row feature columns for a level, in two steps.

    Spark does not share a repeated expression that holds a lambda (every
    plan-list statistic does), so a ratio written over the statistic's
    expression would evaluate the whole list fold again, and the generated
    code of the projection outgrows the JVM's method size limit.  The first
    step therefore computes coordinates and plan-list results once as
    columns, from those of ``SF.valued_plan_columns``; the second derives ratios,
    distances and shapes from them.  Returns (first step, second step, output order).
    """
    coords = SF.coordinate_columns()
    valued = _named(SF.valued_plan_columns())
    stats = SF.plan_stat_columns(valued)
    time = SF.time_part_columns()
    first = {**coords, **P.mode_flags(F.col("plan_list")), **stats, **SF.extreme_mode_columns(valued),
             "weekday": time["weekday"], "hour": time["hour"]}
    c, s = _named(coords), _named(stats)
    second = {**SF.ratio_columns(s, c), **SF.fly_columns(s, c)}
    order = [*first, *second]
    if level in ("f1", "f2", "f2a"):
        first["day"] = time["day"]
        shape = SF.shape_columns(c)
        second.update(shape)
        order += ["day", *shape]
    if level in ("f2", "f2a"):
        head = F.get(F.col("plan_list"), 0)
        for f in ("distance", "price", "eta", "transport_mode"):
            first[f"first_plan_{f}"] = head[f]
        first["n_plans"] = F.size("plan_list")
        mode_seq = F.col("plan_list")["transport_mode"]
        for r in range(7):
            first[f"plan_code_{r}"] = F.get(mode_seq, r)
        order += [f"first_plan_{f}" for f in ("distance", "price", "eta", "transport_mode")]
        order += ["n_plans", *[f"plan_code_{r}" for r in range(7)]]
    if level == "f2a":
        geometry = SF.geometry_columns(c)
        second.update(geometry)
        first.update(V.mode_mean_columns())
        order += list(geometry)
    return first, second, order


def own_features(sessions: DataFrame, level: str, keys: tuple[str, ...], with_text: bool = False) -> DataFrame:
    """``keys``, o, d and the features of ``level`` that a session's own row gives;
    with ``mode_text``, its mode sequence, if asked for."""
    first, second, order = _row_features(level)
    text = [P.mode_text(F.col("plan_list")).alias("mode_text")] if with_text else []
    valued = sessions.select("*", *[c.alias(n) for n, c in SF.valued_plan_columns().items()])
    step = valued.select(*keys, "o", "d", *[c.alias(n) for n, c in first.items()], *text)
    pairs = V.mode_pair_columns("ratio") if level == "f2a" else []
    return step.select(*keys, "o", "d", *[F.col(n) if n in first else second[n].alias(n) for n in order], *["mode_text"][:len(text)], *pairs)


def user_table(sessions: DataFrame, profiles: DataFrame, k: int = 20) -> DataFrame:
    """Per known user: session count, diversity and profile SVD."""
    counts = A.user_session_count(sessions).where(F.col("pid").isNotNull())
    diversity = A.user_diversity(sessions)
    comps = E.fit_profile_svd(profiles, k)
    proj = D.dense_projection(profiles.dropDuplicates(["pid"]), ["pid"], E.PROFILE_COLUMNS, comps,
                              "svd_fea_")
    return counts.join(diversity, "pid", "left").join(proj, "pid", "left")


def _attach_users(base: DataFrame, users: DataFrame) -> DataFrame:
    own = {c: F.lit(0.0) if c.startswith("svd_fea_") else F.lit(0).cast("bigint")
           for c in users.columns if c.startswith("svd_fea_") or c == "sid_count"}
    known = F.col("pid").isNotNull()
    return A.attach_features(base, users, ["pid"]).withColumns({c: F.when(known, F.col(c)).otherwise(v) for c, v in own.items()})


def place_table(sessions: DataFrame, keys: list[str], with_modes: bool) -> DataFrame:
    """Per origin, destination or route (``keys``): distinct days, hours and
    known users of its sessions and, with modes, how often each was offered;
    null where no plan was.  Days and hours are bits of a mask, so that only the
    users need a distinct count, and no row is multiplied for it."""
    prefix, n_plans = "".join(keys), F.sum(F.size("plan_list"))
    time, modes = SF.time_part_columns(), F.col("plan_list")["transport_mode"]
    rows = sessions
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    counts = {f"_{m}": F.size(modes) - F.size(F.array_remove(modes, m)) for m in MODES} if with_modes else {}
    rows = rows.select(*keys, "pid", "plan_list", *[F.call_function("shiftleft", F.lit(1).cast("bigint"), time[t]).alias(t) for t in ("day", "hour")],
                       *[c.alias(n) for n, c in counts.items()])
    bits = lambda mask: F.coalesce(F.bit_count(F.bit_or(mask)), F.lit(0)).cast("bigint")
    return rows.groupBy(*keys).agg(
        *[bits(t).alias(f"{prefix}_nunique_{t}") for t in ("day", "hour")], F.count_distinct("pid").alias(f"{prefix}_nunique_pid"),
        *[F.when(n_plans > 0, F.sum(n)).alias(f"{prefix}_mode{n}_cnt") for n in counts])


@dataclass(frozen=True)
class FittedFeatures:
    """What a feature table of ``level`` takes from elsewhere than the session's
    own row: the projection of mode sequences, and tables by user, origin,
    destination, route and time slot."""

    level: str
    modes: E.ModeSvd
    tables: dict[str, DataFrame]

    def apply(self, sessions: DataFrame, extra: tuple[DataFrame, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
        """One row of features for each session (with ``plan_list``), in the
        columns sid, pid, o, d, click_mode if given, ``keep`` and the features,
        those of ``extra`` tables keyed by sid last.  Users, points and slots that
        the fit never saw give nulls."""
        ids = [k for k in KEYS if k in sessions.columns] + [*keep]
        time = SF.time_part_columns()
        own = [c for c in ("o", "d", "req_time", "plan_list") if c not in ids]
        out = sessions.select(*ids, *own, time["hour"].alias("hour"), time["weekday"].alias("weekday"))
        # Routes first: their few counts weigh less in the join of users than the users' columns would in theirs.
        for keys in ("o d", "pid", "o", "d", "hour weekday"):
            if keys == "pid":
                out = _attach_users(out, self.tables[keys])
            elif keys in self.tables:
                out = A.attach_features(out, self.tables[keys], keys.split())
        added = [c for t in extra for c in t.columns if c != "sid"]
        if extra:
            # Stored a few at a time: the shuffles of all together would fill the disks,
            # and the sorts for a join of all of them a task's memory.
            groups = -(-len(extra) // TOGETHER)
            parts = [reduce(lambda a, b: a.join(b, "sid", "full"), extra[i::groups]) for i in range(groups)]
            out, *parts = [written_by(t, "features_by_session", "sid") for t in (out, *parts)]
            out = reduce(lambda a, b: a.join(b, "sid", "left"), parts, out)
        # A trip end's own counts belong to its route, so they need both ends.
        ends = [f"{e}_nunique_{m}" for e in ("o", "d") for m in ("day", "hour", "pid")]
        out = out.withColumns({c: F.when(F.col("o").isNotNull() & F.col("d").isNotNull(), F.col(c)) for c in ends})
        joined = [c for keys in ("pid", "o", "d", "o d", "hour weekday") if keys in self.tables
                  for c in self.tables[keys].columns if c not in keys.split()]
        joined.sort(key=lambda c: c.endswith("_coord_cluster"))
        out = E.with_mode_svd(own_features(out, self.level, (*ids, *joined, *added), with_text=True), self.modes).drop("mode_text")
        return out.select(*[c for c in out.columns if c not in (*joined, *added)], *joined, *added)

    def save(self, path: str) -> None:
        """Store everything under ``path``, replacing what an earlier save left."""
        spark = next(iter(self.tables.values())).sparkSession
        row = (self.level, self.modes.idf, self.modes.terms, self.modes.components.tolist())
        spark.createDataFrame([row], "level string, idf map<string,double>, terms array<string>, components array<array<double>>") \
            .write.mode("overwrite").parquet(f"{path}/projection")
        for keys, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{path}/by_{keys.replace(' ', '_')}")


def load_features(spark: SparkSession, path: str) -> FittedFeatures:
    """What ``FittedFeatures.save`` has stored under ``path``."""
    row = spark.read.parquet(f"{path}/projection").first()
    keys = ["pid", "o", "d", "o d"] + (["hour weekday"] if row["level"] in ("f2", "f2a") else [])
    components = np.array(row["components"]).reshape(len(row["terms"]), -1)
    return FittedFeatures(row["level"], E.ModeSvd(row["idf"], row["terms"], components),
                          {k: spark.read.parquet(f"{path}/by_{k.replace(' ', '_')}") for k in keys})


def fit_features(sessions: DataFrame, profiles: DataFrame, level: str = "f2") -> FittedFeatures:
    """Everything that a feature table of ``level`` learns from ``sessions``
    (with ``plan_list``) and the users' profiles."""
    wide = level in ("f2", "f2a")
    nodes = written(G.clustering_coefficient(sessions), "trip_points")
    tables = {"pid": user_table(sessions, profiles), "o d": place_table(sessions, ["o", "d"], wide)}
    for end in ("o", "d"):
        node = nodes.select(F.col("od").alias(end), F.col("cluster").alias(f"{end}_cluster"))
        tables[end] = node.join(place_table(sessions, [end], wide), end, "left")
    if level == "f2a":  # with the points' other features, so that no join by session is needed
        clusters = written(E.point_clusters(sessions), "point_clusters")
        tables |= {end: tables[end].join(E.end_clusters(clusters, end), end, "left") for end in ("o", "d")}
    if wide:
        tables["hour weekday"] = A.time_slot_diversity(sessions)
    # Stored, so that their size is known and small ones are sent to all tasks.
    tables = {keys: written(table, f"features_by_{keys.replace(' ', '_')}") for keys, table in tables.items()}
    return FittedFeatures(level, E.fit_mode_svd(sessions.select(P.mode_text(F.col("plan_list")).alias("mode_text"))), tables)


def level_features(columns: list[str], level: str) -> list[str]:
    """Of the ``columns`` of an f2 table, those that ``level`` (base, f1 or f2)
    has too."""
    if level == "f2":
        return columns
    missing = set(_row_features("f2")[2]) - set(_row_features(level)[2])
    return [c for c in columns if c not in missing and not c.startswith("weekday_hour_") and not re.fullmatch(r"(o|d|od)_mode_\d+_cnt", c)]


def checkpointed_sessions(logs: TripLogs) -> DataFrame:
    """The session table with parsed plans, written once to the shared
    checkpoint folder.  Every fit and aggregate of a feature table reads the
    columns it needs back instead of re-running the dedups, joins and JSON
    parsing, and the lineage of the wide plan stops here."""
    return written(S.session_plans(logs).drop("plans"), "session_plans")


def feature_table(logs: TripLogs, level: str = "f2", extra: tuple[DataFrame, ...] = (),
                  sessions: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature table of ``level`` in base, f1, f2, f2a, fitted on the sessions
    it describes.  One row per session with sid, pid and click_mode (-1 for test
    sessions) plus ``keep`` columns of ``sessions`` and the features.  ``extra``
    tables keyed by sid are left-joined as they are."""
    sessions = sessions if sessions is not None else checkpointed_sessions(logs)
    out = fit_features(sessions, logs.profiles, level).apply(sessions, extra, keep)
    if level == "f2a":
        out = out.select("*", *E.pca_columns(sessions))
    return out.select(*KEYS, *[c for c in out.columns if c not in (*KEYS, "o", "d")])


def feature_table_extended(logs: TripLogs, weather: DataFrame | None = None, city: str = "metro_a",
                           groups: tuple[str, ...] = ("od", "weather", "period", "habit", "ratios")) -> DataFrame:
    """Feature set f2 with optional groups of route statistics, weather,
    period statistics, route habit and plan-to-route ratios."""
    sessions = checkpointed_sessions(logs)
    ctx = S.plan_context(sessions)
    tables = []
    if "od" in groups:
        tables += [A.od_mode_diversity(sessions, ctx), A.od_distance_spread(sessions, ctx),
                   A.relative_plan_distance(sessions, ctx), A.centroid_distances(sessions, ctx),
                   A.endpoint_hour_range(sessions, ctx), V.mode_distance_spread(sessions, ctx),
                   SF.trip_manhattan_degrees(sessions), V.endpoint_peak_hours(sessions, ctx)]
    if "weather" in groups and weather is not None:
        tables.append(spatial.weather_features(sessions, weather, city))
    if "period" in groups:
        tables += [SF.time_buckets(sessions).select("sid", "req_minute"),
                   A.period_plan_stats(sessions, ctx), A.hourly_mode_summary(sessions, ctx),
                   A.user_period_stats(sessions, ctx), A.origin_period_stats(sessions, ctx),
                   A.destination_period_stats(sessions, ctx)]
    if "habit" in groups:
        tables.append(A.route_habit_ratio(sessions))
    if "ratios" in groups:
        tables.append(A.plan_to_od_ratios(sessions, ctx))
    return feature_table(logs, "f2", tuple(tables), sessions)
