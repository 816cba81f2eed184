"""Keyed aggregates over sessions and plan rows, joined back by key.

Pattern: aggregate at the group's grain (map-side partial aggregation keeps
the shuffle small even for a hub holding a tenth of all requests), then
left-join the small result back to the session grain.  The join strategy is
left to adaptive execution: it broadcasts a side whose measured size is under
the threshold and splits skewed partitions of a sort-merge join otherwise.
No window runs over a popular key.

All deviations here are sample deviations (null for one value); the
per-list deviations of ``session_features`` are population deviations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions import geo, temporal
from wayfarer.functions import plans as P
from wayfarer.functions.safe import safe_div
from wayfarer.operators.sessions import TEST_LABEL

MEASURE_COLUMNS = {"dist": "distance", "price": "price", "eta": "eta"}


def with_time_keys(df: DataFrame) -> DataFrame:
    """Adds hour, weekday (Monday 0), day of month, date and hour bucket."""
    ts = F.col("req_time")
    return df.select("*", temporal.hour(ts).alias("hour"), temporal.weekday(ts).alias("weekday"),
                     temporal.day_of_month(ts).alias("day"), F.to_date(ts).alias("req_date"),
                     temporal.hour_bucket(ts).alias("req_hour"))


def sessions_with_plans(sessions: DataFrame) -> DataFrame:
    """Session rows that have at least one parsed plan, with time keys."""
    return with_time_keys(sessions.where(F.size("plan_list") > 0))


def attach_features(base: DataFrame, table: DataFrame, keys: list[str], leave_out: str | None = None) -> DataFrame:
    """``base`` with the columns of a keyed feature table, but for those whose
    names match the pattern ``leave_out``.  A key that the table lacks, or that
    is null, gives nulls.  The rows meet by a hash of the key, and those with a
    null key, which match nothing, lie spread by a hash of the whole row:
    anonymous requests would otherwise all meet in one task."""
    added = [c for c in table.columns if c not in keys and not (leave_out and re.search(leave_out, c))]
    spread = F.when(_not_null(*keys), F.xxhash64(*keys)).otherwise(F.xxhash64(*base.columns))
    keyed = table.select(*keys, *added, F.xxhash64(*keys).alias("_slot"))
    return base.withColumn("_slot", spread).join(keyed, [*keys, "_slot"], "left").select(*base.columns, *added)


def user_session_count(sessions: DataFrame) -> DataFrame:
    """Sessions per user; the anonymous (null pid) row is forced to 0."""
    return (sessions.groupBy("pid").agg(F.count("*").alias("cnt"))
            .select("pid", F.when(F.col("pid").isNull(), F.lit(0)).otherwise(F.col("cnt"))
                    .cast("bigint").alias("sid_count")))


def user_diversity(sessions: DataFrame) -> DataFrame:
    """Per known user: distinct hours, days of month, origins, destinations
    and the ratios hours / days and origins / destinations."""
    s = with_time_keys(sessions.where(F.col("pid").isNotNull()))
    agg = s.groupBy("pid").agg(
        F.count_distinct("hour").alias("pid_nunique_hour"),
        F.count_distinct("day").alias("pid_nunique_day"),
        F.count_distinct("o").alias("pid_nunique_o"),
        F.count_distinct("d").alias("pid_nunique_d"))
    return agg.select("*",
                      safe_div(F.col("pid_nunique_hour"), F.col("pid_nunique_day")).alias("pid_hour_per_day"),
                      safe_div(F.col("pid_nunique_o"), F.col("pid_nunique_d")).alias("pid_o_per_d"))


def od_diversity(sessions: DataFrame, with_clicks: bool = True) -> DataFrame:
    """Per (o, d): distinct days of month, hours, known users and labels seen
    by its origin, its destination and the pair.  Labels include -1 and 0,
    so the click counts leak the label and feature sets leave them out."""
    s = with_time_keys(sessions)
    measures = {"day": F.col("day"), "hour": F.col("hour"), "pid": F.col("pid")}
    if with_clicks:
        measures["click"] = F.col("click_mode")

    def level(keys: list[str], prefix: str) -> DataFrame:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        return s.where(cond).groupBy(*keys).agg(
            *[F.count_distinct(c).alias(f"{prefix}_nunique_{m}") for m, c in measures.items()])

    pairs = s.where(F.col("o").isNotNull() & F.col("d").isNotNull()).select("o", "d").distinct()
    return (pairs.join(level(["o"], "o"), "o", "left")
            .join(level(["d"], "d"), "d", "left")
            .join(level(["o", "d"], "od"), ["o", "d"], "left")
            .select("o", "d", *[f"{p}_nunique_{m}" for p in ("o", "d", "od") for m in measures]))


def time_slot_diversity(sessions: DataFrame) -> DataFrame:
    """Per (hour, weekday): distinct origins, destinations and users, where
    all anonymous sessions together count as one user."""
    s = with_time_keys(sessions)
    return s.groupBy("hour", "weekday").agg(
        F.count_distinct("o").alias("weekday_hour_o_cnt"),
        F.count_distinct("d").alias("weekday_hour_d_cnt"),
        F.count_distinct(F.coalesce(F.col("pid"), F.lit(-1))).alias("weekday_hour_pid_cnt"))


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def od_mode_diversity(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """Distinct offered modes on the session's route, route and hour, and
    route, hour and weekday (over plan rows)."""
    c = with_time_keys(ctx)
    base = sessions_with_plans(sessions)
    out = base
    for keys, name in ((["o", "d"], "od_transport_mode_nunique"),
                       (["o", "d", "hour"], "od_hour_transport_mode_nunique"),
                       (["o", "d", "hour", "weekday"], "od_hour_week_transport_mode_nunique")):
        agg = c.where(_not_null(*keys)).groupBy(*keys).agg(F.count_distinct("transport_mode").alias(name))
        out = out.join(agg, keys, "left")
    return out.select("sid", "od_transport_mode_nunique", "od_hour_transport_mode_nunique",
                      "od_hour_week_transport_mode_nunique")


def od_distance_spread(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """Sample deviation of plan distance on the route in the session's hour,
    and in its hour and weekday."""
    c = with_time_keys(ctx)
    out = sessions_with_plans(sessions)
    for keys, name in ((["o", "d", "hour"], "od_hour_dist_std"),
                       (["o", "d", "hour", "weekday"], "od_hour_week_dist_std")):
        agg = c.where(_not_null(*keys)).groupBy(*keys).agg(F.stddev_samp("distance").alias(name))
        out = out.join(agg, keys, "left")
    return out.select("sid", "od_hour_dist_std", "od_hour_week_dist_std")


def _route_means(ctx: DataFrame) -> DataFrame:
    return (ctx.where(_not_null("o", "d")).groupBy("o", "d")
            .agg(*[F.avg(f).alias(f"od_mean_{m}") for m, f in MEASURE_COLUMNS.items()]))


def _array_sample_stats(values: Column) -> dict[str, Column]:
    """min, max, mean and sample deviation of the non-null doubles of an array."""
    v = F.filter(values, lambda x: x.isNotNull())
    n = F.size(v).cast("double")
    mean = F.try_divide(F.aggregate(v, F.lit(0.0), lambda a, x: a + x), n)
    ss = F.aggregate(v, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return {"min": F.array_min(v), "max": F.array_max(v), "mean": mean,
            "std": F.when(n >= 2, F.sqrt(ss / (n - 1)))}


def relative_plan_distance(sessions: DataFrame, ctx: DataFrame, max_rank: int = 3) -> DataFrame:
    """Distance of each of the first plans relative to the route's mean plan
    distance over all plan rows, with min, max, mean and sample deviation.

    The session's own distances are read from its plan array, so only the
    small per-route table is joined back, once, at the session grain.
    """
    base = sessions_with_plans(sessions).join(_route_means(ctx).select("o", "d", "od_mean_dist"),
                                               ["o", "d"], "left")
    rel = F.transform(F.slice("plan_list", 1, max_rank + 1),
                      lambda p: F.try_divide(p["distance"].cast("double"), F.col("od_mean_dist")))
    stats = _array_sample_stats(rel)
    cols = [F.get(rel, r).alias(f"rel_dist_plan_{r}") for r in range(max_rank + 1)]
    cols += [stats[k].alias(f"rel_dist_{k}") for k in ("min", "max", "mean", "std")]
    return base.select("sid", *cols)


def centroid_distances(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """L1 distance in degrees of each end from the mean centre and from the
    modal centre (per-axis mode, lowest on a tie) of the distinct trip ends.

    Coordinate values are counted first, so no task holds them all; the centres
    are two small rows, one an axis.
    """
    pool = (ctx.select(F.explode(F.array("o", "d")).alias("point")).where(F.col("point").isNotNull())
            .distinct().select(F.posexplode(F.array(geo.longitude(F.col("point")), geo.latitude(F.col("point"))))
                               .alias("axis", "value")))
    counts = pool.where(F.col("value").isNotNull()).groupBy("axis", "value").agg(F.count("*").alias("n"))
    centres = {r["axis"]: (r["mean"], r["mode"]) for r in counts.groupBy("axis").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        (-F.max(F.struct("n", (-F.col("value")).alias("least")))["least"]).alias("mode")).collect()}
    (mean_lng, mode_lng), (mean_lat, mode_lat) = (
        [F.lit(x).cast("double") for x in centres.get(axis, (None, None))] for axis in (0, 1))
    base = sessions_with_plans(sessions)
    cols = []
    for end in ("o", "d"):
        lng, lat = geo.longitude(F.col(end)), geo.latitude(F.col(end))
        cols.append(geo.l1_degrees(lng, lat, mean_lng, mean_lat).alias(f"{end}_main_centroid_mean_dis"))
        cols.append(geo.l1_degrees(lng, lat, mode_lng, mode_lat).alias(f"{end}_main_centroid_mode_dis"))
    return base.select("sid", *cols)


def endpoint_hour_range(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """Earliest and latest request hour seen at the session's origin and at
    its destination."""
    c = with_time_keys(ctx)
    out = sessions_with_plans(sessions)
    for end in ("o", "d"):
        agg = (c.where(F.col(end).isNotNull()).groupBy(end)
               .agg(F.min("hour").alias(f"{end}_hour_min"), F.max("hour").alias(f"{end}_hour_max")))
        out = out.join(agg, end, "left")
    return out.select("sid", "o_hour_min", "o_hour_max", "d_hour_min", "d_hour_max")


def _measure_aggs(prefix: str, stats: tuple[str, ...]) -> list[Column]:
    fn = {"min": F.min, "max": F.max, "mean": F.avg, "std": F.stddev_samp}
    return [fn[s](F.col(f).cast("double")).alias(f"{prefix}_{m}_{s}")
            for m, f in MEASURE_COLUMNS.items() for s in stats]


def period_plan_stats(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """Min, max, mean and sample deviation of distance, price and ETA over the
    plan rows of the session's calendar date and of its clock hour."""
    c = with_time_keys(ctx)
    stats = ("min", "max", "mean", "std")
    daily = c.groupBy("req_date").agg(*_measure_aggs("daily", stats))
    hourly = c.groupBy("req_hour").agg(*_measure_aggs("hourly", stats))
    out = sessions_with_plans(sessions).join(daily, "req_date", "left").join(hourly, "req_hour", "left")
    cols = [f"{p}_{m}_{s}" for p in ("daily", "hourly") for m in MEASURE_COLUMNS for s in stats]
    return out.select("sid", *cols)


def hourly_mode_summary(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """Distinct offered modes in the session's clock hour and the most
    offered one (lowest mode on a tie)."""
    c = with_time_keys(ctx)
    agg = c.groupBy("req_hour").agg(
        F.count_distinct("transport_mode").alias("hourly_mode_nunique"),
        F.mode("transport_mode", True).alias("hourly_mode_mode"))
    return sessions_with_plans(sessions).join(agg, "req_hour", "left").select(
        "sid", "hourly_mode_nunique", "hourly_mode_mode")


def keyed_period_stats(sessions: DataFrame, ctx: DataFrame, key: str) -> DataFrame:
    """Max, mean and sample deviation of the three measures per (date, key)
    and (hour bucket, key).  Sessions with a null key get nulls."""
    c = with_time_keys(ctx).where(F.col(key).isNotNull())
    stats = ("max", "mean", "std")
    daily = c.groupBy("req_date", key).agg(*_measure_aggs(f"daily_{key}", stats))
    hourly = c.groupBy("req_hour", key).agg(*_measure_aggs(f"hourly_{key}", stats))
    out = (sessions_with_plans(sessions).join(daily, ["req_date", key], "left")
           .join(hourly, ["req_hour", key], "left"))
    cols = [f"{p}_{key}_{m}_{s}" for p in ("daily", "hourly") for m in MEASURE_COLUMNS for s in stats]
    return out.select("sid", *cols)


def user_period_stats(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """The same by user.  Anonymous sessions get their nulls without the
    joins, in which those of a day would share one key."""
    known = keyed_period_stats(sessions.where(F.col("pid").isNotNull()), ctx, "pid")
    anonymous = sessions_with_plans(sessions).where(F.col("pid").isNull()).select("sid")
    return known.unionByName(anonymous, allowMissingColumns=True)


def origin_period_stats(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    return keyed_period_stats(sessions, ctx, "o")


def destination_period_stats(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    return keyed_period_stats(sessions, ctx, "d")


def route_habit_ratio(sessions: DataFrame) -> DataFrame:
    """For sessions of known users with plans: distinct first-offered modes
    on the user's route divided by the user's sessions on that route."""
    s = (sessions.where(F.col("pid").isNotNull() & (F.size("plan_list") > 0))
         .select("sid", "o", "d", "pid", P.first_mode(F.col("plan_list")).alias("first_mode")))
    agg = (s.where(_not_null("o", "d")).groupBy("o", "d", "pid")
           .agg((F.count_distinct("first_mode") / F.count("*")).alias("count_ratio")))
    return s.join(agg, ["o", "d", "pid"], "left").select("sid", "count_ratio")


def route_habit_distribution(sessions: DataFrame) -> DataFrame:
    """Histogram over (route, known user) groups of clicked sessions: how
    many groups have a given number of distinct clicked modes and distinct
    first-offered modes."""
    s = (sessions.where((F.col("click_mode") > 0) & F.col("pid").isNotNull()
                        & (F.size("plan_list") > 0) & _not_null("o", "d"))
         .select("o", "d", "pid", "click_mode", P.first_mode(F.col("plan_list")).alias("first_mode")))
    groups = s.groupBy("o", "d", "pid").agg(
        F.count_distinct("click_mode").alias("n_click_modes"),
        F.count_distinct("first_mode").alias("n_first_modes"),
        F.count("*").alias("n_sessions"))
    return groups.groupBy("n_click_modes", "n_first_modes").agg(F.count("*").alias("groups"))


def plan_to_od_ratios(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """The session's mean distance, ETA and price over its plans divided by
    the mean over all plan rows on its route."""
    base = sessions_with_plans(sessions).join(_route_means(ctx), ["o", "d"], "left")
    cols = []
    for m, f in (("dist", "distance"), ("eta", "eta"), ("price", "price")):
        vals = F.filter(F.transform("plan_list", lambda p: p[f].cast("double")), lambda x: x.isNotNull())
        mean = F.try_divide(F.aggregate(vals, F.lit(0.0), lambda a, x: a + x), F.size(vals).cast("double"))
        cols.append(safe_div(mean, F.col(f"od_mean_{m}")).alias(f"{m}_ratio"))
    return base.select("sid", *cols)


def click_distribution(choices: DataFrame) -> DataFrame:
    """Clicks per clicked mode, most frequent first."""
    return (choices.distinct().groupBy("click_mode").agg(F.count("*").alias("clicks"))
            .orderBy(F.col("clicks").desc(), F.col("click_mode").asc()))


def table_profile(tables: dict[str, DataFrame], time_table: str = "trip_choices",
                  time_column: str = "click_time") -> DataFrame:
    """Row and column count of each table; earliest and latest ``time_column``
    on the ``time_table`` row.  One single-row aggregate per table."""
    rows = []
    for name, df in tables.items():
        if name == time_table:
            tmin, tmax = F.min(time_column), F.max(time_column)
        else:
            tmin = tmax = F.lit(None).cast("timestamp_ntz")
        rows.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"),
                           F.lit(len(df.columns)).alias("n_columns"),
                           tmin.alias("min_time"), tmax.alias("max_time")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def plan_count_summary(plan_lists: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the
    number of plans per shown list (0 for null, empty or malformed text).
    The exact percentile keeps one counter per distinct length, so its
    state stays a handful of entries at any scale."""
    n = F.size(P.parse_plan_list(F.col("plans"))).cast("double").alias("n")
    return plan_lists.select(n).agg(
        F.count("*").alias("count"), F.avg("n").alias("mean"), F.stddev_samp("n").alias("std"),
        F.min("n").alias("min"), F.percentile("n", 0.25).alias("p25"),
        F.percentile("n", 0.5).alias("p50"), F.percentile("n", 0.75).alias("p75"),
        F.max("n").alias("max"))


def first_mode_click_rate(sessions: DataFrame) -> DataFrame:
    """Per mode shown first: labelled sessions with at least one plan, how
    many of them clicked that first mode, the share, and the mean distance,
    price and ETA of the first plan.  At most one group per mode, so partial
    aggregation leaves a handful of rows per task before the shuffle."""
    head = F.get(F.col("plan_list"), 0)
    rows = sessions.where((F.col("click_mode") != TEST_LABEL) & (F.size("plan_list") > 0)).select(
        head["transport_mode"].alias("first_mode"), "click_mode", head["distance"].alias("distance"),
        head["price"].alias("price"), head["eta"].alias("eta"))
    hit = F.when(F.col("click_mode") == F.col("first_mode"), 1).otherwise(0)
    return (rows.groupBy("first_mode")
            .agg(F.count("*").alias("sessions"), F.sum(hit).cast("bigint").alias("first_clicked"),
                 F.avg("distance").alias("mean_distance"), F.avg("price").alias("mean_price"),
                 F.avg("eta").alias("mean_eta"))
            .select("first_mode", "sessions", "first_clicked",
                    (F.col("first_clicked") / F.col("sessions")).alias("click_rate"),
                    "mean_distance", "mean_price", "mean_eta"))
