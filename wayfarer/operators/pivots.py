"""Pivots over a fixed domain of modes and ranks.

Pivot domains are fixed (modes 1..11, ranks 0..6), so output schemas do not
depend on the data and no extra job is run to discover pivot values.
Per-session pivots are computed from the session's own plan array with
higher-order functions: no shuffle at all.  Group pivots use conditional
aggregates in a single ``groupBy``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfarer.operators.aggregates import _not_null, sessions_with_plans, with_time_keys
from wayfarer.schemas import MODES, RANKS

MEASURES = (("dist", "distance"), ("price", "price"), ("eta", "eta"))


def od_mode_counts(sessions: DataFrame, ctx: DataFrame, modes=MODES) -> DataFrame:
    """Offered plans per mode from the session's origin, to its destination
    and on its pair, as 33 columns; 0 for an absent mode and null when the
    group has no plan rows at all."""
    out = sessions.select("sid", "o", "d")
    cols = []
    for keys, prefix in ((["o"], "o"), (["d"], "d"), (["o", "d"], "od")):
        names = [f"{prefix}_mode_{m}_cnt" for m in modes]
        agg = ctx.where(_not_null(*keys)).groupBy(*keys).agg(
            *[F.count_if(F.col("transport_mode") == m).alias(n) for m, n in zip(modes, names)])
        out = out.join(agg, keys, "left")
        cols += names
    return out.select("sid", *cols)


def _plans_by_mode(modes) -> list[Column]:
    """The plans of each mode in ``plan_list``."""
    return [F.filter("plan_list", lambda p: p["transport_mode"] == m) for m in modes]


def _mode_means(offered: list[Column], field: str) -> list[Column]:
    """Mean of ``field`` over the plans of each mode; null if none."""
    out = []
    for plans in offered:
        vals = F.filter(F.transform(plans, lambda p: p[field].cast("double")), lambda x: x.isNotNull())
        out.append(F.try_divide(F.aggregate(vals, F.lit(0.0), lambda a, x: a + x),
                                F.size(vals).cast("double")))
    return out


def mode_means(plan_lists: DataFrame, modes=MODES) -> DataFrame:
    """sid plus ``{measure}_mean_mode_{m}``: mean of each measure over the
    session's plans of mode m (nulls ignored; null when the mode is absent).
    Computed once in its own projection so the pair columns built on top of
    it reuse the means instead of re-deriving them per pair.  Each mode's plans
    are picked once for all measures, and a mode without plans is left at that."""
    offered = plan_lists.select("sid", *[c.alias(f"plans_{m}") for m, c in zip(modes, _plans_by_mode(modes))])
    means = mode_mean_columns(modes, [F.col(f"plans_{m}") for m in modes])
    cols = []
    for short, _ in MEASURES:
        for m in modes:
            name = f"{short}_mean_mode_{m}"
            cols.append(F.when(F.size(f"plans_{m}") > 0, means[name]).alias(name))
    return offered.select("sid", *cols)


def mode_mean_columns(modes=MODES, offered: list[Column] | None = None) -> dict[str, Column]:
    """The columns of ``mode_means`` as expressions over ``plan_list``, or over
    ``offered``, the plans of each mode."""
    offered = offered or _plans_by_mode(modes)
    return {f"{short}_mean_mode_{m}": c for short, field in MEASURES
            for m, c in zip(modes, _mode_means(offered, field))}


def mode_pair_columns(op: str, modes=MODES) -> list[Column]:
    """Wide pair columns over ``mode_means``: ``{measure}_mode_{x}_over_{y}``
    for ratios and ``{measure}_mode_{x}_minus_{y}`` for differences."""
    word = "over" if op == "ratio" else "minus"
    cols = []
    for short, _ in MEASURES:
        for x, y in combinations(modes, 2):
            a, b = F.col(f"{short}_mean_mode_{x}"), F.col(f"{short}_mean_mode_{y}")
            val = F.try_divide(a, b) if op == "ratio" else a - b
            cols.append(val.alias(f"{short}_mode_{x}_{word}_{y}"))
    return cols


def _mode_pairs(plan_lists: DataFrame, op: str, modes=MODES) -> DataFrame:
    """One row per session with plans and mode pair x < y.  The pairs are a
    constant list that says where their means stand; written out pair by pair,
    the generated code would be too long for the JVM to compile."""
    means = mode_means(plan_lists.where(F.size("plan_list") > 0), modes)
    by_measure = means.select("sid", *[F.array(*[F.col(f"{short}_mean_mode_{m}") for m in modes]).alias(short)
                                       for short, _ in MEASURES])
    pairs = F.array(*[F.struct(F.lit(x).alias("mode_x"), F.lit(y).alias("mode_y"), F.lit(i).alias("i"), F.lit(j).alias("j"))
                      for (i, x), (j, y) in combinations(enumerate(modes), 2)])
    values = []
    for short, _ in MEASURES:
        a, b = F.get(F.col(short), F.col("i")), F.get(F.col(short), F.col("j"))
        values.append((F.try_divide(a, b) if op == "ratio" else a - b).alias(f"{short}_{op}"))
    return by_measure.select("*", F.inline(pairs)).select("sid", "mode_x", "mode_y", *values)


def mode_pair_ratios(plan_lists: DataFrame, modes=MODES) -> DataFrame:
    """Per session and mode pair x < y: ratio of the mean distance, price and
    ETA of mode x to that of mode y (55 rows per session)."""
    return _mode_pairs(plan_lists, "ratio", modes)


def mode_pair_differences(plan_lists: DataFrame, modes=MODES) -> DataFrame:
    """Per session and mode pair x < y: mean at x minus mean at y."""
    return _mode_pairs(plan_lists, "diff", modes)


def rank_pair_features(plan_lists: DataFrame, ranks=RANKS) -> DataFrame:
    """Per session and rank pair x < y: ratio and difference of distance,
    price and ETA between the plans shown at those ranks (21 rows)."""
    pairs = []
    for x, y in combinations(ranks, 2):
        fields = [F.lit(x).alias("rank_x"), F.lit(y).alias("rank_y")]
        for short, field in MEASURES:
            a = F.get(F.col("plan_list"), x)[field].cast("double")
            b = F.get(F.col("plan_list"), y)[field].cast("double")
            fields += [F.try_divide(a, b).alias(f"{short}_ratio"), (a - b).alias(f"{short}_diff")]
        pairs.append(F.struct(*fields))
    return (plan_lists.where(F.size("plan_list") > 0)
            .select("sid", F.inline_outer(F.array(*pairs))))


def mode_distance_spread(sessions: DataFrame, ctx: DataFrame, modes=MODES) -> DataFrame:
    """Sample deviation of plan distance per mode on the session's route,
    hour and weekday, and on its route and hour: 22 columns."""
    c = with_time_keys(ctx)
    out = sessions_with_plans(sessions)
    cols = []
    for keys, prefix in ((["o", "d", "hour", "weekday"], "od_hour_weekday"), (["o", "d", "hour"], "od_hour")):
        names = [f"{prefix}_mode_{m}_dist_std" for m in modes]
        agg = c.where(_not_null(*keys)).groupBy(*keys).agg(
            *[F.stddev_samp(F.when(F.col("transport_mode") == m, F.col("distance").cast("double"))).alias(n)
              for m, n in zip(modes, names)])
        out = out.join(agg, keys, "left")
        cols += names
    return out.select("sid", *cols)


def endpoint_peak_hours(sessions: DataFrame, ctx: DataFrame) -> DataFrame:
    """The two busiest request hours (by plan rows) at the session's origin
    and destination, ties to the lower hour, and their difference.  The
    second falls back to the first when only one hour occurs.  The ranking
    window runs over the per-(point, hour) counts, at most 24 rows per point."""
    c = with_time_keys(ctx)
    out = sessions_with_plans(sessions)
    cols = []
    for end in ("o", "d"):
        counts = c.where(F.col(end).isNotNull()).groupBy(end, "hour").agg(F.count("*").alias("n"))
        w = Window.partitionBy(end).orderBy(F.col("n").desc(), F.col("hour").asc())
        top = (counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 2)
               .groupBy(end).agg(F.max(F.when(F.col("r") == 1, F.col("hour"))).alias("m1"),
                                 F.max(F.when(F.col("r") == 2, F.col("hour"))).alias("m2")))
        top = top.select(end, F.col("m1").alias(f"{end}_hour_mode1"),
                         F.coalesce("m2", "m1").alias(f"{end}_hour_mode2"),
                         (F.col("m1") - F.coalesce("m2", "m1")).alias(f"{end}_hour_mode_diff"))
        out = out.join(top, end, "left")
        cols += [f"{end}_hour_mode1", f"{end}_hour_mode2", f"{end}_hour_mode_diff"]
    return out.select("sid", *cols)
