"""Per-session features: narrow projections with no shuffle.

Every function takes the session table (with ``plan_list`` where plan
features are involved) and returns ``sid`` plus its feature columns, so the
results can be joined by key or, more cheaply, the column dictionaries can be
selected together in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions import geo, temporal
from wayfarer.functions import plans as P
from wayfarer.functions.safe import flag, safe_div


def coordinate_columns() -> dict[str, Column]:
    """o1, o2, d1, d2: longitude and latitude of origin and destination."""
    return {
        "o1": geo.longitude(F.col("o")), "o2": geo.latitude(F.col("o")),
        "d1": geo.longitude(F.col("d")), "d2": geo.latitude(F.col("d")),
    }


def valued_plan_columns() -> dict[str, Column]:
    """The plans that have a distance, price and ETA.  Jobs that need both
    statistics and extreme modes store them as columns of these names first."""
    return {f"valued_{short}": P.valued_plans(F.col("plan_list"), field) for short, field in P.MEASURES.items()}


def plan_stat_columns(valued: dict[str, Column] | None = None) -> dict[str, Column]:
    """{max,min,mean,std}_{dist,price,eta} over the plan list (population
    deviation, missing price as 0, -1 for no plans)."""
    out = {}
    for short, field in P.MEASURES.items():
        values = valued[f"valued_{short}"]["v"] if valued else P.measure_values(F.col("plan_list"), field)
        stats = P.list_stats(values)
        for k in ("max", "min", "mean", "std"):
            out[f"{k}_{short}"] = stats[k]
    return out


def extreme_mode_columns(valued: dict[str, Column] | None = None) -> dict[str, Column]:
    out = {}
    valued = valued or valued_plan_columns()
    for short in P.MEASURES:
        out[f"max_{short}_mode"] = P.extreme_mode(F.col("plan_list"), valued[f"valued_{short}"], largest=True)
        out[f"min_{short}_mode"] = P.extreme_mode(F.col("plan_list"), valued[f"valued_{short}"], largest=False)
    out["first_mode"] = P.first_mode(F.col("plan_list"))
    return out


def _project(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.select("sid", *[c.alias(n) for n, c in cols.items()])


def parse_coordinates(sessions: DataFrame) -> DataFrame:
    return _project(sessions, coordinate_columns())


def grid_cells(sessions: DataFrame) -> DataFrame:
    """0.01-degree cells: 100 x coordinate, truncated toward zero in double
    precision (so 40.05 gives 4004)."""
    return _project(sessions, {f"{k}_cell": (F.lit(100.0) * v).cast("int")
                               for k, v in coordinate_columns().items()})


def time_part_columns() -> dict[str, Column]:
    ts = F.col("req_time")
    return {"weekday": temporal.weekday(ts), "day": temporal.day_of_month(ts),
            "hour": temporal.hour(ts)}


def time_parts(sessions: DataFrame) -> DataFrame:
    """weekday (Monday 0), day of the month (months collide) and hour."""
    return _project(sessions, time_part_columns())


def time_buckets(sessions: DataFrame) -> DataFrame:
    ts = F.col("req_time")
    return _project(sessions, {"req_date": F.to_date(ts), "req_hour": temporal.hour_bucket(ts),
                               "req_minute": temporal.minute_of_day(ts)})


def daypart(sessions: DataFrame) -> DataFrame:
    return _project(sessions, {"daypart": temporal.daypart(F.col("req_time"))})


def plan_mode_flags(sessions: DataFrame) -> DataFrame:
    return _project(sessions, P.mode_flags(F.col("plan_list")))


def plan_stats(sessions: DataFrame) -> DataFrame:
    return _project(sessions, plan_stat_columns())


def plan_extreme_modes(sessions: DataFrame) -> DataFrame:
    return _project(sessions, extreme_mode_columns())


def mode_sequence_text(sessions: DataFrame) -> DataFrame:
    return _project(sessions, {"mode_text": P.mode_text(F.col("plan_list"))})


def ratio_columns(stats: dict[str, Column], coords: dict[str, Column]) -> dict[str, Column]:
    """Ratios of the plan means and of origin to destination coordinates.
    The -1 sentinels of sessions without plans take part (giving 1)."""
    return {
        "dist_per_eta": safe_div(stats["mean_dist"], stats["mean_eta"]),
        "price_per_dist": safe_div(stats["mean_price"], stats["mean_dist"]),
        "price_per_eta": safe_div(stats["mean_price"], stats["mean_eta"]),
        "o1_per_d1": safe_div(coords["o1"], coords["d1"]),
        "o2_per_d2": safe_div(coords["o2"], coords["d2"]),
    }


def trip_ratios(sessions: DataFrame) -> DataFrame:
    return _project(sessions, ratio_columns(plan_stat_columns(), coordinate_columns()))


def fly_columns(stats: dict[str, Column], coords: dict[str, Column]) -> dict[str, Column]:
    """Straight-line distance in degrees and its ratios to the plan means."""
    fly = F.sqrt(F.pow(coords["d1"] - coords["o1"], 2) + F.pow(coords["d2"] - coords["o2"], 2))
    return {
        "fly_dist": fly,
        "fly_dist_per_dist": safe_div(fly, stats["mean_dist"]),
        "fly_dist_per_eta": safe_div(fly, stats["mean_eta"]),
        "price_per_fly_dist": safe_div(stats["mean_price"], fly),
    }


def fly_distance(sessions: DataFrame) -> DataFrame:
    return _project(sessions, fly_columns(plan_stat_columns(), coordinate_columns()))


def shape_columns(coords: dict[str, Column]) -> dict[str, Column]:
    """Equality flags of the two ends and a simple shape of the points.

    ``o1_minus_o2`` is a point's longitude minus its own latitude (in
    absolute value); the area and ratio are built from those two spans.
    """
    o1, o2, d1, d2 = coords["o1"], coords["o2"], coords["d1"], coords["d2"]
    all_known = o1.isNotNull() & o2.isNotNull() & d1.isNotNull() & d2.isNotNull()
    eq1, eq2 = flag(o1 == d1), flag(o2 == d2)
    om, dm = F.abs(o1 - o2), F.abs(d1 - d2)
    cols = {"o1_eq_d1": eq1, "o2_eq_d2": eq2, "o_eq_d": eq1 * eq2,
            "o1_minus_o2": om, "d1_minus_d2": dm, "od_area": om * dm,
            "od_ratio": safe_div(om, dm)}
    return {k: F.when(all_known, v) for k, v in cols.items()}


def od_shape(sessions: DataFrame) -> DataFrame:
    return _project(sessions, shape_columns(coordinate_columns()))


def agreement_columns(modes: dict[str, Column]) -> dict[str, Column]:
    first = modes["first_mode"]
    same = lambda other: F.coalesce((first == modes[other]).cast("int"), F.lit(0))
    return {"first_is_shortest": same("min_dist_mode"), "first_is_fastest": same("min_eta_mode"),
            "first_is_cheapest": same("min_price_mode")}


def first_mode_agreement(sessions: DataFrame) -> DataFrame:
    return _project(sessions, agreement_columns(extreme_mode_columns()))


def geometry_columns(coords: dict[str, Column], swap_axes: bool = False) -> dict[str, Column]:
    """Great-circle distance, city-block distance (km) and bearing.

    Points are longitude first; ``swap_axes`` reads the first coordinate as
    latitude instead, as some older feature files did.
    """
    lng1, lat1, lng2, lat2 = coords["o1"], coords["o2"], coords["d1"], coords["d2"]
    if swap_axes:
        lng1, lat1, lng2, lat2 = lat1, lng1, lat2, lng2
    return {"od_haversine_dist": geo.haversine_km(lng1, lat1, lng2, lat2),
            "od_manhattan_dist": geo.city_block_km(lng1, lat1, lng2, lat2),
            "od_bearing": geo.bearing_degrees(lng1, lat1, lng2, lat2)}


def trip_haversine(sessions: DataFrame) -> DataFrame:
    return _project(sessions, {"od_haversine_dist": geometry_columns(coordinate_columns())["od_haversine_dist"]})


def trip_manhattan_km(sessions: DataFrame) -> DataFrame:
    return _project(sessions, {"od_manhattan_dist": geometry_columns(coordinate_columns())["od_manhattan_dist"]})


def trip_bearing(sessions: DataFrame) -> DataFrame:
    return _project(sessions, {"od_bearing": geometry_columns(coordinate_columns())["od_bearing"]})


def trip_manhattan_degrees(sessions: DataFrame) -> DataFrame:
    c = coordinate_columns()
    return _project(sessions, {"od_manhattan_distance": geo.l1_degrees(c["o1"], c["o2"], c["d1"], c["d2"])})


def first_plan(plan_rows: DataFrame) -> DataFrame:
    """The first displayed plan of each session.  Plan rows are unnested with
    their positions, so rank 0 is the first plan and no window is needed."""
    return plan_rows.where(F.col("planid") == 0)


def plan_mode_codes(sessions: DataFrame, ranks: int = 7) -> DataFrame:
    """Mode shown at each rank 0..ranks-1 (null past the end of the list),
    for sessions with at least one plan.  Read straight off the array, so
    there is no pivot and no shuffle."""
    modes = F.transform(F.col("plan_list"), lambda p: p["transport_mode"])
    return (sessions.where(F.size("plan_list") > 0)
            .select("sid", *[F.get(modes, r).alias(f"plan_code_{r}") for r in range(ranks)]))
