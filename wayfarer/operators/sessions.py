"""Sessions and plan rows: the two grains every other job builds on.

A session is one route request.  Train and test requests are stacked so that
features are fitted over both splits; exact repeat rows are removed by key.
Each dedup is an aggregation on ``sid`` and leaves its output hash-partitioned
by ``sid``, so the joins that follow line up without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.plans import parse_plan_list
from wayfarer.schemas import ANONYMOUS_PID, PROFILE_COLUMNS
from wayfarer.sources.tables import TripLogs

# Label of a test session, and of a training session with no click.
TEST_LABEL = -1
NO_CLICK_LABEL = 0


def stack_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union-all by name with an ``is_test`` flag."""
    return (train.withColumn("is_test", F.lit(False))
            .unionByName(test.withColumn("is_test", F.lit(True))))


def distinct_queries(logs: TripLogs) -> DataFrame:
    """One row per request: sid, pid, req_time, o, d, is_test."""
    return stack_splits(logs.queries_train, logs.queries_test).dropDuplicates(["sid"])


def distinct_plan_lists(logs: TripLogs) -> DataFrame:
    """One row per sid of the plan tables: sid, plans (JSON text)."""
    return (logs.plans_train.unionByName(logs.plans_test)
            .select("sid", "plans").dropDuplicates(["sid"]))


def distinct_choices(logs: TripLogs) -> DataFrame:
    return logs.choices.select("sid", "click_mode").dropDuplicates(["sid"])


def build_sessions(logs: TripLogs) -> DataFrame:
    """One labelled row per session, train and test stacked.

    ``click_mode`` is the clicked mode, 0 for a training session without a
    click and -1 for a test session.  ``plans`` is the shown list's text, null
    when none was shown.  Plan lists of unknown sessions are dropped.
    """
    queries = distinct_queries(logs)
    plans = distinct_plan_lists(logs)
    clicks = distinct_choices(logs)
    joined = (queries.join(plans, "sid", "left")
              .join(clicks.withColumnRenamed("click_mode", "clicked"), "sid", "left"))
    label = (F.when(F.col("is_test"), F.lit(TEST_LABEL))
             .otherwise(F.coalesce(F.col("clicked"), F.lit(NO_CLICK_LABEL))))
    return joined.select("sid", "pid", "req_time", "o", "d", "is_test", "plans",
                         label.cast("int").alias("click_mode"))


def with_plan_list(sessions: DataFrame) -> DataFrame:
    """Adds ``plan_list``, the parsed plan array (empty when there are none)."""
    return sessions.withColumn("plan_list", parse_plan_list(F.col("plans")))


def session_plans(logs: TripLogs) -> DataFrame:
    """Sessions with their parsed plan list, the input of per-session features."""
    return with_plan_list(build_sessions(logs))


def _explode(df: DataFrame, plans: Column, keep: list[str]) -> DataFrame:
    # The outer form with an explicit null filter: plain posexplode would make
    # the optimizer add a size() filter that parses the JSON a second time.
    return (df.select(*keep, F.posexplode_outer(plans).alias("planid", "p"))
            .where(F.col("planid").isNotNull())
            .select(*keep[:1], F.col("planid").cast("int").alias("planid"),
                    F.col("p.distance").alias("distance"), F.col("p.price").alias("price"),
                    F.col("p.eta").alias("eta"), F.col("p.transport_mode").alias("transport_mode"),
                    *keep[1:]))


def explode_plans(logs: TripLogs) -> DataFrame:
    """One row per offered plan: sid, planid (display rank from 0), distance,
    price, eta, transport_mode.  Sessions with no parsable plans give no rows;
    plan lists without a request are kept."""
    return _explode(distinct_plan_lists(logs), parse_plan_list(F.col("plans")), ["sid"])


def plan_context(sessions: DataFrame) -> DataFrame:
    """Plan rows carrying their session's pid, o, d and req_time.

    Unnested from the session table itself, so no join back is needed: plan
    lists without a request never enter it and sessions without plans give
    no rows.  Longer lists weigh more in aggregates over these rows.
    """
    return _explode(sessions, F.col("plan_list"), ["sid", "pid", "o", "d", "req_time"])


def labelled_plan_context(sessions: DataFrame) -> DataFrame:
    """Plan rows with pid, o, d, req_time and the session's label."""
    return _explode(sessions, F.col("plan_list"), ["sid", "pid", "o", "d", "req_time", "click_mode"])


def filter_cohort(ctx: DataFrame, labelled: bool = True, known_user: bool = True,
                  max_planid: int | None = 3) -> DataFrame:
    """Keep labelled training rows, rows of known users and ranks up to
    ``max_planid``; each condition can be switched off."""
    cond = F.lit(True)
    if labelled:
        cond = cond & (F.col("click_mode") != TEST_LABEL)
    if known_user:
        cond = cond & F.col("pid").isNotNull()
    if max_planid is not None:
        cond = cond & (F.col("planid") <= max_planid)
    return ctx.filter(cond)


def profiles_with_default(profiles: DataFrame) -> DataFrame:
    """Profiles in long form (pid, attribute, value), deduplicated by pid,
    plus an all-zero default profile under pid -1 for anonymous users."""
    wide = profiles.dropDuplicates(["pid"])
    default = wide.sparkSession.range(1).select(
        F.lit(ANONYMOUS_PID).cast("bigint").alias("pid"),
        *[F.lit(0.0).alias(c) for c in PROFILE_COLUMNS])
    stacked = wide.unionByName(default)
    entries = F.array(*[F.struct(F.lit(i).alias("attribute"), F.col(c).alias("value"))
                        for i, c in enumerate(PROFILE_COLUMNS)])
    return (stacked.select("pid", F.inline(entries))
            .select("pid", F.col("attribute").cast("int"), F.col("value").cast("double")))


def distinct_od_pairs(sessions: DataFrame) -> DataFrame:
    """Distinct directed (o, d) pairs with the number of sessions on each."""
    return (sessions.where(F.col("o").isNotNull() & F.col("d").isNotNull())
            .groupBy("o", "d").agg(F.count("*").alias("n_sessions")))


def endpoint_pool(sessions: DataFrame, distinct: bool = False) -> DataFrame:
    """Origins and destinations in one ``point`` column.

    With ``distinct`` the pool holds each point once with ``n_ends``, its
    number of occurrences as a trip end; otherwise it keeps every end.
    """
    pool = (sessions.select(F.explode(F.array("o", "d")).alias("point"))
            .where(F.col("point").isNotNull()))
    if distinct:
        return pool.groupBy("point").agg(F.count("*").alias("n_ends"))
    return pool


def split_train_test(features: DataFrame, label: str = "click_mode") -> DataFrame:
    """Mark training rows (label != -1) and drop non-feature ids except sid."""
    cols = [c for c in features.columns if c not in ("sid", "pid", label, "is_test")]
    return features.select("sid", (F.col(label) != TEST_LABEL).alias("is_train"), label, *cols)
