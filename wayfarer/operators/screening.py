"""Log rows that the feature jobs can't use or would count twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions import geo
from wayfarer.functions.plans import is_plan_list


def request_checks() -> dict[str, Column]:
    """Problems of a request row, each with its condition."""
    return {"bad_origin": geo.longitude(F.col("o")).isNull(),
            "bad_destination": geo.longitude(F.col("d")).isNull()}


def plan_checks() -> dict[str, Column]:
    return {"bad_plans": ~is_plan_list(F.col("plans"))}


def screened(rows: DataFrame, checks: dict[str, Column], requests: DataFrame | None = None) -> DataFrame:
    """The rows that have a problem, unchanged, with ``problems`` (their names)
    and ``n_rows``, the number of rows with that sid.

    Besides ``checks``, a sid on several rows is "repeated", and with
    ``requests`` (sid), a sid that isn't among them has "no_request".
    """
    by_sid = rows.groupBy(F.col("sid").alias("same_sid")).agg(F.count("*").alias("n_rows"))
    checks = checks | {"repeated": F.col("n_rows") > 1}
    if requests is not None:
        known = requests.select(F.col("sid").alias("same_sid")).distinct().withColumn("requested", F.lit(True))
        by_sid = by_sid.join(known, "same_sid", "left")
        checks = checks | {"no_request": F.col("requested").isNull()}
    problems = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return (rows.join(by_sid, F.col("sid").eqNullSafe(F.col("same_sid")))
            .select(*rows.columns, problems.alias("problems"), "n_rows").where(F.size("problems") > 0))


def problem_report(quarantined: DataFrame, table_name: str) -> DataFrame:
    """One row per sid and problem of a table's quarantined rows."""
    return (quarantined.select("sid", F.explode("problems").alias("problem"), "n_rows")
            .groupBy("sid", "problem").agg(F.max("n_rows").alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), "sid", "problem", "n_rows"))
