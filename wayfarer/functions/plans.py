"""Column expressions over a session's plan list.

A plan list arrives as JSON text.  It is parsed once into an
``array<struct<distance, price, eta, transport_mode>>`` column and every
per-session plan feature is a higher-order function over that array, so the
work stays inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.schemas import MODES, PLAN_ELEMENT_JSON

PLAN_FIELDS = ("distance", "price", "eta", "transport_mode")
# Short names used in feature columns for the three plan measures.
MEASURES = {"dist": "distance", "price": "price", "eta": "eta"}


def _whole_array(text: Column, element: str) -> Column:
    """The elements of a text that is one JSON array, else null.  The text is
    read as a field of an object: alone, a bare object would count as a list, and
    text after the array would be overlooked."""
    return F.from_json(F.concat(F.lit('{"list":'), text, F.lit("}")), f"list array<{element}>")["list"]


def is_plan_list(text: Column) -> Column:
    """Whether a text is one whole JSON array, perhaps an empty one."""
    return _whole_array(text, "string").isNotNull()


def parse_plan_list(text: Column) -> Column:
    """Plan list of a JSON text as an array of typed structs.

    Null, empty or malformed text gives an empty array, and so does anything
    but one whole JSON array, such as a bare object or text after the array.  Fields are parsed as
    text first, so quoted numbers still count; a field that is missing or not
    an integer is null, and so is an empty price.
    """
    raw = _whole_array(text, PLAN_ELEMENT_JSON)
    typed = F.transform(
        raw,
        lambda p: F.struct(
            p["distance"].try_cast("bigint").alias("distance"),
            p["price"].try_cast("bigint").alias("price"),
            p["eta"].try_cast("bigint").alias("eta"),
            p["transport_mode"].try_cast("int").alias("transport_mode"),
        ),
    )
    return F.coalesce(typed, F.array().cast(
        "array<struct<distance:bigint,price:bigint,eta:bigint,transport_mode:int>>"))


def measure_values(plans: Column, field: str) -> Column:
    """The field of every plan as doubles; a missing price counts as 0,
    other missing values are left out."""
    if field == "price":
        return F.transform(plans, lambda p: F.coalesce(p["price"], F.lit(0)).cast("double"))
    return F.filter(F.transform(plans, lambda p: p[field].cast("double")),
                    lambda v: v.isNotNull())


def valued_plans(plans: Column, field: str) -> Column:
    """Every plan with a value of ``field`` as (v, i, m): the value as a double
    as in ``measure_values``, the plan's place in the list and its mode."""
    keyed = F.transform(
        plans,
        lambda p, i: F.struct(
            (F.coalesce(p[field], F.lit(0)) if field == "price" else p[field])
            .cast("double").alias("v"),
            i.alias("i"),
            p["transport_mode"].alias("m"),
        ),
    )
    return F.filter(keyed, lambda s: s["v"].isNotNull())


def list_stats(values: Column) -> dict[str, Column]:
    """max, min, mean and population deviation of a double array; -1 for an
    empty array."""
    n = F.size(values).cast("double")
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    mean = total / n
    # The mean is handed in as an element, or it would be taken anew for every value.
    sq = F.get(F.transform(F.array(mean), lambda m: F.aggregate(
        values, F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m))), 0)
    empty = F.size(values) == 0
    out = {
        "max": F.array_max(values),
        "min": F.array_min(values),
        "mean": mean,
        "std": F.sqrt(sq / n),
    }
    return {k: F.when(empty, F.lit(-1.0)).otherwise(v) for k, v in out.items()}


def mode_flags(plans: Column) -> dict[str, Column]:
    """mode_feas_0 (no plans) and mode_feas_m for every mode offered."""
    modes = plans["transport_mode"]
    flags = {"mode_feas_0": (F.size(plans) == 0).cast("int")}
    for m in MODES:
        flags[f"mode_feas_{m}"] = F.coalesce(F.array_contains(modes, m).cast("int"), F.lit(0))
    return flags


def extreme_mode(plans: Column, valued: Column, largest: bool) -> Column:
    """Mode of the plan with the largest or smallest value among ``valued``,
    the list's ``valued_plans``.

    Ties: the largest takes the latest plan in display order, the smallest
    the earliest.  An empty list gives -1.
    """
    pick = F.array_max(valued) if largest else F.array_min(valued)
    return F.when(F.size(plans) == 0, F.lit(-1)).otherwise(pick["m"])


def first_mode(plans: Column) -> Column:
    """Mode of the first plan; 0 for an empty list."""
    return F.when(F.size(plans) == 0, F.lit(0)).otherwise(F.get(plans, 0)["transport_mode"])


def mode_text(plans: Column) -> Column:
    """``"word_2 word_5 ..."`` in display order; ``"word_null"`` for no plans."""
    words = F.transform(plans, lambda p: F.concat(F.lit("word_"), p["transport_mode"].cast("string")))
    return F.when(F.size(plans) == 0, F.lit("word_null")).otherwise(F.array_join(words, " "))
