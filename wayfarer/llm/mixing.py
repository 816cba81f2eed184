"""Mix sources to token targets by entropy balancing.

Every document gets a rate, the expected number of copies in the mix.  Among
all rates that meet each source's token target, wanted are those closest, in
relative entropy over tokens, to taking everything once, while the mix keeps
the corpus's profile of document lengths where it can.  The convex dual has a
multiplier for each source and each length class; a document's rate is the
exponential of the two, at most CAP.  Newton steps run on token sums by source
and class.  Rates are then rounded to whole copies by a hash.  Where that misses
a source's target, the documents closest to the next whole copy are rounded the
other way, as many as it takes, and single documents make up for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

#: A document is taken at most so many times.
CAP = 3
STEPS_A_ROUND, ROUNDS, TOLERANCE = 4, 12, 1e-4
#: How firmly the length profile is held against the sources' targets.
PROFILE = 0.2
#: Classes of closeness to the next whole copy: they bring a source within one class of its target.
CLASSES = 1024
#: Single documents of each source, length class and direction that may then make up for the rest.
SLOTS = 8
#: Turns by this share of a circle spread any number of equal rows evenly.
GOLDEN = (5 ** 0.5 - 1) / 2


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cyclic_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  A target ends at CAP times its source's size; what
    is over goes to the others by weight.  Sorted by size for each weight, the
    capped sources come first, so one running sum finds the common level."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - CAP * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= CAP * F.col("source_size"), F.col("level"))
    common = F.coalesce(F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    return level.withColumn("common", common).select(
        "source", "source_size", F.least(CAP * F.col("source_size").cast("double"), F.col("common") * F.col("weight")).alias("target"))


def _newton_step(cells: DataFrame, by: str, multiplier: str, target: Column, hold: float) -> DataFrame:
    """One step for all multipliers of a kind: their classes share no document,
    so the Hessian is diagonal.  ``hold`` draws a multiplier back to 0."""
    own = Window.partitionBy(by)
    rate = F.exp(F.col("for_source") + F.col("for_length"))
    taken = F.sum(F.col("tokens") * F.least(rate, F.lit(float(CAP)))).over(own)
    free = F.sum(F.when(rate < CAP, F.col("tokens") * rate).otherwise(0)).over(own)
    pull = hold * F.sum("tokens").over(own)
    step = (target - taken - pull * F.col(multiplier)) / F.greatest(free + pull, F.lit(1e-3) * F.sum("tokens").over(own), F.lit(1e-9))
    return cells.withColumn(multiplier, F.col(multiplier) + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step)))


def balanced_rates(cells: DataFrame) -> DataFrame:
    """``cells`` (source, length, tokens, target of the source) with each
    cell's rate."""
    cells = cells.withColumns({"for_source": F.lit(0.0), "for_length": F.lit(0.0)})
    profile = F.sum("tokens").over(Window.partitionBy("length"))
    rate = F.least(F.exp(F.col("for_source") + F.col("for_length")), F.lit(float(CAP)))
    for _ in range(ROUNDS):
        for _ in range(STEPS_A_ROUND):
            cells = _newton_step(cells, "length", "for_length", profile, PROFILE)
            cells = _newton_step(cells, "source", "for_source", F.col("target"), 0.0)
        cells = stored(cells, "rates")
        gap = cells.groupBy("source").agg((F.sum(F.col("tokens") * rate) - F.first("target")).alias("gap"), F.first("target").alias("target"))
        if (gap.agg(F.max(F.abs("gap") / (F.col("target") + 1))).first()[0] or 0) < TOLERANCE:
            break
    return cells.withColumn("rate", rate)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``nth``, the number of earlier rows of the same mark.

    Rows are numbered inside their part of the table, after a count of each
    part, so a row that makes up much of the table never meets in one task."""
    rows = rows.withColumn("part", F.shiftright("row", 33))
    every = Window.partitionBy("mark")
    earlier = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    repeated = stored(rows.groupBy("mark", "part").agg(F.count("*").alias("n")).select(
        "mark", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(every).alias("equal")).where("equal > 1"), "repeated")
    within = F.row_number().over(Window.partitionBy("mark", "part").orderBy("row")) - 1
    again = rows.join(repeated, ["mark", "part"]).withColumn("nth", F.col("before") + within).drop("before", "equal")
    return rows.join(repeated, ["mark", "part"], "left_anti").withColumn("nth", F.lit(0).cast("long")).unionByName(again).drop("part")


def _turned(rounded: DataFrame) -> DataFrame:
    """``rounded`` with the rounding of its closest calls turned, class by class,
    while that doesn't overshoot the source's target."""
    gaps = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")).withColumnRenamed("source", "of")
    more = F.col("gap") > 0
    can = F.when(more, F.col("copies") < CAP).otherwise(F.col("copies") > 0)
    near = F.floor(F.when(more, 1 - F.col("over")).otherwise(F.col("over")) * CLASSES)
    calls = rounded.join(gaps, F.col("source").eqNullSafe(F.col("of"))).withColumn("near", F.when(can, near))
    so_far = Window.partitionBy("of").orderBy("near")
    last = (calls.where("near is not null").groupBy("of", "near").agg(F.sum("size").alias("tokens"), F.first("gap").alias("gap"))
            .withColumn("moved", F.sum("tokens").over(so_far)).where("moved <= abs(gap)")
            .groupBy("of").agg(F.max("near").alias("last")).withColumnRenamed("of", "by"))
    change = F.when(F.col("near") <= F.col("last"), F.when(more, 1).otherwise(-1)).otherwise(0)
    return calls.join(last, F.col("of").eqNullSafe(F.col("by")), "left").select(
        *[c for c in rounded.columns if c not in ("copies", "over")], (F.col("copies") + change).alias("copies"))


def _made_up(rounded: DataFrame) -> DataFrame:
    """(row, change) that bring each source's copies close to its target.

    A few documents of every length class stand ready to be taken once more or
    once less; from the longest down, each is used if that narrows the gap."""
    gap = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    slot = F.pmod(F.xxhash64("mark"), F.lit(SLOTS))
    ready = rounded.where("size > 0").withColumn("slot", slot).groupBy("source", "length", "slot").agg(
        F.min(F.when(F.col("copies") < CAP, F.struct("size", "mark", "row", F.lit(1).alias("change")))).alias("more"),
        F.min(F.when(F.col("copies") > 0, F.struct("size", "mark", "row", F.lit(-1).alias("change")))).alias("less"))
    pool = ready.select("source", F.explode(F.array("more", "less")).alias("one")).where("one is not null")
    start = F.struct(F.col("gap").alias("gap"), F.expr("array_repeat(struct(0L as row, 0 as change), 0)").alias("used"))

    def use(state, one):
        after = state["gap"] - one["size"] * one["change"]
        used = F.concat(state["used"], F.array(F.struct(one["row"].alias("row"), one["change"].alias("change"))))
        return F.when(F.abs(after) < F.abs(state["gap"]), F.struct(after.alias("gap"), used.alias("used"))).otherwise(state)

    by_source = pool.groupBy("source").agg(F.sort_array(F.collect_list("one"), asc=False).alias("pool"))
    chosen = by_source.join(gap, by_source["source"].eqNullSafe(gap["source"])).select(F.inline(F.aggregate("pool", start, use)["used"]))
    return chosen.groupBy("row").agg(F.sum("change").alias("change"))


def mixed(docs: DataFrame, size: Column, source: Column, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(doc, size, source_size, target, copies) for every row of ``docs``; doc
    is the row itself as a struct.

    A null source is a source of its own.  Documents of size 0 add nothing and
    may be taken or not.  Repeated rows share their copies evenly.  The result
    depends on the rows alone, so runs agree.
    """
    row = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), source.alias("source"))
    length = F.length(F.bin("size"))
    mark = F.xxhash64("doc.doc_id", "size", "source")
    sized = stored(row.select("*", length.alias("length"), mark.alias("mark"), F.monotonically_increasing_id().alias("row")), "sized")
    cells = sized.groupBy("source", "length").agg(F.sum("size").alias("tokens"))
    targets = stored(cyclic_targets(cells.groupBy("source").agg(F.sum("tokens").alias("source_size")), weights), "targets")
    named = targets.withColumnRenamed("source", "of")
    cells = stored(cells.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "cells")
    rates = balanced_rates(cells).select(F.col("source").alias("of"), F.col("length").alias("long"), "source_size", "target", "rate")
    spread = (F.shiftrightunsigned("mark", 11) / float(1 << 53) + F.col("nth") * GOLDEN) % 1
    rounded = (_numbered(sized.drop("doc")).join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("long")))
               .withColumn("exact", F.col("rate") + spread)
               .select("row", "mark", "source", "length", "size", "source_size", "target",
                       F.least(F.floor("exact"), F.lit(CAP)).alias("copies"), (F.col("exact") % 1).alias("over")))
    rounded = stored(_turned(stored(rounded, "rounded")), "turned")
    final = rounded.join(stored(_made_up(rounded), "made-up"), "row", "left").select(
        "row", "source_size", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).cast("int").alias("copies"))
    return sized.select("row", "doc", "size").join(final, "row").drop("row")
