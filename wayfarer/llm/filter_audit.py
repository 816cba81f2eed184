"""How quality filters overlap: what each removes alone, and after others.

Every document's failures are found once.  Each part of the corpus (a source,
say) then keeps, for each filter, a posting list: the sorted numbers of the
documents that fail it, cut into ranges that fit a task.  Whatever an order of
filters removes follows from unions and differences of these lists, range by
range; the sizes add up over ranges.  So no order is ever run on the texts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored, with_groups

SPACES = " \t\n\v\f\r"
SIZES = ("docs", "failing", "gone", "removed", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """Named conditions under which a text fails, from the text alone: few
    words (A), few distinct words (B), many capitals (C), symbols (D)."""
    words = F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    n_words = F.when(F.btrim(text, F.lit(SPACES)) == "", 0).otherwise(F.size(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    return {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * n_words,
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def with_copies(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (doc_id, digest, ...) with the flag ``name``: a smaller doc_id
    has the same digest.  Rows without an id are neither copies nor originals."""
    shared = rows.groupBy("digest").agg(F.min("doc_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    return (with_groups(rows, "digest", stored(shared, "shared-texts"))
            .withColumn(name, F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False))).drop("original", "digest"))


def _lists(filters: str):
    """Posting lists of each batch's parts; rows come sorted by part and number."""
    names = [*filters, "good", "toxic"]

    def run(batches):
        for batch in batches:
            part = batch.column("part").dictionary_encode()
            codes, number = part.indices.to_numpy(), batch.column("number").to_numpy()
            flags = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
            cuts = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
            spans = list(zip(cuts[:-1], cuts[1:]))
            columns = [pa.array([part.dictionary[codes[a]].as_py() for a, _ in spans], pa.string()),
                       pa.array([int(b - a) for a, b in spans], pa.int64())]
            columns += [pa.array([number[a:b][f[a:b]] for a, b in spans], pa.list_(pa.int64())) for f in flags]
            yield pa.RecordBatch.from_arrays(columns, ["part", "docs", *names])
    return run


def posting_lists(rows: DataFrame, filters: str) -> DataFrame:
    """(part, docs, a list for each filter, good, toxic): one row for each part
    and range of numbers; a range is what an Arrow batch holds of the part."""
    lists = ", ".join(f"{n} array<long>" for n in [*filters, "good", "toxic"])
    ranges = rows.repartitionByRange("part", "number").sortWithinPartitions("part", "number")
    return ranges.mapInArrow(_lists(filters), f"part string, docs long, {lists}")


def minus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted list ``a`` without the sorted list ``b``.  The shorter one's
    numbers gallop through the longer, so a long list is never walked for a short one."""
    if not len(a) or not len(b):
        return a
    if len(a) <= len(b):
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        return a[b[at] != a]
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    return np.delete(a, at[a[at] == b])


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted numbers in either of two sorted lists."""
    short, long = sorted((a, b), key=len)
    new = minus(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def _overlaps(filters: str):
    """The sizes for each filter and each set of others that ran before it."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                lists = [batch.column(f)[row].values.to_numpy() for f in filters]
                good, toxic = (batch.column(n)[row].values.to_numpy() for n in ("good", "toxic"))
                gone = [np.empty(0, np.int64)]
                for before in range(1, 1 << len(filters)):
                    last = before.bit_length() - 1
                    gone.append(union(gone[before - (1 << last)], lists[last]))
                found = []
                for i, failing in enumerate(lists):
                    for before in range(1 << len(filters)):
                        if not before >> i & 1:
                            removed = minus(failing, gone[before])
                            lost = [len(removed) - len(minus(removed, marked)) for marked in (good, toxic)]
                            found.append((i, before, batch.column("docs")[row].as_py(), len(failing), len(gone[before]), len(removed), *lost))
                columns = [pa.array([batch.column("part")[row].as_py()] * len(found), pa.string())]
                columns += [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter", "before", *SIZES])
    return run


def interactions(postings: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters and step of the order."""
    fields = ", ".join(f"{n} long" for n in ("filter", "before", *SIZES))
    cells = (postings.mapInArrow(_overlaps(filters), f"part string, {fields}")
             .groupBy("part", "filter", "before").agg(*[F.sum(n).alias(n) for n in SIZES]))
    others = len(filters) - 1
    orders_with = F.lit(0)
    for n in range(others + 1):
        orders_with = F.when(F.bit_count("before") == n, factorial(n) * factorial(others - n)).otherwise(orders_with)
    own = Window.partitionBy("part", "filter")
    cells = cells.withColumns({"unique_fails": F.max(F.when(F.bit_count("before") == others, F.col("removed"))).over(own),
                               "shapley": F.sum(orders_with * F.col("removed")).over(own)})
    steps = []
    for order in permutations(range(len(filters))):
        for step, i in enumerate(order):
            steps.append(("".join(filters[j] for j in order), step + 1, i, sum(1 << j for j in order[:step])))
    steps = postings.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    return cells.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("docs") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The interactions of the filters of ``text_filters`` and of exact copies
    (E) in each ``part`` of ``docs`` (doc_id, text).

    For each step of each order: ``kept`` after it, ``removed`` by it, failing
    but removed earlier (``redundant``), failing this filter only
    (``unique_fails``), removed here though ``labels`` call them good
    (quality 1) or as toxic (toxic 1), and the filter's removals summed over
    all orders (``shapley``).  A null text counts as empty, a null part as the
    empty one.  Every row counts as a document, repeated ones too.  Of several
    labels for an id any is enough.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.monotonically_increasing_id().alias("number"), *[c.alias(n) for n, c in text_filters(text).items()])
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or(F.expr("quality <=> 1")).alias("good"), F.bool_or(F.expr("toxic <=> 1")).alias("toxic"))
    marked = with_copies(stored(rows, "failures"), "E").join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return interactions(stored(posting_lists(marked, "ABCDE"), "postings"), "ABCDE")
