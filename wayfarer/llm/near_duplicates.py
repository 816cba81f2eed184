"""Near-duplicate documents: HyperMinHash sketches, banding and exact checks.

1. Every whole text becomes its set of distinct word shingles.  Documents with
   the same set form one class at once; only one set per class goes on.
2. A set's HyperMinHash sketch has 128 buckets, each holding the exponent
   (leading zeros) and ten mantissa bits of its least hash.  Bands of five
   registers put similar sets into common buckets; classes that share buckets,
   directly or through others, form a cluster.
3. Inside a cluster the sketches' collision-corrected Jaccard estimate picks
   pairs, and the full shingle sets confirm them.  Large clusters are compared
   in blocks of bounded size, never as one group: first each block with a few
   pivots of the cluster, which links nearly everything, then what is still
   apart with the rest.
4. Confirmed links give components; the smallest doc_id names each.

A pair at similarity 0.85 misses all 25 bands with a chance below one in a
million, at 0.8 of one in twenty thousand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.shingles import BASE, mix, shingle_set
from wayfarer.llm.tables import stored

BUCKETS, ROWS, BANDS, MANTISSA = 128, 5, 25, 10
#: Hashes a set should spread over the buckets, so that none stays empty.
SPREAD = 2000
#: Rows and bytes of text that one comparison holds at a time, and the pivots added to each.
BLOCK_ROWS, BLOCK_BYTES, PIVOTS = 64, 16 << 20, 8
#: Rows on each side when two blocks of a large cluster meet.
SIDE_ROWS = 128
#: Shares a cluster's rows are dealt in when they learn their cluster's plan.
SHARES = 64
REST = np.uint64((1 << 46) - 1)
EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)


def _placed(h: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
    """bucket (7 bits), turn (11 bits), remaining hash (46 bits)."""
    return (h >> np.uint64(57) << np.uint64(57)) | np.asarray(turn, np.uint64) << np.uint64(46) | (h >> np.uint64(11) & REST)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a sorted set: exponent and mantissa of
    each bucket's least hash.  A small set is hashed again, turn by turn; a
    bucket takes the first turn that fills it, so two sets agree on a register
    with their Jaccard similarity as chance, whatever their sizes."""
    placed = _placed(shingles, 0)
    if len(shingles) < SPREAD:
        turns = np.arange(1, -(-SPREAD // len(shingles)) + 1, dtype=np.uint64)
        again = mix(shingles[:, None] + turns * np.uint64(BASE))
        placed = np.sort(np.append(placed, _placed(again, turns).ravel()))
    at = np.searchsorted(placed, EDGES)
    least = placed[np.minimum(at, len(placed) - 1)]
    full = (least >> np.uint64(57)) == np.arange(BUCKETS, dtype=np.uint64)
    mantissa, exponent = np.frexp((least & REST).astype(np.float64) + 1)
    packed = (exponent.astype(np.uint16) << MANTISSA) | ((mantissa - 0.5) * (2 << MANTISSA)).astype(np.uint16)
    return np.where(full, packed, np.uint16(0xFFFF))


def band_keys(regs: np.ndarray) -> np.ndarray:
    h = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in regs[:ROWS * BANDS].reshape(BANDS, ROWS).T:
        h = h * np.uint64(BASE) + column
    return mix(h).view(np.int64)


def estimated_jaccard(matches: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, without the
    equalities that chance gives sets of n and m elements: a register cell is
    on average 0.72 / 2**MANTISSA of its value wide."""
    chance = 0.72 / (1 << MANTISSA) * n * m / (n + m) ** 2.0
    return (matches / BUCKETS - chance) / (1 - chance)


def _sketches(width: int):
    def run(batches):
        for batch in batches:
            keys, counts, bands = [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else None, width)
                counts.append(len(s))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                bands.append(band_keys(registers(s)) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])
    return run


def _linked(width: int, percent: int, parts: bool):
    """Links of one block that join what was still apart, at most one a row:
    between the rows themselves or between the parts they belong to."""
    doubt = 4.5 * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = [shingle_set(t, width) for t in rows["text"]]
        regs, sizes = np.array([registers(s) for s in sets]), np.array([len(s) for s in sets])
        above = {r: r for r in rows["root"]}
        node, root, links = list(rows["node"]), list(rows["root"]), []
        part = rows["root"].to_numpy()

        def top(x):
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        for i in range(len(sets) - 1):
            rest = slice(i + 1, None)
            near = estimated_jaccard((regs[rest] == regs[i]).sum(axis=1), sizes[rest], sizes[i])
            fits = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
            for j in np.flatnonzero(fits & (part[rest] != part[i]) & (near >= percent / 100 - doubt)) + i + 1:
                a, b = top(root[i]), top(root[j])
                if a != b:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        above[a] = b
                        links.append((root[i], root[j]) if parts else (node[i], node[j]))
        return pd.DataFrame(links, columns=["a", "b"])
    return run


def _with_plan(members: DataFrame, plan: DataFrame, how: str) -> DataFrame:
    """``members`` with the ``plan`` of their cluster.  Joined by share as well,
    a large cluster neither meets in one task here nor stays in one for the
    comparison of its blocks."""
    shares = plan.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(SHARES)).cast("int")
    return members.withColumn("share", share).join(shares, ["cluster", "share"], how).drop("share")


def _compare(blocks: DataFrame, width: int, percent: int, parts: bool = False) -> DataFrame:
    rows = blocks.select("cluster", "block", "node", "root", "text")
    return rows.groupBy("cluster", "block").applyInPandas(_linked(width, percent, parts), "a long, b long")


def _first_blocks(members: DataFrame) -> DataFrame:
    """Members by random block; a few pivots of the cluster join every block."""
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), "members") < PIVOTS
    spots = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return members.withColumn("root", F.col("node")).withColumn("block", F.explode(spots.cast("array<string>")))


def _further_blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of blocks for clusters that are in several parts: what lies
    outside the cluster's largest part meets everything; the largest part,
    which is linked already, doesn't meet itself."""
    parts = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = parts.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("bytes"))
    cut = lambda n, size: F.ceil(F.greatest(n / SIDE_ROWS, size / (BLOCK_BYTES // 2))).cast("int")
    plan = (sizes.groupBy("cluster").agg(F.max_by("root", "n").alias("main"), F.max("n").alias("main_n"), F.max_by("bytes", "n").alias("main_bytes"),
                                         F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.count("*").alias("parts"))
            .where("parts > 1")
            .select("cluster", "main", cut(F.col("main_n"), F.col("main_bytes")).alias("inner"),
                    cut(F.col("n") - F.col("main_n"), F.col("bytes") - F.col("main_bytes")).alias("outer")))
    row = _with_plan(parts, plan, "inner").withColumn("within", F.col("root") == F.col("main"))
    spot = F.pmod(F.xxhash64("node", F.lit(2)), F.when(F.col("within"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    row = row.withColumn("own", spot + F.when(F.col("within"), F.col("outer")).otherwise(0))
    last = F.when(F.col("within"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (row.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("block", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other"))))


def _members(text: DataFrame, clusters: DataFrame) -> DataFrame:
    """The text of one document for every clustered set, with the number of
    blocks its cluster needs."""
    wanted = clusters.select("node", F.col("root").alias("cluster"), "carrier.*").withColumnRenamed("doc_id", "of")
    found = stored(text.join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("of")))
                   .select("cluster", "node", "text"), "members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.length("text")) / BLOCK_BYTES)).cast("int")
    plan = found.groupBy("cluster").agg(F.count("*").alias("members"), blocks.alias("blocks")).where("blocks > 1")
    return _with_plan(found, plan, "left").fillna(1, ["members", "blocks"])


def _named(sketched: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketched.join(grouped.join(names, "root").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), a row per row of ``docs``.

    Documents are linked when ``100 * common >= percent * union`` over their
    sets of distinct ``width``-word shingles (ASCII capitals lowered, words cut
    at ASCII white space; a shorter text is one shingle).  component_id is the
    smallest doc_id a document reaches through links; kept marks the document
    that bears it.  A null, empty or blank text has no shingles and is linked
    with nothing.  Repeated rows share a component.  A null doc_id never names
    a component that has another id.  Other columns of ``docs`` are not read.
    """
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("text_key", F.xxhash64("text"))
    sketched = stored(text.mapInArrow(
        _sketches(width), "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = stored(sketched.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("carrier"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    bands = classes.select("node", F.explode("bands").alias("band"))
    centres = bands.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(bands.join(centres, "band").select(F.col("node").alias("a"), "b"))
    members = _members(text, clusters.join(classes.select("node", "carrier"), "node"))
    roots = stored(connected_components(_compare(_first_blocks(members), width, percent)), "roots")
    more = connected_components(_compare(_further_blocks(members.where("blocks > 1"), roots), width, percent, parts=True))
    joined = roots.join(more.toDF("part", "top"), F.col("root") == F.col("part"), "left").select("node", F.coalesce("top", "root").alias("root"))
    alone = more.toDF("node", "root").join(roots, "node", "left_anti")
    return _named(sketched, classes.select("set_key", "node", "doc_id"), joined.union(alone))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest
    doc_id.  Rows without doc_id are told apart by their text and give way to
    rows that have one; of repeated rows one stays."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    key = F.coalesce(F.col("doc_id").cast("long"), by_text, F.lit((1 << 63) - 1))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), width, percent)
    kept = stored(groups.where("kept").select(F.col("doc_id").alias("kept_id")).distinct(), "kept")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), F.xxhash64("text").alias("text_key"))
    return rows.join(kept, F.col("key") == F.col("kept_id")).dropDuplicates(["key", "text_key"]).select("row.*")
