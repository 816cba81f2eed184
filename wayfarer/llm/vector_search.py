"""Exact top-k inner products with norm-bucketed pruning.

Vectors are grouped into buckets by length, and large buckets into blocks.  A
query first meets a small set of seeds; its k-th best score there is one that
the true k-th best can't fall below.  Against a block whose longest vector has
length L, a query q therefore needs a cosine of at least score / (|q| L): above
1 the block is skipped, a high one is tested on a few of the query's largest
coordinates, and a low one only bounds the vectors' length.  What is left is
multiplied out in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

SCALE = 256
BLOCK_VECTORS, SEEDS = 1024, 1024
#: Local cosine threshold from which coordinates prune better than length, and how many are tested.
HIGH_COSINE, FOCUS = 0.7, 4
#: Buckets hold vectors whose lengths differ by at most this factor.
BUCKET_STEP = 1.05


def quantised_vectors(vectors: DataFrame, name: str) -> DataFrame:
    """(row, vec_id, values, norm) of the usable vectors: floor(SCALE * x) for
    each component.  Vectors that are null or hold null, NaN or an infinity
    take no part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, x: a + x * x))
    return stored(vectors.where("embedding is not null").where(finite).select("vec_id", whole.alias("values"))
                  .select(F.monotonically_increasing_id().alias("row"), "vec_id", "values", norm.alias("norm")), name)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """One row for each block: ids, and the matrix as bytes, longest first."""
    bucket = F.floor(F.log(F.greatest("norm", F.lit(1.0))) / float(np.log(BUCKET_STEP)))
    placed = vectors.withColumn("bucket", bucket)
    parts = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["norm", "row"], ascending=[False, True])
        return pd.DataFrame({"rows": [rows["row"].to_numpy().tobytes()], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "matrix": [_matrix(rows["values"], width).tobytes()]})

    return (placed.where("vec_id is not null").join(parts, "bucket").withColumn("part", part).drop("parts")
            .groupBy("bucket", "part").applyInPandas(pack, "rows binary, ids binary, matrix binary"))


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled with zeros."""
    out = np.zeros((len(values), width))
    for row, v in zip(out, values):
        row[:len(v)] = v
    return out


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -score))[:k]


def _candidates(q: np.ndarray, need: float, unit: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rows of a block that may score ``need`` or more against ``q``."""
    size = np.sqrt(q @ q)
    if need <= 0 or size == 0:
        return np.arange(len(length)) if need <= 0 else np.arange(0)
    cosine = need / (size * max(length[0], 1e-300)) - 1e-9
    if cosine > 1:
        return np.arange(0)
    rows = np.arange(np.searchsorted(-length, -need / size * (1 - 1e-9), side="right"))
    if cosine >= HIGH_COSINE:
        for f in np.argsort(-np.abs(q))[:FOCUS]:
            own, p = q[f] / size, unit[rows, f]
            reach = own * p + np.sqrt(np.maximum((1 - own * own) * (1 - p * p), 0))
            rows = rows[reach >= cosine]
    return rows


def _search(k: int, width: int):
    def run(batches):
        for batch in batches:
            for q in batch.itertuples(index=False):
                query, need = np.frombuffer(q.q_matrix).reshape(-1, width), np.frombuffer(q.q_need)
                q_rows, q_ids = np.frombuffer(q.q_rows, np.int64), np.frombuffer(q.q_ids, np.int64)
                block, rows, ids = np.frombuffer(q.matrix).reshape(-1, width), np.frombuffer(q.rows, np.int64), np.frombuffer(q.ids, np.int64)
                length = np.sqrt((block * block).sum(axis=1))
                unit = block / np.maximum(length, 1e-300)[:, None]
                found = []
                for i in range(len(query)):
                    near = _candidates(query[i], need[i], unit, length)
                    near = near[rows[near] != q_rows[i]]
                    score = block[near] @ query[i]
                    near, score = near[score >= need[i]], score[score >= need[i]]
                    best = _best(score, ids[near], k)
                    found.append(pd.DataFrame({"row": q_rows[i], "query_id": q_ids[i], "vec_id": ids[near[best]], "score": score[best].astype(np.int64)}))
                if found:
                    yield pd.concat(found)
    return run


def _with_need(blocks: DataFrame, seeds: pd.DataFrame, k: int, width: int) -> DataFrame:
    """Query blocks with each query's k-th best score among the seeds."""
    seed, own = _matrix(seeds["values"], width), seeds["row"].to_numpy(np.int64)

    def run(batches):
        for batch in batches:
            needs = []
            for q in batch.itertuples(index=False):
                score = np.frombuffer(q.q_matrix).reshape(-1, width) @ seed.T
                score[np.frombuffer(q.q_rows, np.int64)[:, None] == own] = -np.inf
                needs.append((np.sort(score, axis=1)[:, -k] if len(own) >= k else np.full(len(score), -np.inf)).tobytes())
            yield batch.assign(q_need=needs)
    return blocks.mapInPandas(run, "q_rows binary, q_ids binary, q_matrix binary, q_need binary")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``is_query`` holds
    for, the k highest whole-number inner products with all other rows of
    ``vectors`` (vec_id, embedding); ties go to the smaller vec_id.

    Unusable vectors (see quantised_vectors) and rows without vec_id take no
    part.  A repeated row is another row, also for its own copy.  Vectors of
    different dimensions are compared on the dimensions both have.
    """
    usable = quantised_vectors(vectors.where("vec_id is not null"), "vectors")
    width = max(1, usable.agg(F.max(F.size("values"))).first()[0] or 1)
    blocks = stored(_blocks(usable, width), "vector-blocks").withColumn("block", F.monotonically_increasing_id())
    blocks = stored(blocks, "numbered-blocks")
    seeds = usable.orderBy(F.xxhash64("row")).limit(SEEDS).select("row", "values").toPandas()
    asked = _blocks(usable.where(is_query), width).toDF("q_rows", "q_ids", "q_matrix")
    asked = stored(_with_need(asked, seeds, k, width), "queries")
    every = F.broadcast(blocks.select("block")) if blocks.count() <= 1 << 20 else blocks.select("block")
    pairs = asked.crossJoin(every).repartition("block").join(blocks, "block")
    found = pairs.mapInPandas(_search(k, width), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
