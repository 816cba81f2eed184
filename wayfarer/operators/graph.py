"""The trip graph: points are vertices, each request joins its two ends.

The local clustering coefficient needs the triangles through every vertex.
Edges are oriented from the endpoint of lower (degree, id) to the higher one,
which bounds every vertex's out-neighbour set by sqrt(2m) even for a hub that
touches a tenth of all trips, so that every triangle is a < b < c.

Vertices are dealt into p parts.  The triangles whose corners lie in parts i, j
and k are counted together, from the edges between these parts alone: each edge
travels 3p times, as two numbers, and no set of neighbours travels at all.  p
grows with the root of the edges, which keeps what one task holds the same.

Routes and degrees are read several times; they are written once to the shared
folder, so the session dedup behind them runs once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.plans.storage import written

#: Edges that one task shall hold, and paths a - b, a - c that it looks at together.
TASK_EDGES, PATHS = 500_000, 4_000_000


def trip_edges(sessions: DataFrame) -> DataFrame:
    """Distinct undirected edges (u < v) of the trip graph, self-loops left out."""
    return (sessions.where(F.col("o").isNotNull() & F.col("d").isNotNull() & (F.col("o") != F.col("d")))
            .select(F.least("o", "d").alias("u"), F.greatest("o", "d").alias("v")).distinct())


def trip_vertices(sessions: DataFrame) -> DataFrame:
    return (sessions.select(F.explode(F.array("o", "d")).alias("od"))
            .where(F.col("od").isNotNull()).distinct())


def _closed_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """Triangles by corner among the edges of one cell: ``side`` 0 leads from the
    first to the second corner, 1 from the first to the third, 2 from the second
    to the third."""
    ids, codes = np.unique(edges[["a", "b"]].to_numpy(), return_inverse=True)
    codes, side, n = codes.reshape(-1, 2).astype(np.int64), edges["side"].to_numpy(), len(ids)
    (a, b), (first, third), closing = (codes[side == s].T for s in range(3))
    closing = np.sort(closing[0] * n + closing[1])
    order = np.argsort(first, kind="stable")
    third, starts = third[order], np.searchsorted(first[order], np.arange(n + 1))
    count = np.diff(starts)[a]
    total = np.zeros(n, np.int64)
    ends = np.cumsum(count)
    cuts = np.unique(np.searchsorted(ends, np.arange(PATHS, ends[-1], PATHS))) if len(closing) and len(ends) else []
    for now in np.split(np.arange(len(a)), cuts) if len(closing) else []:
        path = np.repeat(now, count[now])
        place = np.arange(len(path)) - np.repeat(np.cumsum(count[now]) - count[now], count[now])
        c = third[starts[a[path]] + place]
        wanted = b[path] * n + c
        hit = closing[np.minimum(np.searchsorted(closing, wanted), len(closing) - 1)] == wanted
        for corner in (a[path[hit]], b[path[hit]], c[hit]):
            total += np.bincount(corner, minlength=n)
    return pd.DataFrame({"id": ids[total > 0], "t": total[total > 0]})


def triangle_counts(oriented: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """(id, tri): the triangles through each vertex that has any, for distinct
    edges (a, b) that all follow one order of the vertices."""
    parts = math.ceil(math.sqrt(3 * oriented.count() / task_edges)) or 1
    part = lambda v: F.pmod(F.xxhash64(v), F.lit(parts)).cast("int")
    pa, pb, every = part("a"), part("b"), F.sequence(F.lit(0), F.lit(parts - 1))
    cells = F.concat(
        F.transform(every, lambda x: F.struct(F.lit(0).alias("side"), pa.alias("i"), pb.alias("j"), x.alias("k"))),
        F.transform(every, lambda x: F.struct(F.lit(1).alias("side"), pa.alias("i"), x.alias("j"), pb.alias("k"))),
        F.transform(every, lambda x: F.struct(F.lit(2).alias("side"), x.alias("i"), pa.alias("j"), pb.alias("k"))))
    found = oriented.select("a", "b", F.inline(cells)).groupBy("i", "j", "k").applyInPandas(_closed_paths, "id bigint, t bigint")
    return found.groupBy("id").agg(F.sum("t").alias("tri"))


def clustering_coefficient(sessions: DataFrame) -> DataFrame:
    """Per point: 2 x triangles / (degree x (degree - 1)); 0 below degree 2."""
    routes = written(sessions.select("o", "d").distinct(), "routes")
    edges = written(trip_edges(routes), "trip_edges")
    ends = edges.select(F.col("u").alias("x")).unionAll(edges.select(F.col("v").alias("x")))
    degree = written(ends.groupBy("x").agg(F.count("*").alias("deg")).withColumn("id", F.monotonically_increasing_id()), "trip_degrees")
    u, v = (degree.select(F.col("x").alias(e), F.struct("deg", "id").alias(f"{e}_rank")) for e in ("u", "v"))
    oriented = edges.join(u, "u").join(v, "v").select(
        F.least("u_rank", "v_rank")["id"].alias("a"), F.greatest("u_rank", "v_rank")["id"].alias("b"))
    coeff = F.when(F.col("deg") >= 2,
                   2.0 * F.coalesce(F.col("tri"), F.lit(0)) / (F.col("deg") * (F.col("deg") - 1)))
    return (trip_vertices(routes)
            .join(degree.withColumnRenamed("x", "od"), "od", "left")
            .join(triangle_counts(written(oriented, "oriented_edges")), "id", "left")
            .select("od", F.coalesce(coeff, F.lit(0.0)).cast("double").alias("cluster")))


def attach_node_features(sessions: DataFrame, nodes: DataFrame, value: str = "cluster",
                         node_key: str = "od") -> DataFrame:
    """Give each session the node value of its origin and of its destination
    (``o_{value}``, ``d_{value}``); null for a null or unknown point."""
    o = nodes.select(F.col(node_key).alias("o"), F.col(value).alias(f"o_{value}"))
    d = nodes.select(F.col(node_key).alias("d"), F.col(value).alias(f"d_{value}"))
    return sessions.select("sid", "o", "d").join(o, "o", "left").join(d, "d", "left").select(
        "sid", f"o_{value}", f"d_{value}")
