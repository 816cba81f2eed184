"""Truncated SVD and PCA through a distributed Gram matrix.

The Gram matrix X'X has one row and column per feature (terms of a bounded
vocabulary, or the 66 profile attributes), however many rows X has.  It is
summed on the executors with partial aggregation; only that small matrix
reaches the driver, where its eigenvectors give the right singular vectors.
Projections are applied where the rows already are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_components(gram: np.ndarray, k: int, rel_tol: float = 1e-10) -> np.ndarray:
    """Right singular vectors (columns) of the k largest singular values,
    descending.  Each vector's largest-magnitude entry is made positive;
    components past the rank are zero vectors."""
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    out = np.zeros((gram.shape[0], k))
    top = vals[0] if len(vals) else 0.0
    for i in range(min(k, len(vals))):
        if top <= 0 or vals[i] <= top * rel_tol:
            break
        v = vecs[:, i]
        j = int(np.argmax(np.abs(v)))
        out[:, i] = v if v[j] >= 0 else -v
    return out


def sparse_gram(vectors: DataFrame, col: str = "weights", times: str | None = None) -> tuple[list[str], np.ndarray]:
    """X'X of sparse rows ``array<struct<term, weight>>``.  Each row emits
    the products of its own non-zero entries only.  With ``times``, it stands
    for that many equal rows."""
    each = F.col(times).cast("double") if times else F.lit(1.0)
    pairs = (vectors.select(each.alias("n"), F.explode_outer(col).alias("a"), F.col(col).alias("row"))
             .where(F.col("a").isNotNull())
             .select(F.col("a.term").alias("ti"), (F.col("a.weight") * F.col("n")).alias("wi"), F.explode_outer("row").alias("b"))
             .where(F.col("b").isNotNull())
             .select("ti", F.col("b.term").alias("tj"), (F.col("wi") * F.col("b.weight")).alias("w")))
    entries = pairs.groupBy("ti", "tj").agg(F.sum("w").alias("w")).collect()
    terms = sorted({r["ti"] for r in entries})
    idx = {t: i for i, t in enumerate(terms)}
    gram = np.zeros((len(terms), len(terms)))
    for r in entries:
        gram[idx[r["ti"]], idx[r["tj"]]] = r["w"]
    return terms, gram


def sparse_projection(row: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int, comps: np.ndarray) -> pa.Array:
    """Each of ``n`` sparse rows times the components, as one list a row.  The
    entries are given by their row, term and weight; a row without any gives zeros."""
    out = np.zeros((n, comps.shape[1]))
    for i in range(comps.shape[1]):
        out[:, i] = np.bincount(row, weight * comps[term, i], n)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * comps.shape[1], pa.int32()), pa.array(out.ravel()))


def dense_gram(df: DataFrame, cols: list[str]) -> np.ndarray:
    """X'X of dense columns, where nulls count as 0.  Tasks multiply their rows
    a batch at a time and hand on one small matrix each."""
    def products(batches):
        gram = np.zeros((len(cols), len(cols)))
        for batch in batches:
            x = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
            gram += x.T @ x
        i, j = np.indices(gram.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(gram.ravel())], ["i", "j", "w"])

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(products, "i int, j int, w double")
    gram = np.zeros((len(cols), len(cols)))
    for r in parts.groupBy("i", "j").agg(F.sum("w").alias("w")).collect():
        gram[r["i"], r["j"]] = r["w"]
    return gram


def dense_projection(df: DataFrame, keys: list[str], cols: list[str], comps: np.ndarray,
                     prefix: str) -> DataFrame:
    """keys plus ``{prefix}i`` = sum over j of cols[j] x comps[j, i], for
    every component i, summed in column order.

    The values are gathered into one array column first and every component
    is a fold of that array against its constant loadings, so the generated
    code stays the same size whatever the width; a chain of products per
    component would inline width x components terms into one method.  A
    zero loading contributes nothing, even against a null value.
    """
    vec = df.select(*keys, F.array(*[F.col(c).cast("double") for c in cols]).alias("_values"))
    out = []
    for i in range(comps.shape[1]):
        loading = F.array(*[F.lit(float(w)) for w in comps[:, i]])
        terms = F.zip_with("_values", loading,
                           lambda x, w: F.when(w == 0.0, F.lit(0.0)).otherwise(x * w))
        out.append(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t).alias(f"{prefix}{i}"))
    return vec.select(*keys, *out)


def principal_axes_2d(df: DataFrame, x: str, y: str) -> tuple[tuple[float, float], np.ndarray]:
    """Mean and the two principal axes (columns, larger variance first) of
    the points (x, y), from one aggregate row of moments."""
    r = df.agg(F.avg(x), F.avg(y), F.var_samp(x), F.var_samp(y), F.covar_samp(x, y)).first()
    cov = np.array([[r[2] or 0.0, r[4] or 0.0], [r[4] or 0.0, r[3] or 0.0]])
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order]
    for i in range(2):
        j = int(np.argmax(np.abs(axes[:, i])))
        if axes[j, i] < 0:
            axes[:, i] = -axes[:, i]
    return (float(r[0] or 0.0), float(r[1] or 0.0)), axes
