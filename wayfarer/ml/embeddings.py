"""Fitted per-session features: SVD of mode TF-IDF and of user profiles,
PCA and k-means of trip end points, and dense label codes.

Each has a fit step that reads a bounded summary (a Gram matrix, a 2x2
covariance, cluster centres, a sorted label list) and a transform step that
is a plain column expression or a keyed join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions import geo
from wayfarer.ml import decomposition as D
from wayfarer.ml import text
from wayfarer.plans.storage import written
from wayfarer.schemas import PROFILE_COLUMNS


@dataclass(frozen=True)
class ModeSvd:
    """What a projection of mode sequences needs: the terms' inverse document
    frequencies and their loadings on each component (terms x components)."""

    idf: dict[str, float]
    terms: list[str]
    components: np.ndarray


def fit_mode_svd(df: DataFrame, text_col: str = "mode_text", k: int = 10) -> ModeSvd:
    """The top-k right singular vectors of the (uncentred) matrix of TF-IDF
    rows.  Equal texts give equal rows: each is taken apart once and weighs as
    often as it occurs.  Fitting reads the IDF table and the Gram matrix, both
    bounded by the vocabulary."""
    texts = df.groupBy(text_col).agg(F.count("*").alias("_times"))
    counted = written(text.with_term_counts(texts, F.col(text_col), "_counts").select("_times", "_counts"), "mode_terms")
    idf = text.fit_idf(counted, "_counts", "_times")
    weighted = text.with_tfidf(counted, idf, "_counts", "_weights")
    terms, gram = D.sparse_gram(weighted, "_weights", "_times")
    return ModeSvd(idf, terms, D.top_components(gram, k))


def with_mode_svd(df: DataFrame, fitted: ModeSvd, text_col: str = "mode_text", prefix: str = "svd_mode_") -> DataFrame:
    """Adds ``{prefix}0..k-1``: each row's TF-IDF vector of ``text_col`` projected
    onto the fitted components, for a batch of rows at a time."""
    place, k = {t: i for i, t in enumerate(fitted.terms)}, fitted.components.shape[1]
    terms = sorted(fitted.idf)
    idf = np.array([fitted.idf[t] for t in terms])
    loadings = np.array([fitted.components[place[t]] if t in place else np.zeros(k) for t in terms]).reshape(-1, k)

    def projected(texts: pa.Array) -> pa.Array:
        return D.sparse_projection(*text.batch_weights(texts, terms, idf), len(texts), loadings)

    staged = text.with_terms(df, F.col(text_col), "_terms")
    staged = staged.withColumn("_projected", F.arrow_udf(projected, "array<double>")("_terms"))
    return staged.select(*df.columns, *[F.get("_projected", i).alias(f"{prefix}{i}") for i in range(k)])


def mode_svd(docs: DataFrame, k: int = 10, text_col: str = "mode_text") -> DataFrame:
    """sid and svd_mode_0..k-1 of each session's mode sequence."""
    docs = docs.select("sid", text_col)
    return with_mode_svd(docs, fit_mode_svd(docs, text_col, k), text_col).drop(text_col)


def fit_profile_svd(profiles: DataFrame, k: int = 20):
    """Components of the distinct profiles (an all-zero default row adds
    nothing to X'X, so it does not change them)."""
    distinct = profiles.dropDuplicates(["pid"])
    return D.top_components(D.dense_gram(distinct, PROFILE_COLUMNS), k)


def profile_svd(sessions: DataFrame, profiles: DataFrame, k: int = 20) -> DataFrame:
    """svd_fea_0..k-1 of each session's user profile.  Anonymous sessions get
    zeros; a known user without a profile gets nulls.  Anonymous sessions are
    kept out of the join on pid, where they would form one hot key."""
    comps = fit_profile_svd(profiles, k)
    proj = D.dense_projection(profiles.dropDuplicates(["pid"]), ["pid"], PROFILE_COLUMNS, comps,
                              "svd_fea_")
    names = [f"svd_fea_{i}" for i in range(k)]
    known = sessions.where(F.col("pid").isNotNull()).select("sid", "pid").join(proj, "pid", "left")
    anonymous = sessions.where(F.col("pid").isNull()).select("sid", *[F.lit(0.0).alias(n) for n in names])
    return known.select("sid", *names).unionByName(anonymous)


def coordinate_pca(sessions: DataFrame) -> DataFrame:
    """sid and the columns of ``pca_columns``."""
    return sessions.select("sid", *pca_columns(sessions))


def pca_columns(sessions: DataFrame) -> list[Column]:
    """{o,d}_coord_pca{0,1}, expressions over ``o`` and ``d``: both ends
    projected on the two principal axes of all trip ends of ``sessions``
    (repeats kept, centred on their mean)."""
    pool = sessions.select(F.explode(F.array("o", "d")).alias("p")).select(
        geo.longitude(F.col("p")).alias("x"), geo.latitude(F.col("p")).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    (mx, my), axes = D.principal_axes_2d(pool, "x", "y")
    cols = []
    for end in ("o", "d"):
        x, y = geo.longitude(F.col(end)) - mx, geo.latitude(F.col(end)) - my
        for i in range(2):
            cols.append((x * float(axes[0, i]) + y * float(axes[1, i])).alias(f"{end}_coord_pca{i}"))
    return cols


def point_clusters(sessions: DataFrame, k: int = 50, seed: int = 2019) -> DataFrame:
    """point, cluster: k-means over all trip ends (repeats kept, so busy points
    weigh more), with the model applied once per distinct point."""
    ends = sessions.select(F.explode(F.array("o", "d")).alias("point")).where(F.col("point").isNotNull())
    pts = ends.select("point", geo.longitude(F.col("point")).alias("x"),
                      geo.latitude(F.col("point")).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec.transform(pts))
    distinct = pts.groupBy("point").agg(F.first("x").alias("x"), F.first("y").alias("y"))
    return model.transform(vec.transform(distinct)).select("point", "cluster")


def end_clusters(clusters: DataFrame, end: str) -> DataFrame:
    """``clusters`` keyed by ``end`` (o or d), as {end}_coord_cluster."""
    return clusters.select(F.col("point").alias(end), F.col("cluster").alias(f"{end}_coord_cluster"))


def coordinate_clusters(sessions: DataFrame, k: int = 50, seed: int = 2019) -> DataFrame:
    """Each session's ends tagged with their cluster: {o,d}_coord_cluster."""
    labels = point_clusters(sessions, k, seed)
    return (sessions.select("sid", "o", "d").join(end_clusters(labels, "o"), "o", "left").join(end_clusters(labels, "d"), "d", "left")
            .select("sid", "o_coord_cluster", "d_coord_cluster"))


def _codes(df: DataFrame, col: str) -> DataFrame:
    """(col, code): the place of each distinct non-null value in sorted order.
    Values are dealt in sorted ranges, stored, and numbered range by range."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranges = written(distinct.repartitionByRange(col).withColumn("range", F.spark_partition_id()), f"labels/{col}")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(col)) - 1
    return ranges.withColumn("place", place).join(starts, "range").select(
        col, (F.col("start") + F.col("place")).cast("int").alias(f"{col}_code"))


def label_encode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Dense integer codes in ascending sorted order of the distinct
    non-null values of each column (``{col}_code``); null stays null."""
    out = df
    for c in cols:
        out = out.join(_codes(df, c), c, "left")
    return out.select(*df.columns, *[f"{c}_code" for c in cols])
