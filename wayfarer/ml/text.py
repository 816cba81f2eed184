"""TF-IDF of each session's offered-mode word sequence.

Terms are unigrams and bigrams of the sequence.  Counting a document's terms
happens inside its own row; only document frequencies are aggregated, and the
resulting IDF table has one row per term of a vocabulary bounded by the
number of modes, so it is read once and applied as a map literal.

Intermediate arrays (tokens, terms, counts) are separate projections: an
array referenced inside a lambda is then read as a column instead of being
re-derived for every element.  Arrays are unnested with the ``_outer``
generators plus a null filter; the plain ones make the optimizer infer a
``size(array) > 0`` filter that inlines and recomputes the whole chain.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest vocabulary applied as an in-row map; mode words and their bigrams
# stay far below it.
MAX_VOCABULARY = 20000

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def with_terms(df: DataFrame, text: Column, out: str = "terms") -> DataFrame:
    """Adds ``out``: unigrams (words of two or more word characters,
    lower-cased) followed by bigrams (adjacent words joined by one space)."""
    toks = df.select("*", F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0).alias("_toks"))
    t = F.col("_toks")
    bigrams = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(1))),
                                   lambda i: F.concat(F.get(t, i - 1), F.lit(" "), F.get(t, i))),
                       lambda b: b.isNotNull())
    return toks.select("*", F.concat(t, bigrams).alias(out)).drop("_toks")


def with_term_counts(df: DataFrame, text: Column, out: str = "counts") -> DataFrame:
    """Adds ``out``: array<struct<term, count>> of the document's distinct terms."""
    staged = with_terms(df, text, "_terms")
    t = F.col("_terms")
    counts = F.transform(F.array_distinct(t), lambda u: F.struct(
        u.alias("term"), F.size(F.filter(t, lambda x: x == u)).cast("double").alias("count")))
    return staged.select("*", counts.alias(out)).drop("_terms")


def term_counts(docs: DataFrame, text_col: str = "mode_text") -> DataFrame:
    """sid, counts: array<struct<term, count>>."""
    return with_term_counts(docs.select("sid", text_col), F.col(text_col)).select("sid", "counts")


def fit_idf(counts: DataFrame, col: str = "counts", times: str | None = None) -> dict[str, float]:
    """Smoothed IDF, ln((1 + n) / (1 + df)) + 1, for every term.  With
    ``times``, each row stands for that many equal documents."""
    each = F.col(times) if times else F.lit(1)
    n = counts.agg(F.sum(each)).first()[0] or 0
    df = (counts.select(each.alias("n"), F.explode_outer(F.col(col)["term"]).alias("term"))
          .where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("n").alias("count"))
          .limit(MAX_VOCABULARY + 1).collect())
    if len(df) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary larger than {MAX_VOCABULARY} terms")
    return {r["term"]: math.log((1.0 + n) / (1.0 + r["count"])) + 1.0 for r in df}


def map_literal(values: dict) -> Column:
    if not values:
        return F.create_map().cast("map<string,double>")
    keys = sorted(values)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(float(values[k])) for k in keys]))


def with_tfidf(df: DataFrame, idf: dict[str, float], counts: str = "counts",
               out: str = "weights") -> DataFrame:
    """Adds ``out``: array<struct<term, weight>>, L2-normalised per row.
    Terms that ``idf`` lacks weigh nothing."""
    idf_map = map_literal(idf)
    raw = F.transform(counts, lambda c: F.struct(
        c["term"].alias("term"), (c["count"] * F.coalesce(F.element_at(idf_map, c["term"]), F.lit(0.0))).alias("weight")))
    staged = df.select("*", raw.alias("_raw"))
    r = F.col("_raw")
    norm = F.sqrt(F.aggregate(r, F.lit(0.0), lambda a, x: a + x["weight"] * x["weight"]))
    scaled = F.transform(r, lambda x: F.struct(
        x["term"].alias("term"), F.try_divide(x["weight"], norm).alias("weight")))
    return staged.select("*", scaled.alias(out)).drop("_raw")


def batch_weights(texts: pa.Array, terms: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of the TF-IDF weights of a batch of term lists,
    L2-normalised per row.  ``term`` is a place in ``terms``; others weigh nothing."""
    lengths = pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False)
    values = texts.flatten()
    term = pc.fill_null(pc.index_in(values, pa.array(terms, values.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), lengths)[term >= 0]
    term = term[term >= 0]
    _, first, count = np.unique(row * len(terms) + term, return_index=True, return_counts=True)
    order = np.argsort(first)  # as terms occur, so that sums over them come out alike to the last digit
    row, term = row[first[order]], term[first[order]]
    weight = count[order] * idf[term]
    return row, term, weight / np.sqrt(np.bincount(row, weight * weight, len(texts)))[row]


def tfidf_vectors(counts: DataFrame, idf: dict[str, float]) -> DataFrame:
    """sid, weights: array<struct<term, weight>>."""
    return with_tfidf(counts, idf).select("sid", "weights")


def mode_tfidf(docs: DataFrame, text_col: str = "mode_text") -> DataFrame:
    """Long form (sid, term, weight) of the TF-IDF weights."""
    counts = term_counts(docs, text_col)
    vecs = tfidf_vectors(counts, fit_idf(counts))
    return vecs.select("sid", F.inline_outer("weights")).where(F.col("term").isNotNull())
