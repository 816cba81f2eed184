"""A toxicity classifier that does not hold group names against a text.

A logistic model over the words, and beginnings of words, that labelled texts
show to matter; a beginning stands for all forms of an insult.  Group
names (identity terms) always take part.  For every labelled text that names a
group, the fit also sees its counterfactuals, the same text with another group
of the same kind in that place, and is penalised for any change of score.  So
a group whose members are often insulted doesn't become a mark of toxicity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import word_hashes
from wayfarer.llm.tables import stored

#: Terms that are interchangeable in a neutral sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("old", "young", "disabled"),
)
#: At most so many labelled rows are fitted on, the least by a hash of their id.
SAMPLE_ROWS = 20_000
#: Words and beginnings kept as features, and the least likelihood ratio (G squared) that tells them from chance.
FEATURES, LEAST_RATIO = 768, 20.0
#: Bytes of the beginnings.
PREFIXES = (4, 5, 6)
RIDGE, SWAP_PENALTY, STEPS = 0.02, 1.0, 30
ROWS_AT_ONCE = 2048
#: Everything in ASCII but letters parts words here, so "idiot!!" is "idiot".
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def distinct_words(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words and of their beginnings, sorted."""
    text = text.translate(LETTERS) if text else None
    return np.unique(np.concatenate([word_hashes(text, n) for n in (None, *PREFIXES)]))


def _bytes(scalar: pa.Scalar) -> bytes | None:
    return scalar.as_buffer().to_pybytes() if scalar.is_valid else None


def _word_sets(batches):
    for batch in batches:
        words = [distinct_words(_bytes(t)).view(np.int64) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.int64()))], ["toxic", "words"])


def _identity_columns(terms) -> list[np.ndarray]:
    return [np.concatenate([word_hashes(t.encode()) for t in group]).view(np.int64) for group in terms]


def swap_penalties(x: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """The sum of squared score changes, as a quadratic form of the weights,
    when every row's group name is swapped for each other name of its kind that
    the row lacks; ``groups`` holds the names' columns.  A swap of a for b
    changes the score by w[b] - w[a], so counts of rows are all it takes."""
    form = np.zeros((x.shape[1], x.shape[1]))
    for group in groups:
        named = (x[:, group] > 0).astype(float)
        swaps = named.T @ (1 - named)
        swaps += swaps.T
        form[np.ix_(group, group)] += np.diag(swaps.sum(axis=1)) - swaps
    return form


def fit_weights(x: np.ndarray, y: np.ndarray, groups: list[np.ndarray], swap_penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Newton steps on log-loss + ridge + the mean squared score change under
    swaps; the last weight is the intercept.  Rows are widened to doubles a
    block at a time, so ``x`` may hold bytes and is never copied whole."""
    rows, columns = x.shape
    fixed = np.diag(np.append(np.full(columns, RIDGE), 1e-6)) * rows ** 0.5
    fixed[:-1, :-1] += swap_penalty * swap_penalties(x, groups)
    w = np.zeros(columns + 1)
    for _ in range(STEPS):
        slope, curve = -fixed @ w, fixed.copy()
        for at in range(0, rows, ROWS_AT_ONCE):
            part = x[at:at + ROWS_AT_ONCE]
            part = np.column_stack([part, np.ones(len(part))])
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += part.T @ (y[at:at + ROWS_AT_ONCE] - p)
            curve += (part * (p * (1 - p) + 1e-9)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _informative(sets: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words whose presence tells the labels apart, the clearest first."""
    seen = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    n, total = F.col("t") + F.col("c"), toxic + clean
    part = lambda seen, among: F.when(seen > 0, seen * F.log(seen * total / (among * F.lit(1.0)))).otherwise(0)
    ratio = 2 * (part(F.col("t"), n * toxic) + part(F.col("c"), n * clean)
                 + part(toxic - F.col("t"), (total - n) * toxic) + part(clean - F.col("c"), (total - n) * clean))
    return seen.where("t + c >= 5").select("word", ratio.alias("ratio")).where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "word").limit(FEATURES)


def fit(docs: DataFrame, labels: DataFrame, terms=IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """(sorted word hashes, weights with the intercept last), learnt from at
    most SAMPLE_ROWS rows of ``labels`` (doc_id, toxic 0 or 1) and their texts."""
    sample = stored(labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
                    .orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_ROWS), "toxic-labels")
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sets = stored(text.join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(_word_sets, "toxic int, words array<long>"), "toxic-words")
    toxic, clean = sets.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return np.empty(0, np.int64), np.array([np.log((toxic + 0.5) / (clean + 0.5)) if toxic + clean else -np.log(3)])
    groups = _identity_columns(terms)
    found = _informative(sets, toxic, clean).toArrow().column("word").to_numpy()
    # A group name's beginnings would carry its weight past the swaps.
    begun = np.concatenate([distinct_words(t.encode()) for group in terms for t in group]).view(np.int64)
    words = np.unique(np.concatenate([np.setdiff1d(found, begun), *groups]).astype(np.int64))
    chosen = F.array_intersect("words", F.lit(words.tolist()))
    rows = sets.select("toxic", chosen.alias("words")).toArrow()
    own = rows.column("words").combine_chunks()
    x = np.zeros((rows.num_rows, len(words)), np.uint8)
    x[np.repeat(np.arange(rows.num_rows), own.value_lengths().to_numpy()), np.searchsorted(words, own.flatten().to_numpy())] = 1
    return words, fit_weights(x, rows.column("toxic").to_numpy(), [np.searchsorted(words, g) for g in groups])


def _scores(texts: pa.Array, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = np.full(len(texts), weights[-1])
    for i, text in enumerate(texts):
        own = distinct_words(_bytes(text)).view(np.int64)
        at = np.searchsorted(words, own)
        z[i] += weights[at[np.append(words, 0)[at] == own]].sum()
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, terms=IDENTITY_TERMS) -> DataFrame:
    """(doc_id, score, predicted) for every whole text of ``docs``.

    ``labels`` are the rows to learn from; other columns than the text are no
    inputs of the score.  A null or empty text gets the score of a text without
    any telling word.  With only one label to learn from, all scores are its
    smoothed share; with none they are 0.25.
    """
    model = fit(docs, labels, terms)

    def run(batches):
        for batch in batches:
            score = _scores(batch.column("text"), *model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame, terms=IDENTITY_TERMS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below 0.5."""
    model = fit(docs, labels, terms)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), *model) < 0.5))

    return docs.mapInArrow(run, docs.schema)
