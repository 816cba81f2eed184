"""Text quality as an ordered grade, from cumulative-link regression.

The features are a text's words and word pairs, hashed into a large weight
vector; the hashed shapes of its words (which kinds of characters follow each
other: capitals, small letters, digits, each mark), alone and with their
neighbours; and how much the text repeats itself.  The weights are shared by all
grades; ordered thresholds turn their sum into the chance that a text reaches
each grade, and so into an expected grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import sequences, word_hashes
from wayfarer.llm.tables import stored

SAMPLE_ROWS, BINS, WORD_BINS = 20_000, 256, 1 << 18
RIDGE, STEPS, RATE = 1e-4, 400, 0.05
#: The words' weights move at every WORD_EVERY-th step, all at one rate, so that rare words don't outrun common ones.
WORD_EVERY, WORD_RATE = 8, 2.0
#: Texts whose words are summed in one go.
TOGETHER = 1000
#: Kinds of characters: small letters (and all beyond ASCII), capitals, digits, white space; marks stay themselves.
KIND = np.array([32 if c in (9, 10, 11, 12, 13, 32) else 97 if chr(c).islower() or c > 127 else 98 if 65 <= c <= 90
                 else 48 if 48 <= c <= 57 else c for c in range(256)], np.uint8)


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """BINS hashed shares of shapes and two measures of repetition, zeros
    without words; and the distinct bins of the words and word pairs."""
    out = np.zeros(BINS + 2, np.float32)
    words = word_hashes(text)
    if not len(words):
        return out, np.empty(0, np.int32)
    kinds = KIND[np.frombuffer(text, np.uint8)]
    shapes = word_hashes(kinds[np.append(True, kinds[1:] != kinds[:-1])].tobytes())
    hashed = np.concatenate([shapes, sequences(shapes, 2)]) % np.uint64(BINS)
    out[:BINS] = np.sqrt(np.bincount(hashed.astype(np.int64), minlength=BINS) / len(shapes))
    runs = sequences(words, min(3, len(words)))
    out[BINS] = 1 - len(np.unique(runs)) / len(runs)
    out[BINS + 1] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    return out, np.unique((np.concatenate([words, sequences(words, 2)]) % np.uint64(WORD_BINS)).astype(np.int32))


class Wording:
    """The word bins of many texts, one after the other.  Each text's bins
    share a length of 1, so long texts weigh no more than short ones."""

    def __init__(self, bins: np.ndarray, sizes: np.ndarray):
        self.bins, self.sizes = bins, sizes
        self.ends = np.append(0, np.cumsum(sizes))
        self.scale = 1 / np.sqrt(np.maximum(sizes, 1))

    def _blocks(self):
        for a in range(0, len(self.sizes), TOGETHER):
            b = min(a + TOGETHER, len(self.sizes))
            yield slice(a, b), self.bins[self.ends[a]:self.ends[b]], self.ends[a:b + 1] - self.ends[a]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each text's sum of weights."""
        out = np.zeros(len(self.sizes))
        for rows, bins, ends in self._blocks():
            out[rows] = np.diff(np.append(0, np.cumsum(weights[bins], dtype=np.float64))[ends])
        return out * self.scale

    def slopes(self, each: np.ndarray) -> np.ndarray:
        """Each weight's slope, from the slopes of the texts' sums."""
        out = np.zeros(WORD_BINS)
        for rows, bins, _ in self._blocks():
            out += np.bincount(bins, np.repeat(each[rows] * self.scale[rows], self.sizes[rows]), WORD_BINS)
        return out


def _tail(z: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Chance of reaching each grade but the lowest."""
    return 1 / (1 + np.exp(-np.clip(z[:, None] - cuts, -30, 30)))


def fit_grades(x: np.ndarray, wording: Wording, grade: np.ndarray, grades: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(weights of ``x``, weights of the word bins, increasing thresholds) of
    the cumulative logit model, on the likelihood of grades 0 to ``grades`` - 1:
    by Adam, for the word bins by gradient steps with momentum.  The first
    threshold and the logarithms of the gaps are free, so the order holds
    throughout."""
    reached = np.array([(grade >= k).mean() for k in range(1, grades)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log(1 / reached - 1)
    p = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    d, row, m, v = x.shape[1], np.arange(len(x)), np.zeros(len(p)), np.zeros(len(p))
    words, pace, said = np.zeros(WORD_BINS), np.zeros(WORD_BINS), np.zeros(len(x))
    for t in range(1, STEPS + 1):
        gaps = np.exp(p[d + 1:])
        cuts = p[d] + np.append(0, np.cumsum(gaps))
        s = np.column_stack([np.ones(len(x)), _tail(x @ p[:d] + said, cuts), np.zeros(len(x))])
        slope = s * (1 - s)
        share = np.maximum(s[row, grade] - s[row, grade + 1], 1e-9)
        dz = (slope[row, grade] - slope[row, grade + 1]) / share
        dcut = np.zeros((len(x), grades + 1))
        dcut[row, grade] -= slope[row, grade] / share
        dcut[row, grade + 1] += slope[row, grade + 1] / share
        dcut = dcut[:, 1:-1].mean(axis=0)
        g = np.concatenate([x.T @ dz / len(x) - RIDGE * p[:d], [dcut.sum()], gaps * np.cumsum(dcut[::-1])[::-1][1:]])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = p + RATE * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        if t % WORD_EVERY == 0:
            pace = 0.9 * pace + wording.slopes(dz) / len(x) - RIDGE * words
            words = words + WORD_RATE * pace
            said = wording.sums(words)
    return p[:d], words.astype(np.float32), p[d] + np.append(0, np.cumsum(np.exp(p[d + 1:])))


def _text(scalar: pa.Scalar) -> bytes | None:
    return scalar.as_buffer().to_pybytes() if scalar.is_valid else None


def _all_features(texts: pa.Array) -> tuple[np.ndarray, Wording]:
    x, bins = zip(*(features(_text(t)) for t in texts)) if len(texts) else ((), ())
    return np.array(x).reshape(-1, BINS + 2), Wording(np.concatenate([np.empty(0, np.int32), *bins]), np.array([len(b) for b in bins], np.int64))


def _featured(batches):
    for batch in batches:
        x, wording = _all_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array(list(x), pa.list_(pa.float32())), pa.ListArray.from_arrays(pa.array(wording.ends.astype(np.int32)), pa.array(wording.bins))],
            ["grade", "x", "bins"])


def _grader(weights: np.ndarray, words: np.ndarray, cuts: np.ndarray, target: int):
    def run(batches):
        for batch in batches:
            x, wording = _all_features(batch.column("text"))
            tail = _tail(x @ weights + wording.sums(words), cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tail.sum(axis=1)), pa.array(tail[:, target - 1])], ["doc_id", "expected_grade", "tail"])
    return run


def quality_grades(docs: DataFrame, ratings: DataFrame, target: int = 1, least: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, tail, kept) for every whole text of ``docs``.

    ``ratings`` (doc_id, grade from 0 up) are learnt from, at most SAMPLE_ROWS
    of them, the least by a hash of the id.  tail is the chance that the text
    reaches grade ``target``; kept marks those with at least ``least``.  Texts
    without words get the grade that the thresholds alone give.  Without two
    different grades at ``target`` there is nothing to learn: all texts get the
    ratings' mean grade (0 without ratings) and are kept.
    """
    sample = stored(ratings.where("grade >= 0 and doc_id is not null").select("doc_id", F.col("grade").cast("int").alias("grade")).distinct()
                    .orderBy(F.xxhash64("doc_id"), "grade").limit(SAMPLE_ROWS), "ratings")
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = text.join(F.broadcast(sample), "doc_id").select("grade", "text").mapInArrow(_featured, "grade int, x array<float>, bins array<int>").toArrow()
    grade = rows.column("grade").to_numpy()
    if not len(grade) or not (grade >= target).any() or (grade >= target).all():
        mean = float(grade.mean()) if len(grade) else 0.0
        return docs.select("doc_id", F.lit(mean).alias("expected_grade"), F.lit(1.0).alias("tail"), F.lit(True).alias("kept"))
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, BINS + 2)
    bins = rows.column("bins").combine_chunks()
    wording = Wording(bins.flatten().to_numpy(), np.diff(bins.offsets.to_numpy()))
    model = fit_grades(x, wording, grade, int(grade.max()) + 1)
    return (text.mapInArrow(_grader(*model, target), "doc_id long, expected_grade double, tail double")
            .withColumn("kept", F.col("tail") >= least))
