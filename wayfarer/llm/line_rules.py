"""Quality rules whose verdict comes from labelling every line of a text.

A linear-chain conditional random field marks each line as content or
boilerplate: from the line's own look (which kinds of characters and words it
is made of) and from the mark of the line before.  Viterbi decoding finds the
likeliest marks of the whole text.  A text is kept if most of its word
characters stand in content lines, and if the plain rules pass it.

No line of the training texts is labelled, only whole texts are.  So all lines
of good texts count as content, and those lines of bad texts as boilerplate
that look more like bad texts than like good ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import SPACE, sequences, word_hashes
from wayfarer.llm.tables import stored

#: The model is fitted on at most so many labelled texts, the least by a hash of
#: their ids, and of these on at most so many stretches of so many lines.
LABELLED, STRETCHES, STRETCH = 20_000, 5_000, 32
RIDGE, STEPS, RATE = 1e-3, 300, 0.05
#: Texts are read together up to so many bytes; a longer one is read alone.
TOGETHER = 1 << 20
FEWEST_WORDS, MOST_REPEATED, LEAST_CONTENT = 50, 50, 0.5

SYMBOLS = b"#*$%&|<>"
CODES = np.arange(256)
LETTER = np.array([chr(c).isalpha() or c > 127 for c in range(128)] + [True] * 128)
#: Kinds of bytes whose share of a line is a feature; the last one of them is every mark.
KINDS = [(CODES >= 65) & (CODES <= 90), (CODES >= 48) & (CODES <= 57), np.isin(CODES, list(SYMBOLS)),
         np.isin(CODES, list(b"!?")), np.isin(CODES, list(b"{}[]()=/\\_@~^+:;")), ~LETTER & ~SPACE]
#: Shares above these levels are features of their own.
LEVELS = (0.0, 0.03, 0.1, 0.3)
FEATURES = 1 + len(KINDS) * len(LEVELS) + 6


def _per(starts: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """How many flags are set from each start to the next."""
    return np.add.reduceat(flags.view(np.uint8), starts, dtype=np.int64)


def _earlier_lines(text: bytes) -> list[bool]:
    """For each line, whether it has a word and an earlier line is the same."""
    seen, again = set(), []
    for line in text.split(b"\n"):
        again.append(line in seen and bool(line.strip()))
        seen.add(line)
    return again


def _repeated_words(words: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, its words in runs of three that it holds twice or more;
    ``text`` gives each word's text."""
    within = text[2:] == text[:-2]
    runs = (sequences(words, 3) ^ (text[2:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[within]
    order = runs.argsort(kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(within)[twice]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[starts + i] = True
    return np.bincount(text[covered], minlength=texts)


def read_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the rules need of ``texts``: a row of counts for each text (words,
    characters in words, symbols, repeated lines, repeated words), and for each
    line its text's place, its features and its word characters."""
    blob = b"\n".join(texts) + b"\n"
    codes = np.frombuffer(blob, np.uint8)
    starts = np.append(0, np.flatnonzero(codes == 10)[:-1] + 1)
    lines = np.array([t.count(b"\n") + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lines)
    space = SPACE[codes]
    begins = ~space & np.append(True, space[:-1])
    ends = ~space & np.append(space[1:], True)
    n_words, size = _per(starts, begins), _per(starts, ~space)
    chars = _per(starts, ~space & ((codes & 0xC0) != 0x80))
    again = np.concatenate([_earlier_lines(t) for t in texts]).astype(bool)
    words = word_hashes(blob, lower=False)
    repeated = _repeated_words(words, np.repeat(owner, n_words), len(texts))
    by_text = lambda each: np.bincount(owner, each, len(texts)).astype(np.int64)
    symbols = _per(starts, KINDS[2][codes])
    counts = np.column_stack([by_text(n_words), by_text(chars), by_text(symbols), by_text(again), repeated])

    some = np.maximum(size, 1)
    shares = np.column_stack([_per(starts, kind[codes]) / some for kind in KINDS])
    marked = _per(starts, ends & KINDS[-1][codes]) / np.maximum(n_words, 1)
    above = [shares > level for level in LEVELS]
    other = [marked > 0.3, marked > 0.7, n_words < 4, n_words == 0, again, size / np.maximum(n_words, 1) > 15]
    return counts, owner, np.column_stack([np.ones(len(owner)), *above, *other]).astype(np.float32), chars


def _places(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first lines, numbers of lines) of the texts, by falling length."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.diff(np.append(first, len(owner)))
    order = np.argsort(-count, kind="stable")
    return first[order], count[order]


def decode(emission: np.ndarray, owner: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Viterbi: for each line, whether the likeliest marks call it content.

    ``emission`` is what a line speaks for content; ``change[a, b]`` is the
    score of mark b after mark a.  All texts advance line by line together."""
    first, count = _places(owner)
    came = np.zeros((len(owner), 2), np.int8)
    best = np.zeros((len(first), 2))
    active = len(first)
    for t in range(count[0] if len(count) else 0):
        active = np.searchsorted(-count, -t)  # texts with more than t lines come first
        here = first[:active] + t
        if t:
            scores = best[:active, :, None] + change
            came[here] = scores.argmax(axis=1)
            best[:active] = scores.max(axis=1)
        best[:active, 1] += emission[here]
    marks = np.zeros(len(owner), bool)
    mark = best.argmax(axis=1)
    for t in range((count[0] if len(count) else 0) - 1, -1, -1):
        active = np.searchsorted(-count, -t)
        here = first[:active] + t
        marks[here] = mark[:active]
        mark[:active] = came[here, mark[:active]]
    return marks


def _expected(emission: np.ndarray, change: np.ndarray, first: np.ndarray, count: np.ndarray):
    """Forward and backward: each line's chance of content, and the expected
    number of each change of marks."""
    n, longest = len(emission), count[0]
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    score = np.column_stack([np.zeros(n), emission])
    actives = [first[:np.searchsorted(-count, -t)] + t for t in range(longest)]
    for t, here in enumerate(actives):
        forward[here] = score[here] + (np.logaddexp.reduce(forward[here - 1][:, :, None] + change, axis=1) if t else 0)
    changes = np.zeros((2, 2))
    for here in reversed(actives[1:]):
        ahead = score[here] + backward[here]
        backward[here - 1] = np.logaddexp.reduce(change + ahead[:, None, :], axis=2)
        joint = forward[here - 1][:, :, None] + change + ahead[:, None, :]
        changes += np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]).sum(axis=0)
    total = forward + backward
    return np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1])), changes


def fit_field(x: np.ndarray, owner: np.ndarray, content: np.ndarray, chained: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(weights, scores of changes) that make the marks ``content`` of the lines
    ``x`` likeliest, by gradient steps with a ridge; without ``chained`` each
    line stands alone."""
    first, count = _places(owner)
    follows = owner[1:] == owner[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (content[:-1][follows].astype(int), content[1:][follows].astype(int)), 1)
    weights = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        emission, change = x @ weights[:-4], weights[-4:].reshape(2, 2)
        chance, changes = _expected(emission, change, first, count) if chained else (1 / (1 + np.exp(-emission)), seen)
        slope = np.append(x.T @ (content - chance), seen - changes) / len(x) - RIDGE * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def _groups(batches):
    """(batch, first row, texts) of rows that are read together."""
    for batch in batches:
        texts, first, size = [], 0, 0
        for row, text in enumerate(batch.column("text")):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            if texts and size + len(text) > TOGETHER:
                yield batch, first, texts
                texts, first, size = [], row, 0
            texts.append(text)
            size += len(text)
        if texts:
            yield batch, first, texts


def _stretches(batches):
    """Features of every STRETCH lines that follow each other in a text."""
    for batch, row, texts in _groups(batches):
        _, owner, x, _ = read_lines(texts)
        start = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(owner)) - start[owner]
        cuts = np.append(np.flatnonzero(place % STRETCH == 0), len(owner))
        rows = pa.array(row + owner[cuts[:-1]])
        lists = pa.ListArray.from_arrays(pa.array(cuts * x.shape[1], pa.int32()), pa.array(x.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("good").take(rows), pa.array(place[cuts[:-1]]), lists],
                                         ["doc_id", "good", "line", "x"])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """The field, learnt from the texts that ``labels`` (doc_id, quality 0 or 1)
    call good or bad; None unless there are both."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED), "line-labels")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")
    found = texts.select("doc_id", "good", "text").mapInArrow(_stretches, "doc_id long, good int, line long, x array<float>")
    sample = stored(found.orderBy(F.xxhash64("doc_id", "line"), "doc_id", "line").limit(STRETCHES), "line-features").toArrow()
    good = sample.column("good").to_numpy()
    if len(np.unique(good)) < 2:
        return None
    lists = sample.column("x").combine_chunks()
    owner = np.repeat(np.arange(len(good)), lists.value_lengths().to_numpy() // FEATURES)
    x, content = lists.flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64), good[owner] == 1
    alone, _ = fit_field(x, owner, content, chained=False)
    level = np.log(content.mean() / (1 - content.mean()))
    return fit_field(x, owner, content | (x @ alone > level))


def line_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, content_share, kept) of every whole text of ``docs``.

    The plain rules fail a text with fewer than FEWEST_WORDS words, or with over
    MOST_REPEATED percent of its words in runs of three that it repeats.  The
    others are kept if at least LEAST_CONTENT of their word characters stand in
    lines marked as content.  A null text has no words and fails.  Repeated
    rows are judged each for itself, alike.  Without labels of both kinds
    every line is content.
    """
    field = fit(docs, labels)

    def run(batches):
        for batch, row, texts in _groups(batches):
            counts, owner, x, chars = read_lines(texts)
            marks = decode(x @ field[0], owner, field[1]) if field else np.ones(len(owner), bool)
            share = np.bincount(owner, chars * marks, len(texts)) / np.maximum(counts[:, 1], 1)
            failed = (counts[:, 0] < FEWEST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)), *map(pa.array, counts.T), pa.array(failed), pa.array(share), pa.array(~failed & (share >= LEAST_CONTENT))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, content_share double, kept boolean")
