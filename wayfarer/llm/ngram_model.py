"""A bigram model in log-frequency Bloom filters, and text scores under it.

Texts are read once, into parts of about TOGETHER tokens.  Each part sends the
counts of its distinct words and bigrams to shards by hash; every one of them is
counted, however rare.  Word counts are exact and go back to the parts.  Of the
bigrams only Bloom filters stay, one for each shard, sized from its distinct
bigrams: counts are held as powers of two, a bigram at level q is in the filter q
times, and its level is read back by probing levels until one is absent.

While all filters together are small enough, every worker gets them by
broadcast and probes them as it scores.  Larger ones stay in their shards and the
parts' distinct bigrams are sent there to be probed; the scores are the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import BASE, mix, sequences, word_hashes
from wayfarer.llm.tables import bucketed, stored

#: Filter bits for each entry, and those that an entry sets: one probe of 10,000 errs.
ENTRY_BITS, PROBES = 20, 12
#: Weight of a word's own share beside the counts of what follows the word before it.
PRIOR = 50.0
#: Tokens of a part, and tokens of the corpus for each shard.
TOGETHER, SHARD = 1 << 19, 1 << 20
#: Filters of at most so many bytes in all are broadcast: what Spark by default allows a table.
BROADCAST = 10 << 20
#: Stands for the end of a text; a word's hash is this with chance 2**-64.
END = np.array([0x5E17D0FE9D2C6A4B], np.uint64)
WORDS, PAIRS = 0, 1


def tokens(text: pa.Scalar) -> np.ndarray:
    return np.append(word_hashes(text.as_buffer().to_pybytes()) if text.is_valid else END[:0], END)


def _bits(pairs: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    return mix(pairs * np.uint64(BASE) + np.uint64(level * PROBES + probe + 1)) % np.uint64(size)


def count_filter(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A filter that holds each pair once for every level of its count."""
    level = np.frexp(n)[1]
    size = 64 * (1 + ENTRY_BITS * int(level.sum()) // 64)
    bits = np.zeros(size, bool)
    for q in range(1, level.max(initial=0) + 1):
        for p in range(PROBES):
            bits[_bits(pairs[level >= q], q, p, size)] = True
    return np.packbits(bits, bitorder="little")


def levels(pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Levels read back from the filter: 0 for an absent pair, else a count of
    at least 2 ** (level - 1) and less than twice that."""
    found, left, q = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 1
    while len(left):
        for p in range(PROBES):
            bit = _bits(pairs[left], q, p, 8 * len(bits))
            left = left[(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)) == 1]
        found[left] = q
        q += 1
    return found


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _parts(batches):
    """Consecutive texts, about TOGETHER tokens at a time: their ids, sizes,
    distinct words, and each token's place among these."""
    n = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts, first, size = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            texts.append(tokens(text))
            size += len(texts[-1])
            if size >= TOGETHER or i == batch.num_rows - 1:
                words, at = np.unique(np.concatenate(texts), return_inverse=True)
                own, one = batch.slice(first, len(texts)), lambda v: _lists(v, np.array([0, len(v)]))
                whole = lambda c: pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays([own.column(c)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n]), whole("doc_id"), whole("held_out"), one(np.array([len(t) for t in texts], np.int32)),
                     one(words.view(np.int64)), one(at.astype(np.int32))], ["part", "doc_id", "held_out", "sizes", "words", "at"])
                texts, first, size, n = [], i + 1, 0, n + 1


def _read(part: dict) -> tuple[np.ndarray, ...]:
    """(words, place of each token, first token of each text, whether each
    token is held out, tokens with one after them, distinct pairs, place of
    each pair) of a part."""
    get = lambda c: part[c].values.to_numpy(zero_copy_only=False)
    words, at, sizes = get("words").view(np.uint64), get("at"), get("sizes")
    starts = np.cumsum(sizes) - sizes
    followed = np.ones(len(at), bool)
    followed[starts + sizes - 1] = False
    followed = np.flatnonzero(followed)
    pairs, place = np.unique(sequences(words[at], 2)[followed], return_inverse=True)
    return words, at, starts, np.repeat(get("held_out").astype(bool), sizes), followed, pairs, place


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _marks(pairs: np.ndarray) -> np.ndarray:
    """Within its shard a pair is known by 32 bits: two pairs share them about
    as rarely as a filter errs."""
    return pairs.astype(np.uint32)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between consecutive ``ends``."""
    at = (ends * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _to_shards(part: pa.Scalar, kind: int, order: np.ndarray, shards: int, **values: np.ndarray) -> pa.RecordBatch:
    """A row for each shard that has some of the sorted keys ``order``, with its share of ``values``."""
    ends = np.searchsorted(_shard(order, shards), np.arange(shards + 1))
    some = np.flatnonzero(np.diff(ends))
    ends = np.append(ends[some], len(order))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(some), kind, np.int32)), pa.array(some), pa.array(np.repeat(part.as_py(), len(some))),
         *(_cut(v, ends) for v in values.values())], ["kind", "shard", "part", *values])


def _count(shards: int):
    """Each part's words, and the pairs of its training texts, with their counts there."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                words, at, _, held, followed, pairs, place = _read({c: batch.column(c)[i] for c in batch.schema.names})
                part = batch.column("part")[i]
                yield _to_shards(part, WORDS, words, shards, keys=words, n=np.bincount(at[~held], minlength=len(words)).astype(np.int32))
                n = np.bincount(place[~held[followed]], minlength=len(pairs)).astype(np.int32)
                seen = pairs[n > 0]
                yield _to_shards(part, PAIRS, seen, shards, keys=_marks(seen), n=n[n > 0])
    return run


def _add_up(asked: pa.Table) -> pa.Table:
    """A shard of words: each part's words with their counts in all parts, and
    the shard's totals in the first row.  A shard of pairs: its filter alone."""
    kind, n = asked.column("kind")[0].as_py(), _joined(asked.column("n"), np.int32)
    distinct, place = np.unique(_joined(asked.column("keys"), np.uint64 if kind == WORDS else np.uint32), return_inverse=True)
    n = np.bincount(place, n, len(distinct)).astype(np.int64)
    if kind == PAIRS:
        bits = count_filter(distinct.astype(np.uint64), n)
        asked, found, totals = asked.slice(0, 1), pa.array([bits.tobytes()], pa.binary()), (0, 0, 0)
    else:
        sizes = [len(k) // 8 for k in asked.column("keys").to_pylist()]
        found, totals = _cut(n[place], np.append(0, np.cumsum(sizes))), (n.sum(), (n > 0).sum(), (n == 1).sum())
    first = lambda v: pa.array(np.append(v, np.zeros(asked.num_rows - 1)).astype(np.int64))
    return pa.table([asked.column("kind"), asked.column("shard"), asked.column("part"), found, *map(first, totals)],
                    ["kind", "shard", "part", "found", "n", "v", "once"])


def _ask(shards: int):
    """Each part's distinct pairs, sent to the shards that hold their filters."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                pairs = _read({c: batch.column(c)[i] for c in batch.schema.names})[5]
                yield _to_shards(batch.column("part")[i], PAIRS, pairs, shards, keys=_marks(pairs)).select(["shard", "part", "keys"])
    return run


def _probe(asked: pa.Table, filters: pa.Table) -> pa.Table:
    """The levels of each part's pairs in the shard's filter; 0 without one."""
    keys = asked.column("keys").to_pylist()
    pairs = np.frombuffer(b"".join(keys), np.uint32).astype(np.uint64)
    level = levels(pairs, _joined(filters.column("found"), np.uint8)) if filters.num_rows else np.zeros(len(pairs))
    found = _cut(level.astype(np.uint8), np.append(0, np.cumsum([len(k) // 4 for k in keys])))
    return pa.table([pa.array(np.full(len(keys), PAIRS, np.int32)), asked.column("shard"), asked.column("part"), found],
                    ["kind", "shard", "part", "found"])


def _probe_all(pairs: np.ndarray, filters: dict[int, bytes], shards: int) -> np.ndarray:
    """The levels of sorted pairs in the broadcast filters."""
    ends, found = np.searchsorted(_shard(pairs, shards), np.arange(shards + 1)), np.zeros(len(pairs), np.uint8)
    for shard, bits in filters.items():
        own = slice(ends[shard], ends[shard + 1])
        found[own] = levels(_marks(pairs[own]).astype(np.uint64), np.frombuffer(bits, np.uint8))
    return found


def _score(total: dict, shards: int, filters=None):
    n, v = total["n"], total["v"]
    seen = 1 - min(max(total["once"], 1) / (n + 1), 0.5)

    def run(part: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: part.column(c)[0] for c in part.column_names}
        words, at, starts, _, followed, pairs, place = _read(row)
        answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
        of = lambda kind: answers.filter(pc.equal(answers.column("kind"), kind)).column("found")
        count = _joined(of(WORDS), np.int64)[at]
        level = (_probe_all(pairs, filters.value, shards) if filters else _joined(of(PAIRS), np.uint8))[place]
        p = np.where(count > 0, (count + 1) * seen / max(n + v, 1), 1 - seen)
        before = count[followed]
        p[followed + 1] = (np.where(level > 0, 2.0 ** (level.astype(float) - 1), 0) + PRIOR * p[followed + 1]) / (before + PRIOR)
        add = lambda each: pa.array(np.add.reduceat(each, starts))
        return pa.table([row["doc_id"].values, row["held_out"].values, pa.array(row["sizes"].values.cast(pa.int64())), add((count > 0).astype(np.int64)),
                         pa.array(np.full(len(starts), n)), add(np.log10((count + 1) / (n + v + 1))), add(np.log10(np.minimum(p, 1)))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def text_scores(docs: DataFrame, held_out, broadcast: int = BROADCAST) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` under add-one word counts
    and under the bigram model.

    ``held_out`` is a boolean column: the model learns from the other rows
    (null counts as false).  Words are runs other than ASCII white space, with
    ASCII capitals lowered; each text ends with one end token.  Returned are
    doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (the sum of log10((c + 1) / (N + V + 1)) over the
    tokens) and score.  In the model, an unseen word has the share that words
    seen once have in training, and a seen one its add-one share; PRIOR times
    that share joins the counts of what followed the word before.  A null or
    empty text is its end token alone; repeated rows are scored each.  Without
    training rows every word is unseen.  Filters of at most ``broadcast`` bytes
    are sent to all workers; the scores don't depend on it.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # In buckets, so that the counts come to the parts and not both to a third place.
    parts = bucketed(rows.mapInArrow(_parts, f"part long, doc_id array<{id_type}>, held_out array<boolean>, sizes array<int>, words array<long>, at array<int>"), "parts", "part")
    size = parts.agg(F.sum(F.size("at"))).first()[0] or 0
    shards = 1 + size // SHARD
    counted = parts.mapInArrow(_count(shards), "kind int, shard long, part long, keys binary, n binary")
    counts = stored(counted.groupBy("kind", "shard").applyInArrow(
        _add_up, "kind int, shard long, part long, found binary, n long, v long, once long"), "counts")
    answers, filters = (counts.where(F.col("kind") == k).select("kind", "shard", "part", "found") for k in (WORDS, PAIRS))
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "v", "once"))).first().asDict()
    held = None
    if (filters.agg(F.sum(F.length("found"))).first()[0] or 0) <= broadcast:
        held = docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["found"]) for r in filters.collect()})
    else:
        asked = parts.mapInArrow(_ask(shards), "shard long, part long, keys binary")
        answers = answers.union(asked.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
            _probe, "kind int, shard long, part long, found binary"))
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _score(total, shards, held), f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
