"""Vector compression: each part of a vector becomes the index of its nearest
codebook entry, found exactly with adaptive distance bounds.

The codebooks are refined in a few rounds: assign every part, then move every
entry to the mean of its parts.  Between rounds each part keeps, in a stored
table, its nearest entry, the next few closest ones with a lower bound of their
distance each, in ascending order, and one outer bound for all others.  Moved
entries loosen the bounds by the length of their move.  Only entries whose
bound no longer excludes them are measured again, in whole numbers; only parts
whose outer bound fails meet the whole codebook.  How many entries a part keeps
follows, each round, from how many the last one needed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored, with_groups

ENTRIES, PARTS, SCALE, ROUNDS = 256, 4, 1024, 4
#: Components beyond +-LARGEST / SCALE count as that, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Entries that a part keeps at first, the least it keeps, and the share of parts that this number shall suffice for.
KEPT, FEWEST, ENOUGH = 32, 2, 0.95
#: Numbers of a batch that are worked on at once.
AT_ONCE = 1 << 20
STATE = ("vec_id long, label string, vector array<int>, code array<short>, near array<short>, "
         "lower array<float>, outer array<float>, reached int, error long")


def _whole_numbers(batches):
    """Batches without unusable vectors, components scaled and floored."""
    for batch in batches:
        vectors = batch.column("embedding")
        flat = vectors.flatten()
        values = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64)
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        bad = np.append(0, np.cumsum(~np.isfinite(values)))
        fine = (bad[ends[1:]] == bad[ends[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False)
        whole = np.floor(np.clip(values[np.repeat(fine, sizes)], -LARGEST / SCALE, LARGEST / SCALE) * SCALE).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes[fine])), pa.int32()), pa.array(whole))
        keep = pa.array(fine)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(keep), batch.column("label").filter(keep), lists], ["vec_id", "label", "vector"])


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter lists end in zeros."""
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """All squared distances, exact: in doubles where these hold every sum."""
    top = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if 4 * x.shape[1] * int(top) ** 2 < 1 << 53 else np.int64
    x, book = x.astype(kind), book.astype(kind)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)


def _search_all(x: np.ndarray, book: np.ndarray, kept: int):
    """Nearest entry (the lowest of equals), the ``kept`` next ones, their
    distances and that of the one after them."""
    squares = _squares(x, book)
    code = squares.argmin(axis=1)
    distance = np.sqrt(squares.astype(np.float64))
    distance[np.arange(len(x)), code] = np.inf
    distance = np.pad(distance, ((0, 0), (0, max(0, kept + 1 - len(book)))), constant_values=np.inf)
    near = np.argpartition(distance, kept, axis=1)[:, :kept + 1]
    lower = np.take_along_axis(distance, near, axis=1)
    order = lower.argsort(axis=1)
    near, lower = np.take_along_axis(near, order, axis=1), np.take_along_axis(lower, order, axis=1)
    return code, np.minimum(near, len(book) - 1)[:, :kept], lower[:, :kept], lower[:, kept]


def nearest_entries(x: np.ndarray, book: np.ndarray, kept: int, known=None, moved: np.ndarray | None = None):
    """(code, near, lower, outer, reached) of the parts ``x``: the index of the
    nearest entry of ``book``, the lowest of equals, and the bounds to start
    from next time.  ``known`` is the last result's first four, ``moved`` how
    far each entry has moved since; without them every entry is measured."""
    if known is None:
        return *_search_all(x, book, kept), np.full(len(x), kept + 1)
    code, near, lower, outer = known
    code, near = code.astype(np.int64), near.astype(np.int64)
    lower, outer = lower - moved[near], outer - moved.max()
    lower = np.minimum.accumulate(np.column_stack([lower, outer])[:, ::-1], axis=1)[:, ::-1][:, :-1]
    x, book = x.astype(np.int64), book.astype(np.int64)
    own = ((x - book[code]) ** 2).sum(axis=1)
    limit = np.sqrt(own) * (1 + 1e-9) + 1e-6
    uncertain = (lower <= limit[:, None]).sum(axis=1)
    rest = np.flatnonzero(outer <= limit)
    for count in np.unique(uncertain[outer > limit]):
        if not count:
            continue
        rows = np.flatnonzero((uncertain == count) & (outer > limit))
        measured = np.column_stack([code[rows], near[rows, :count]])
        squares = np.column_stack([own[rows], *[((x[rows] - book[measured[:, i]]) ** 2).sum(axis=1) for i in range(1, count + 1)]])
        order = np.lexsort((measured, squares), axis=1)
        measured, squares = np.take_along_axis(measured, order, axis=1), np.take_along_axis(squares, order, axis=1)
        code[rows], near[rows, :count], lower[rows, :count] = measured[:, 0], measured[:, 1:], np.sqrt(squares[:, 1:])
        order = lower[rows].argsort(axis=1)
        near[rows], lower[rows] = np.take_along_axis(near[rows], order, axis=1), np.take_along_axis(lower[rows], order, axis=1)
    if near.shape[1] > kept:
        outer = np.minimum(outer, lower[:, kept:].min(axis=1))
        near, lower = near[:, :kept], lower[:, :kept]
    more = ((0, 0), (0, kept - near.shape[1]))
    near, lower = np.pad(near, more), np.pad(lower, more, constant_values=np.inf)
    if len(rest):
        code[rest], near[rest], lower[rest], outer[rest] = _search_all(x[rest], book, kept)
        uncertain[rest] = kept + 1
    return code, near, lower, outer, uncertain


def _below(bounds: np.ndarray) -> np.ndarray:
    """Bounds as 32-bit floats, none above its value."""
    return np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(rows.ravel(), kind))


def _assign(books: np.ndarray, kept: int, moved: np.ndarray | None):
    """Every part's nearest entry and new bounds; ``books`` is by part, entry
    and component, ``moved`` by part and entry."""
    def run(batches):
        step = max(1, AT_ONCE // max(books.shape[2] * PARTS, ENTRIES))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            n = batch.num_rows
            x = _matrix(batch.column("vector"), PARTS * books.shape[2]).reshape(n, PARTS, -1)
            if moved is not None:
                old = {c: batch.column(c).flatten().to_numpy().reshape(n, PARTS, -1) for c in ("code", "near", "lower", "outer")}
            found, error = [], np.zeros(n, np.int64)
            for p in range(PARTS):
                known = moved is not None and (old["code"][:, p, 0], old["near"][:, p], old["lower"][:, p].astype(np.float64), old["outer"][:, p, 0].astype(np.float64))
                found.append(nearest_entries(x[:, p], books[p], kept, known or None, None if moved is None else moved[p]))
                error += ((x[:, p].astype(np.int64) - books[p][found[-1][0]]) ** 2).sum(axis=1)
            code, near, lower, outer, reached = (np.stack(parts, axis=1) for parts in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _lists(code, pa.int16()), _lists(near.reshape(n, -1), pa.int16()),
                 _lists(_below(lower.reshape(n, -1)), pa.float32()), _lists(_below(outer), pa.float32()), pa.array(reached.max(axis=1), pa.int32()), pa.array(error)],
                ["vec_id", "label", "vector", "code", "near", "lower", "outer", "reached", "error"])
    return run


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floored mean of its parts."""
    width = books.shape[2]
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.get("code", p).alias("entry"), F.slice("vector", p * width + 1, width).alias("x")) for p in range(PARTS)])
    sums = assigned.select(F.inline(parts)).groupBy("part", "entry").agg(
        F.count("*").alias("n"), F.array(*[F.coalesce(F.sum(F.get("x", i)), F.lit(0)) for i in range(width)]).alias("sums"))
    new = books.copy()
    for row in sums.toLocalIterator():
        new[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
    return new


def trained_codes(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error, ...) of all usable ``vectors`` and the final
    codebooks, by part, entry and component.

    A vector is usable if neither it nor a component is null, infinite or NaN.
    Its components are floored to whole 1/SCALE.  The codebooks start as the
    parts of the ENTRIES smallest vec_ids, or of all vectors if they are fewer.
    Vectors shorter than the longest, or not divisible by PARTS, end in zeros.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("embedding"))
    table = stored(rows.mapInArrow(_whole_numbers, "vec_id long, label string, vector array<int>"), "whole-vectors")
    width = -(-(table.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS)
    first = table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow().column("vector").combine_chunks()
    books = _matrix(first, PARTS * width).reshape(len(first), PARTS, width).transpose(1, 0, 2).astype(np.int64)
    moved, kept = None, KEPT
    for i in range(rounds + 1):
        table = stored(table.mapInArrow(_assign(books, kept, moved), STATE), f"codes-{i}")
        if i < rounds:
            new = _means(table, books)
            moved, books = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + 1e-9), new
            needed = table.agg(F.percentile_approx("reached", ENOUGH)).first()[0] or 0
            kept = max(FEWEST, min(KEPT, needed + 1))
    return table, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written in decimal and parted by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of ``vectors``
    (vec_id, embedding, label): two hex digits for each part, the squared error
    in whole 1/SCALE, and its sum over the vectors of the same label.

    Repeated rows are coded each for itself; an empty table gives no rows.
    """
    table, books = trained_codes(vectors)
    hexed = F.lower(F.concat(*[F.lpad(F.hex(F.get("code", p)), 2, "0") for p in range(PARTS)]))
    coded = table.select("vec_id", hexed.alias("code"), "error", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")).alias("group"))
    errors = coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return with_groups(coded, "group", errors).select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
