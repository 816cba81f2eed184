"""Filter audit, vector codes and line rules against plain versions."""

import hashlib
import itertools
import os
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wayfarer.llm import filter_audit, jobs, line_rules, vector_codes
from wayfarer.llm.tables import with_groups

LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filter_audit_equals_its_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert_same_rows(jobs.audit_filters(spark, folder), con.execute(jobs.oracle_queries()["filter_audit"]).fetchdf())


def test_filter_audit_counts_rows_with_nulls_and_repeats(spark):
    # Made-up documents: (id, text, source, a column whose name clashes).
    rows = [(1, None, None, "x"), (2, "", "", "x"), (2, "", "", "x"), (None, "", "a", "x"), (3, "SHOUT #1 " * 60, "a", "x"),
            (4, " ".join(f"w{i}" for i in range(60)), "a", "x"), (4, " ".join(f"w{i}" for i in range(60)), "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(3, 1, 1), (3, None, 0), (4, 1, 0), (None, 1, 1), (1, 1, 0)], LABELS)
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_audit(docs, labels).collect()}
    assert len(found) == 2 * 600
    first = found["", "EABCD", 1]
    assert (first.removed, first.kept, first.unique_fails, first.good_lost) == (2, 1, 0, 0)
    assert (found["", "EABCD", 2].removed, found["", "EABCD", 2].redundant, found["", "EABCD", 2].good_lost) == (1, 2, 1)
    last = found["a", "ABCDE", 5]
    assert (last.kept, found["a", "ABCDE", 2].removed, found["a", "ABCDE", 2].toxic_lost) == (2, 1, 1)
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0


def test_sorted_lists_merge_like_sets():
    r = np.random.default_rng(3)
    for n, m in itertools.product((0, 1, 5, 200), repeat=2):
        a, b = (np.unique(r.integers(0, 300, k)) for k in (n, m))
        assert filter_audit.minus(a, b).tolist() == sorted(set(a) - set(b))
        assert filter_audit.union(a, b).tolist() == sorted(set(a) | set(b))


def test_frequent_and_rare_keys_find_their_groups(spark):
    rows = spark.createDataFrame([("hot" if i % 2 else f"k{i}" if i % 4 else None, i) for i in range(4000)], "key string, i long")
    groups = rows.where("key is not null").groupBy("key").agg(F.min("i").alias("least"), F.count("*").alias("n"))
    found = {r.i: r.least for r in with_groups(rows, "key", groups).collect()}
    assert found == {i: 1 if i % 2 else i if i % 4 else None for i in range(4000)}


def plain_codes(vectors):
    """The same codes by measuring every part against every entry, every round."""
    kept = sorted((v, x, y) for v, x, y in vectors if x is not None and all(c is not None and np.isfinite(c) for c in x))
    x = np.array([[int(np.floor(1024 * float(c))) for c in v] for _, v, _ in kept], np.int64).reshape(len(kept), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    measure = lambda: np.stack([((x[:, None, p] - books[p][None]) ** 2).sum(axis=2) for p in range(4)], axis=1)
    for _ in range(4):
        code = measure().argmin(axis=2)
        for p in range(4):
            for e in np.unique(code[:, p]):
                own = x[code[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    squares = measure()
    code, error = squares.argmin(axis=2), squares.min(axis=2).sum(axis=1)
    by_label = {y: sum(int(e) for e, k in zip(error, kept) if k[2] == y) for y in {k[2] for k in kept}}
    said = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((v, "".join(f"{c:02x}" for c in codes), int(e), by_label[y], said) for (v, _, y), codes, e in zip(kept, code, error))


def test_vector_codes_equal_a_plain_search(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 16))
    rows = [(int(i), [float(c) for c in np.float32(centres[i % 40] + r.normal(size=16) * 0.2)], int(i % 7) if i % 5 else None) for i in range(3000)]
    rows += [(i, rows[7][1], 1) for i in range(3000, 3400)]  # one very common vector
    rows += [(5000, None, 1), (5001, [1.0] * 15 + [None], 1), (5002, [1.0] * 15 + [float("nan")], 2), (5003, [float("inf")] + [1.0] * 15, None)]
    rows = [(v, x, y) for v, x, y in rows]
    schema = "vec_id long, embedding array<float>, label int"
    found = sorted(map(tuple, vector_codes.vector_codes(spark.createDataFrame(rows, schema)).collect()))
    assert found == plain_codes(rows)
    # Nearly all vectors alike: most entries tie and stay unused.
    alike = [(i, [0.5] * 8 if i % 50 else [i / 100.0] * 8, 1) for i in range(600)]
    assert sorted(map(tuple, vector_codes.vector_codes(spark.createDataFrame(alike, schema)).collect())) == plain_codes(alike)


def test_vector_codes_of_odd_tables(spark, odd):
    schema = "vec_id long, embedding array<double>, label int"
    assert vector_codes.vector_codes(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [1e300, 2.0, 3.0], None), (1, [1e300, 2.0, 3.0], None), (None, [], 3)], schema)
    assert {r.error for r in vector_codes.vector_codes(few).collect()} == {0}
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    if len({len(x) for _, x, _ in rows if x}) == 1 and all(v is not None for v, _, _ in rows):
        key = lambda r: (r[0], r[1])
        assert sorted(((r.vec_id, r.code) for r in jobs.compress_vectors(spark, odd).collect())) == sorted(map(key, plain_codes(
            [(v, x, -1 if y is None else y) for v, x, y in rows])))


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = (text or "").split("\n")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_line_rules_count_like_a_plain_version(spark):
    texts = [None, "", " \n\t\n", "a", "a b c a b c", "a b c a b\nc a\n\na\na \na", "é* <x> &|\né* <x> &|", "A b c a b c", "x\r\nx\r\nx",
             "one two three\n" * 40, "long" * 30000 + " end", "\x1f\x85 　 x"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts)], "doc_id long, text string, kept string")
    found = line_rules.line_rules(docs, spark.createDataFrame([], LABELS)).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        expected = plain_counts((texts + texts)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, (texts + texts)[r.doc_id][:50]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept != r.base_failed


def test_decoding_finds_the_best_marks():
    r = np.random.default_rng(5)
    owner = np.repeat([0, 1, 2, 3], [1, 7, 3, 7])
    emission, change = r.normal(size=len(owner)), r.normal(size=(2, 2))
    marks = line_rules.decode(emission, owner, change)
    chance, changes = line_rules._expected(emission, change, *line_rules._places(owner))
    expected = np.zeros(len(owner))
    seen = np.zeros((2, 2))
    for text in range(4):
        own = np.flatnonzero(owner == text)
        paths = list(itertools.product((0, 1), repeat=len(own)))
        scores = np.array([emission[own] @ p + sum(change[a, b] for a, b in zip(p, p[1:])) for p in paths])
        assert tuple(marks[own].astype(int)) == paths[scores.argmax()]
        weights = np.exp(scores) / np.exp(scores).sum()
        expected[own] = weights @ np.array(paths)
        for p, w in zip(paths, weights):
            for a, b in zip(p, p[1:]):
                seen[a, b] += w
    np.testing.assert_allclose(chance, expected, atol=1e-9)
    np.testing.assert_allclose(changes, seen, atol=1e-9)


def test_content_decides_held_out_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    verdicts = line_rules.line_rules(docs, labels.where("doc_id % 3 > 0")).where("not base_failed").join(labels.where("doc_id % 3 = 0"), "doc_id")
    good, bad = (verdicts.where(F.col("quality") == q).agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.95 and bad < 0.2
