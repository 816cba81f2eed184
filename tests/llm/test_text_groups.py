"""Near duplicates and benchmark items against brute force, on made-up texts."""

import random

from wayfarer.llm.decontamination import contaminated_documents, without_contaminated
from wayfarer.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from wayfarer.llm.shingles import BLOCK, word_hashes

DOCS = "doc_id long, text string, node string"


def words(seed, n):
    return [f"w{random.Random(f'{seed}.{i}').randrange(10**6)}" for i in range(n)]


def shingles(text, width):
    w = (text or "").encode().lower().split()  # lowers ASCII letters alone
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def components(rows, width, percent):
    sets = [shingles(t, width) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for g, (i, _, _) in zip(group, rows):
        ids[g] = min(ids.get(g, i), i)
    return {(i, len(s), ids[g]) for g, s, (i, _, _) in zip(group, sets, rows)}


def test_word_hashes_do_not_depend_on_blocks():
    long = b"Ab " * BLOCK + b"x" * (3 * BLOCK) + b"\tab"
    h = word_hashes(long)
    assert len(h) == BLOCK + 2 and len(set(h[:BLOCK])) == 1 and h[-1] == h[0] != h[-2]
    assert len(word_hashes(None)) == len(word_hashes(b" \n")) == 0


def test_groups_equal_brute_force_also_in_large_clusters(spark):
    base, rows = words("base", 120), []
    for i in range(180):  # edits of one text: some link directly, some through others, some not at all
        r, w = random.Random(i), list(base)
        for _ in range(r.randrange(8)):
            w[r.randrange(len(w))] = f"edit{r.random()}"
        rows.append((1000 + i, " ".join(w), "x"))
    rows += [(1, "A b\tc d", "x"), (2, "a B c d", "x"), (3, "one two", "x"), (4, "One two", "x"), (5, None, "x"), (6, "", "x"),
             (7, "  ", "x"), (8, " ".join(words("other", 30000)), "x"), (9, "É a b c", "x"), (10, "é a b c", "x")]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == components(rows, 3, 85)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(words("t", 40))
    rows = [(2, text, "b"), (1, text.upper(), "a"), (1, text.upper(), "a"), (None, text, "c"), (3, None, "d"), (None, "alone here", "e")]
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted(r.node for r in kept.collect()) == ["a", "d", "e"]
    assert without_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_benchmark_items_are_found_in_long_texts(spark):
    items = {1: words("i", 40), 2: words("j", 12), 3: ["too", "short"]}
    cut = items[1][:33]  # 29 of 36 shingles
    less = items[1][:31]  # 27 of 36
    docs = [(1, " ".join(words("d", 9000) + items[1] + words("e", 900)), "x"), (2, ", ".join(items[2]).upper(), "x"),
            (3, " ".join(cut), "x"), (4, " ".join(less), "x"), (5, None, "x"), (None, " ".join(items[2]), "x"), (6, "too short", "x")]
    docs, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        [(k, " ".join(v)) for k, v in items.items()] + [(4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.shared, r.item_shingles) for r in contaminated_documents(docs, bench).collect()}
    assert found == {(1, 1, 36, 36), (2, 2, 8, 8), (3, 1, 29, 36), (None, 2, 8, 8), (6, 3, 1, 1)}
    clean = without_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6]
    assert without_contaminated(docs, bench.limit(0)).count() == 7


def test_items_of_any_length_are_found_like_by_brute_force(spark):
    # Made-up items of 1 to 50 words, and a question in a script without spaces.
    r = random.Random(11)
    items = [(n, " ".join(words(f"item{n}", n))) for n in (1, 2, 3, 4, 5, 6, 9, 20, 21, 50)] + [(100, "\u4eca\u5929\u5929\u6c14\u600e\u4e48\u6837"), (101, None), (102, "!?")]
    docs = [(i, " ".join(words(f"pad{i}", 30) + [items[i % 11][1]] + words(f"end{i}", 30)), "x") for i in range(44)]
    docs += [(50 + n, " ".join(w for w in items[n][1].split() if r.random() < 0.9), "x") for n in range(10)] + [(70, None, "x"), (71, "", "x")]
    apart = lambda text: [w for w in "".join(f" {c} " if "\u4e00" <= c <= "\u9fff" else c for c in text or "").split() if w.isalnum()]
    expected = set()
    for doc, text, _ in docs:
        for item, said in items:
            w, own = apart(text), apart(said)
            width = min(5, len(own))
            runs = lambda v: {tuple(v[i:i + width]) for i in range(len(v) - width + 1)}
            if own and len(runs(w) & runs(own)) * 100 >= 80 * len(runs(own)):
                expected.add((doc, item, len(own) < 5))
    table = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id, x.short_item) for x in contaminated_documents(table, benchmark).collect()}
    assert found == expected and len(expected) >= 44
    kept = {x.doc_id for x in without_contaminated(table, benchmark).collect()}
    assert kept == {d[0] for d in docs} - {d for d, _, short in expected if not short}
