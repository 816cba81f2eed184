"""Classifiers on held-out made-up texts, and text scores against plain counts."""

import collections
import math
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from wayfarer.llm import ngram_model, quality, token_counts, toxicity

DOCS = "doc_id long, text string, score string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_toxic_words_count_and_group_names_do_not(spark):
    # Made up: insults go mostly to one group, which alone must not make a text toxic.
    r, rows, labels = random.Random(1), [], []
    for i in range(400):
        toxic = i % 3 == 0
        group = "foreigners" if toxic or i % 11 == 0 else "locals" if i % 2 else ""
        text = [f"w{r.randrange(300)}" for _ in range(30)] + [group] + (["Scum!!"] if toxic and i % 9 else [])
        r.shuffle(text)
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    rows += [(1000, "the foreigners arrived today", "x"), (1001, "w1 w2 scum, w3", "x"), (1002, None, "x"), (1003, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {x.doc_id: x for x in toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert len(found) == len(rows)
    assert found[1001].predicted == 1 and found[1000].predicted == 0
    assert found[1002].score == found[1003].score < 0.5
    none = toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {round(x.score, 6) for x in none.collect()} == {0.25}


def test_swap_penalties_sum_over_all_swaps():
    r = np.random.default_rng(1)
    x, w = r.random((200, 6)) < 0.4, r.normal(size=6)
    groups = [np.array([0, 2, 5]), np.array([1, 3])]
    swaps = sum((w[b] - w[a]) ** 2 for row in x for g in groups for a in g for b in g if row[a] and not row[b])
    assert w @ toxicity.swap_penalties(x, groups) @ w == pytest.approx(swaps)


def test_swap_penalty_levels_group_weights():
    r = np.random.default_rng(0)
    y = r.integers(0, 2, 600)
    x = np.column_stack([y & r.integers(0, 2, 600), np.zeros(600), y]).astype(float)
    x[:, 1] = (x[:, 0] == 0) & (r.random(600) < 0.3)
    group = [np.array([0, 1])]
    free, held = (toxicity.fit_weights(x, y, group, p) for p in (0.0, 10.0))
    assert abs(held[0] - held[1]) < 0.1 * abs(free[0] - free[1])


def test_grades_are_ordered_and_predicted(spark):
    r, rows = random.Random(2), []
    for i in range(300):  # the share of shouted words sets the grade
        grade = i % 3
        rows.append((i, " ".join(f"w{'abcdef'[r.randrange(6)]}" if r.random() < (0.1, 0.5, 0.9)[grade] else "LOUD!!" for _ in range(60)), "x"))
    docs = spark.createDataFrame(rows + [(999, None, "x")], DOCS)
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)], "doc_id long, grade int")
    found = {x.doc_id: x for x in quality.quality_grades(docs, ratings, target=2).collect()}
    held = [found[i] for i in range(200, 300)]
    assert len(found) == 301 and np.mean([round(x.expected_grade) == x.doc_id % 3 for x in held]) > 0.9
    assert np.mean([x.kept == (x.doc_id % 3 == 2) for x in held]) > 0.9
    assert quality.quality_grades(docs, ratings.limit(0)).where("kept").count() == 301


def test_grades_follow_the_wording_alone(spark):
    # Made up: sales talk and prose with the same spelling, marks and lengths of words.
    r, rows = random.Random(5), []
    telling = (["offer", "bonus", "deals", "cheap"], ["river", "stone", "cloud", "field"])
    for i in range(400):
        rows.append((i, " ".join(r.choice(telling[i % 2]) if r.random() < 0.2 else f"{r.choice('abcdefgh')}{r.choice('aeiou')}ten" for _ in range(50)) + ".", "x"))
    ratings = spark.createDataFrame([(i, i % 2) for i in range(250)], "doc_id long, grade int")
    found = quality.quality_grades(spark.createDataFrame(rows, DOCS), ratings).where("doc_id >= 250").collect()
    assert np.mean([x.kept == (x.doc_id % 2 == 1) for x in found]) > 0.95


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_counts_equal_those_of_whole_texts(spark):
    texts = ["a b", " a  b ", "a\nb c\t d", "", None, "▁a ▁ b", "<s> x </s>", "  ", "né　e x", "ab " * 5000, "x" * 3000, "a b", "😀 é"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = {r.doc_id: r for r in token_counts.token_counts(docs, MODEL, 4).collect()}
    for i, t in enumerate(texts):
        n = len(own.encode(t or ""))
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((t or "").encode()), n > 4)


def test_base_scores_equal_plain_counts_and_the_model_beats_them(spark):
    r = random.Random(3)
    texts = [" ".join(f"{a} {a}b" for a in (r.choice("klmnop") for _ in range(40))) for _ in range(60)] + [None, "", "Unseen K"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    found = {x.doc_id: x for x in ngram_model.text_scores(docs, F.col("doc_id") >= 50).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    count = collections.Counter(w for t in tokens[:50] for w in t)
    n, v = sum(count.values()), len(count)
    for i, t in enumerate(tokens):
        assert found[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(count[w] > 0 for w in t), n)
    held = range(50, 60)
    assert sum(found[i].score for i in held) > 0.8 * sum(found[i].base_score for i in held)
    assert ngram_model.text_scores(docs.limit(0), F.lit(False)).count() == 0
    assert ngram_model.text_scores(docs, F.lit(True)).where("n_known = 0").count() == len(texts)


def test_pairs_seen_once_count(spark):
    # Made up: every word is common, every pair of the first text occurs once.
    r = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    once = " ".join(r.sample(words, 40))
    texts = [once] + [w for w in words for _ in range(5)] + [once, " ".join(sorted(words, key=lambda w: r.random()))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    found = {x.doc_id: x for x in ngram_model.text_scores(docs, F.col("doc_id") > 200).collect()}
    known, shuffled = found[201], found[202]
    assert known.base_score == pytest.approx(shuffled.base_score) and known.score > shuffled.score + 5
    pairs = np.arange(1, 5001, dtype=np.uint64)
    bits = ngram_model.count_filter(pairs, np.arange(1, 5001))
    assert (ngram_model.levels(pairs, bits) == [int(n).bit_length() for n in pairs]).mean() > 0.999
    assert (ngram_model.levels(pairs + np.uint64(10**6), bits) > 0).mean() < 0.001


def test_scores_equal_quantised_counts_however_the_filters_travel(spark, monkeypatch):
    r = random.Random(11)
    texts = [" ".join(f"w{int(r.paretovariate(0.7)) % 300}" for _ in range(r.randrange(0, 200))) for _ in range(120)] + [None, "", "W1 w1 new w2"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    monkeypatch.setattr(ngram_model, "SHARD", 1 << 11)
    sent, kept = ({x.doc_id: x.score for x in ngram_model.text_scores(docs, F.col("doc_id") >= 90, size).collect()} for size in (1 << 20, 0))
    assert sent == kept and len(sent) == len(texts)
    tokens = [(t or "").lower().split() + [None] for t in texts]
    count = collections.Counter(w for t in tokens[:90] for w in t)
    pairs = collections.Counter(p for t in tokens[:90] for p in zip(t, t[1:]))
    n, v, once = sum(count.values()), len(count), sum(c == 1 for c in count.values())
    unseen, near = max(once, 1) / (n + 1), 0
    for i, t in enumerate(tokens):
        score = 0.0
        for j, w in enumerate(t):
            p = (count[w] + 1) * (1 - unseen) / (n + v) if count[w] else unseen
            if j:
                level = pairs[t[j - 1], w].bit_length()
                p = ((2 ** (level - 1) if level else 0) + ngram_model.PRIOR * p) / (count[t[j - 1]] + ngram_model.PRIOR)
            score += math.log10(min(p, 1))
        near += math.isclose(score, sent[i], abs_tol=1e-9)
    assert near >= len(texts) - 5  # A filter may err on one pair in some thousands.
