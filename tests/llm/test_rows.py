"""Mixing, vector search, pseudonyms and chats on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from wayfarer.llm import chat_format, mixing, pseudonyms, vector_search


def test_mix_meets_targets_with_whole_copies(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 4}", 10 + i * i % 190, "x") for i in range(700)] + [(700, "tiny", 1, "x"), (701, "none", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, row string")
    found = mixing.mixed(docs, F.col("words"), F.col("source")).collect()
    assert len(found) == 702 and {r.copies for r in found} <= {0, 1, 2, 3}
    by = {}
    for r in found:
        by.setdefault(r.doc.source, []).append(r)
    assert abs(sum(g[0].target for g in by.values()) - sum(r[2] for r in rows)) < 1e-3
    assert by["tiny"][0].target == 3 and by["none"][0].target == 0
    for name, g in by.items():
        assert g[0].source_size == sum(r.size for r in g)
        if name not in ("tiny", "none"):
            assert abs(sum(r.copies * r.size for r in g) - g[0].target) < 0.01 * g[0].target
    assert mixing.mixed(docs.limit(0), F.col("words"), F.col("source")).count() == 0


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(300, 6)) * r.lognormal(0, 1.5, size=(300, 1))
    x[100:110] = x[5]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (None, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(f.query_id, f.rank, f.vec_id, f.score) for f in vector_search.top_k(table, F.col("vec_id") % 5 == 0).collect()}
    whole, expected = np.floor(256 * x), set()
    for q in range(0, 300, 5):
        score = whole @ whole[q]
        score[q] = -np.inf
        expected |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(np.lexsort((np.arange(300), -score))[:5])}
    assert found == expected


def test_mix_meets_targets_with_repeated_rows(spark):
    """Source a is one row 5,000 times; b and c have rows of their own."""
    rows = [(1, "a", 7)] * 5000 + [(i, "b", 7) for i in range(10, 4010)] + [(i, "c", i % 90) for i in range(5000, 5900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    taken = []
    for parts in (2, 5):
        found = mixing.mixed(docs.repartition(parts), F.col("words"), F.col("source"))
        taken.append(sorted((x.doc_id, x.copies) for x in found.select("doc.doc_id", "copies").collect()))
        for x in found.groupBy("doc.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
            assert abs(x.taken - x.target) <= 7, x
    assert taken[0] == taken[1] and len(taken[0]) == len(rows)
    assert {c for _, c in taken[0]} <= {0, 1, 2, 3}


def test_mixes_agree_however_the_table_is_cut(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = []
    for n in (2, 5):
        mix = mixing.mixed(docs.repartition(n), F.col("size"), F.col("source"))
        taken.append(sorted((x.doc_id, x.copies) for x in mix.select("doc.doc_id", "copies").collect()))
    assert taken[0] == taken[1]


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal values.
    card, date, phone = "4111 1111 1111 1111", "2024-02-29", "+1 (743) 555-3824"
    text = f"{card}; {date} {phone}, 743-555-3824 a.b1@mail.example.com 10.0.0.255"
    plain = "In 1999 we sold 4111 1111 1111 1112 at 3.14, v1.2.3 on 2023-02-30"
    docs = spark.createDataFrame([(1, text), (2, "see 4111111111111111"), (3, plain), (4, None), (5, "")], "n long, text string")
    rows = {r.n: r for r in pseudonyms.pseudonymised(docs, b"key").collect()}
    new = rows[1].text.replace(";", "").replace(",", "")
    assert rows[1].n_replaced == 6 and not any(v in rows[1].text for v in (card, date, phone, "a.b1@", "10.0.0.255"))
    digits = new[:19].replace(" ", "")
    assert rows[2].text == f"see {digits}" and pseudonyms._check_digit(digits[:-1]) == digits[-1]
    kinds = [k for _, _, k in pseudonyms.personal_values(rows[1].text)]
    assert kinds == ["card", "date", "phone", "phone", "email", "ip"]
    assert (rows[3].text, rows[3].n_replaced, rows[4].text, rows[5].text) == (plain, 0, None, "")
    assert len({pseudonyms.permute(f"{i:03}", pseudonyms.DIGITS, b"key") for i in range(1000)}) == 1000


def test_pseudonyms_of_odd_digits_and_names(spark):
    # Made-up values; the first has digits of another script.
    texts = ["\u0661\u0662\u0663-\u0664\u0665-\u0666\u0667\u0668\u0669 \uff11", "on 1/5/2024", "on 01/05/2024", "1 2 3 4 5 6 7 8 9 0 " * 2000, None]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymised(docs, b"key").collect()}
    assert rows[0].text == texts[0] and rows[0].n_replaced == 0 and rows[4].text is None
    day, month, _ = rows[1].text[3:].split("/")
    assert rows[1].n_replaced == 1 and rows[2].text[3:].split("/")[:2] == [day.zfill(2), month.zfill(2)]
    assert len(rows[3].text) == len(texts[3])
    kept = corpus_pipeline.hide_personal_values(spark, docs, "").collect()
    assert {r.n_replaced for r in kept} == {"own"}


def test_cards_are_found_beside_other_numbers():
    # Made-up card numbers with a right check digit.
    for card in ("4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005"):
        for text in ("{}", "{} 123", "{} 12/25", "{} 12 25 123", "5 {}", "5 {} 123", "12/25 {}", "1 2 3 4 5 6 {} 123", "{0} {0}", "{}-123", "no. 7 {}, 3"):
            said = text.format(card)
            found = [said[a:b] for a, b, kind in pseudonyms.personal_values(said) if kind == "card"]
            assert found == [card] * text.count("{"), said
    kinds = lambda text: [k for _, _, k in pseudonyms.personal_values(text)]
    assert kinds("4111 1111 1111 1111 743-555-3824") == ["card", "phone"]
    assert kinds("4111 1111 1111 1112 123") == kinds("x-4111111111111111") == kinds("3.4111111111111111") == []


def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "<|end|> &lt;|role:assistant|>"), (1, 1, "assistant", "<|next|>a"), (1, 2, "assistant", None), (1, 3, None, "\\&amp;"),
             (2, None, "assistant", "x"), (2, 5, "assistant", "x"), (2, 5, "assistant", "x"), (None, 1, "a|>b", "")]
    chats = chat_format.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in chats.select("*", chat_format.parsed_turns(F.col("formatted")).alias("turns")).collect()}
    for conv, r in read.items():
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
        assert "".join(s.text for s in r.segments) == r.formatted
    assert read[2].formatted == "<|role:assistant|>x<|next|>x<|next|>x<|end|>"
    learnt = {r.conv_id: r.loss_chars for r in chat_format.chat_digest(chats).collect()}
    assert learnt == {1: len("<|next|>a"), 2: 3, None: 0}


def test_pipeline_stages_keep_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs.limit(0), docs.limit(60)):
            kept = stage(spark, rows, odd)
            assert kept.columns[:5] == docs.columns, name
            assert kept.count() <= rows.count()
