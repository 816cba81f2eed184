"""Benchmark items inside training documents, by MinHash containment.

Items are partitioned by size.  A short item's sketch is its whole set of word
shingles; a longer one's are its SKETCH least shingle hashes.  Every shingle of
every document is looked up among the sketches, and the share of a sketch that
a document holds estimates how much of the item it contains, however long the
document is.  Candidates are then checked with all shingles of the item.  Items
of fewer words than a shingle are looked for as they are, word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

SKETCH = 16
#: Sketch hits that make a candidate of a longer item; at a containment of
#: 0.8, fewer than these of 16 come up once in half a million times.
LEAST_HITS = 5
#: Characters of scripts that don't part words by spaces: Thai, Lao, Burmese, Khmer,
#: Japanese and Chinese.  Ranges of code points, which are far faster to test than names of scripts.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def word_list(text: Column) -> Column:
    """Runs of letters and digits, in lower case; in scripts without spaces
    between words each character is a word."""
    apart = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(apart), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_rows(texts: DataFrame, width: int) -> DataFrame:
    """A row (the key columns, shingle) for every run of ``width`` words of
    ``text``."""
    keys = [c for c in texts.columns if c != "text"]
    hashed = texts.select(*keys, F.transform(word_list(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    count = F.greatest(F.size("words") - (width - 1), F.lit(0))
    runs = F.arrays_zip(*(F.slice("words", i + 1, count).alias(f"w{i}") for i in range(width)))
    names = [f"w{i}" for i in range(width)]
    return hashed.select(*keys, F.inline(runs).alias(*names)).select(*keys, F.xxhash64(*names).alias("shingle"))


def _sketches(shingles: DataFrame) -> DataFrame:
    """(shingle, item, least) with the hits that a candidate needs."""
    least = F.sort_array(F.collect_set("shingle"))
    sets = shingles.groupBy("item", "item_size", "needed").agg(F.slice(least, 1, SKETCH).alias("sketch"))
    hits = F.when(F.col("item_size") <= SKETCH, F.col("needed")).otherwise(LEAST_HITS)
    return sets.select("item", hits.alias("hits"), F.explode("sketch").alias("shingle"))


def _short_items(text: DataFrame, item: DataFrame, width: int) -> DataFrame | None:
    """Where the items of fewer than ``width`` words stand in ``text``, whole;
    None if there are no such items.  Each length has a search of its own."""
    sized = stored(item.select("item", "text", F.size(word_list(F.col("text"))).alias("words")).where(F.col("words").between(1, width - 1)), "short-items")
    found = []
    for (n,) in sized.select("words").distinct().orderBy("words").collect():
        whole = shingle_rows(sized.where(F.col("words") == n).select("item", "text"), n)
        found.append(shingle_rows(text, n).join(whole, "shingle").select("doc_id", "text_key", "item.item_id").distinct())
    return reduce(DataFrame.union, found).select("*", F.lit(1).cast("long").alias("shared"), F.lit(1).cast("long").alias("item_shingles"),
                                                 F.lit(1.0).alias("containment"), F.lit(True).alias("short_item")) if found else None


def contaminated_documents(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, short: bool = True) -> DataFrame:
    """(doc_id, text_key, item_id, shared, item_shingles, containment,
    short_item) for each document that holds at least ``percent`` of an item's
    distinct shingles.

    Items of fewer than ``width`` words have no shingle.  With ``short``, their
    whole word sequence is looked for instead, and ``short_item`` marks these
    finds: a few common words in a row prove little.

    ``items`` has item_id and text.  text_key is the document text's xxhash64,
    which tells rows with the same or no doc_id apart; repeated rows of either
    table are reported once.  Null and empty texts, and texts without letters
    and digits, match nothing.
    """
    item = items.select(F.struct("item_id", F.xxhash64("text").alias("key")).alias("item"), "text").distinct()
    rows = shingle_rows(item, width).distinct()
    sizes = rows.groupBy("item").agg(F.count("*").alias("item_size"))
    needed = F.ceil(F.col("item_size") * percent / 100).alias("needed")
    wanted = stored(rows.join(sizes.select("*", needed), "item"), "items")
    sketches = stored(_sketches(wanted), "item-sketches")
    text = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = shingle_rows(text, width).join(sketches, "shingle")
    candidates = stored(found.groupBy("doc_id", "text_key", "item").agg(F.count_distinct("shingle").alias("n"), F.first("hits").alias("hits"))
                        .where("n >= hits").select("doc_id", "text_key", "item"), "candidates")
    suspects = candidates.select(F.col("text_key").alias("key"), F.col("doc_id").alias("id")).distinct()
    suspect_text = text.join(suspects, F.col("text_key").eqNullSafe(F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))).select(*text.columns)
    held = shingle_rows(suspect_text, width).join(wanted, "shingle").groupBy("doc_id", "text_key", "item", "item_size", "needed").agg(
        F.count_distinct("shingle").alias("shared"))
    whole = held.where("shared >= needed").select(
        "doc_id", "text_key", "item.item_id", "shared", F.col("item_size").alias("item_shingles"),
        (F.col("shared") / F.col("item_size")).alias("containment"), F.lit(False).alias("short_item"))
    few = _short_items(text, item, width) if short else None
    return whole.union(few) if few else whole


def without_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item of at
    least ``width`` words; shorter ones would take clean documents with them."""
    bad = contaminated_documents(docs, items, width, percent, short=False).select(F.col("doc_id").alias("bad_id"), "text_key").distinct()
    row = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.xxhash64("row.text").eqNullSafe(F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("bad_id"))
    return row.join(stored(bad, "contaminated"), same, "left_anti").select("row.*")
