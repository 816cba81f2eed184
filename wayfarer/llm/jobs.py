"""Named jobs over a folder of corpus tables: each takes (spark, folder).

Tables are read from ``{folder}/{name}.parquet``: documents (doc_id, text,
source), labels (doc_id, toxic, quality), benchmark (item_id, text),
embeddings (vec_id, embedding) and conversations (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (chat_format, decontamination, filter_audit, line_rules, mixing, near_duplicates,
                          ngram_model, pseudonyms, quality, token_counts, toxicity, vector_codes, vector_search)

TOKEN_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold by the checksum of its id: stable, and even enough."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out fifth."""
    labels = read(spark, folder, "labels").where(fold(5) != 0)
    scores = toxicity.toxicity_scores(read(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.mixed(docs, F.col("size"), F.col("source"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, similarity 0.85."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), width=3, percent=85)


def hide_personal_values(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonyms.pseudonymised(read(spark, folder, "documents"))


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is kept."""
    ratings = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    return quality.quality_grades(read(spark, folder, "documents"), ratings)


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document; the model lies in ``tokenizers``, by default
    the folder that TOKENIZER_DIR names."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKEN_MODEL)
    return token_counts.token_counts(read(spark, folder, "documents"), model)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return ngram_model.text_scores(read(spark, folder, "documents"), fold(7) == 2)


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.filter_audit(read(spark, folder, "documents"), read(spark, folder, "labels"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of every vector, with its error."""
    return vector_codes.vector_codes(read(spark, folder, "embeddings"))


def judge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return line_rules.line_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))


def oracle_queries() -> dict[str, str]:
    """Reference SQL (DuckDB dialect), by the name of its operator's module."""
    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
