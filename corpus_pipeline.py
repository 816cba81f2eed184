"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last adds how many copies of each the mix holds.  ``run``
stores every stage's result in the shared checkpoint folder before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import without_contaminated
from wayfarer.llm.jobs import read
from wayfarer.llm.mixing import mixed, word_count
from wayfarer.llm.near_duplicates import without_near_duplicates
from wayfarer.llm.pseudonyms import pseudonymised
from wayfarer.llm.tables import stored
from wayfarer.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def hide_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    count = max(docs.columns, key=len) + "_"  # a name that no column has
    hidden = pseudonymised(docs, count=count)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars"))
        hidden = hidden.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return hidden.drop(count)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix's documents with ``copies``, in place of any column of that name."""
    mix = mixed(docs, word_count(F.col("text")), F.col("source")).where("copies > 0")
    return mix.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_values", hide_personal_values),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
