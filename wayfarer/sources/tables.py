"""Typed readers of the route-planning log tables.

Each table is read from Parquet and projected onto its declared schema, so
every downstream job sees the same column names and types whatever the
writer inferred.  Only a ``select`` with casts is added on top of the scan:
Catalyst still prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import schemas

# Table name -> declared schema of the log and side tables.
TABLE_SCHEMAS = {
    "trip_queries_train": schemas.QUERIES,
    "trip_queries_test": schemas.QUERIES,
    "trip_plans_train": schemas.PLANS,
    "trip_plans_test": schemas.PLANS,
    "trip_choices": schemas.CHOICES,
    "user_profiles": schemas.PROFILES,
    "subway_lines": schemas.SIDE_DOCUMENTS,
    "weather_days": schemas.SIDE_DOCUMENTS,
}


# The tables that the service logs, and its users' profiles.
LOG_TABLES = ("trip_queries_train", "trip_queries_test", "trip_plans_train", "trip_plans_test", "trip_choices", "user_profiles")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns from ``df``, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` conformed to its declared schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_stream(spark: SparkSession, root: str, name: str, files_at_once: int | None = None) -> DataFrame:
    """``{root}/{name}.parquet`` as a stream of files, conformed to its declared
    schema; at most ``files_at_once`` new files make a batch."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    # As a pattern, since a stream takes a plain path for a folder, and this may be one file.
    return conform(reader.parquet(f"{path[:-1]}[{path[-1]}]"), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class TripLogs:
    """The raw log tables of one data set, each a lazily evaluated DataFrame."""

    queries_train: DataFrame
    queries_test: DataFrame
    plans_train: DataFrame
    plans_test: DataFrame
    choices: DataFrame
    profiles: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.queries_train.sparkSession


def read_trip_logs(spark: SparkSession, root: str) -> TripLogs:
    """Read the six log tables stored under ``root``."""
    return TripLogs(
        queries_train=read_table(spark, root, "trip_queries_train"),
        queries_test=read_table(spark, root, "trip_queries_test"),
        plans_train=read_table(spark, root, "trip_plans_train"),
        plans_test=read_table(spark, root, "trip_plans_test"),
        choices=read_table(spark, root, "trip_choices"),
        profiles=read_table(spark, root, "user_profiles"),
    )
