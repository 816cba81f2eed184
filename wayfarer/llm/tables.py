"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.plans.storage import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps start from files every executor can reach, so a lost executor
    repeats no earlier work, and the planner knows the table's true size.
    """
    path = output_path(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``stored``, in as many buckets of ``key`` as shuffles have partitions:
    grouping or joining by ``key`` then moves only the other side's rows."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    (df.write.format("parquet").option("path", output_path(spark, f"llm/{name}", fresh=True))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table))
    found = spark.table(table)
    found.schema  # Resolved now, so that the catalog can forget the name; the files stay.
    spark.sql(f"DROP TABLE {table}")
    return found


#: A key that holds over one in so many rows is looked up without a shuffle.
HOT = 1000


def with_groups(rows: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``groups`` but n; null where the key has none.

    ``groups`` has one row for each non-null key, with n, its number of rows.
    Fewer than HOT keys can hold over one in HOT rows: these are broadcast, so
    that no task gets all rows of a frequent key."""
    frequent = F.broadcast(groups.where(F.col("n") * HOT > rows.count()).drop("n"))
    rare = rows.join(frequent.select(key), key, "left_anti").join(groups.drop("n"), key, "left")
    return rows.join(frequent, key).unionByName(rare)
