"""Import of the trip logs from CSV exports.

An export is a folder of CSV files, each with a header.  Plan lists are JSON
inside quoted fields, so records may span lines and a file is read by one task:
large exports should come in many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.plans.storage import written
from wayfarer.sources.tables import LOG_TABLES, TABLE_SCHEMAS, conform, read_table

BAD_LINE = T.StructField("bad_line", T.StringType())
#: Whole numbers may be written as 10.0; a double would lose digits of long ids.
WHOLE = T.DecimalType(38, 1)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_end: str = "\n") -> DataFrame:
    """The records under ``path`` in the types of ``schema``, and ``bad_line``.

    Columns are found by the header's names, in any order.  Quotes inside a
    text are doubled; text stays as it is, but for empty text, which is null.
    A record with too few or too many fields, or with a value of another type,
    has its whole text in ``bad_line`` and nulls elsewhere.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', lineSep=line_end)
    names = reader.csv(path).columns
    missing = set(schema.names) - set(names)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    kinds = {f.name: WHOLE if isinstance(f.dataType, T.LongType) else f.dataType for f in schema.fields}
    fields = [T.StructField(n, kinds.get(n, T.StringType())) for n in names]
    # Without pruning: a record's number of fields shows only if all are read.
    rows = reader.options(columnNameOfCorruptRecord=BAD_LINE.name, columnPruning=False).schema(T.StructType([*fields, BAD_LINE])).csv(path)
    whole = F.col(BAD_LINE.name).isNull()
    return rows.select(*[F.when(whole, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields], BAD_LINE.name)


def import_logs(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Import ``{exports}/{table}.csv`` of every log table.

    Writes the typed tables as ``{target}/{table}.parquet``, so that every job
    runs on ``target``, and the unreadable lines as
    ``{target}/unreadable_lines.parquet``, which is returned: (table_name,
    bad_line).  Existing tables are never overwritten.
    """
    unreadable = []
    for name in LOG_TABLES:
        parsed = written(read_csv(spark, f"{exports}/{name}.csv", TABLE_SCHEMAS[name]), f"parsed/{name}")
        parsed.where("bad_line is null").drop("bad_line").write.parquet(f"{target}/{name}.parquet")
        unreadable.append(parsed.where("bad_line is not null").select(F.lit(name).alias("table_name"), "bad_line"))
    path = f"{target}/unreadable_lines.parquet"
    reduce(DataFrame.union, unreadable).write.parquet(path)
    return spark.read.parquet(path)


RECORD = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("sid", T.LongType()), T.StructField("pid", T.LongType()),
    T.StructField("time", T.TimestampNTZType()), T.StructField("o", T.StringType()), T.StructField("d", T.StringType()),
    T.StructField("plans", T.StringType()), T.StructField("click_mode", T.IntegerType()),
    T.StructField("profile", T.ArrayType(T.DoubleType())), BAD_LINE])


def records(spark: SparkSession, target: str, unreadable: DataFrame) -> DataFrame:
    """All rows of the tables under ``target`` and the unreadable lines, side
    by side in one layout; columns that a table lacks are null."""
    parts = [unreadable]
    for name in LOG_TABLES:
        rows = read_table(spark, target, name).withColumn("table_name", F.lit(name))
        time = next((c for c in rows.columns if c.endswith("_time")), None)
        if time:
            rows = rows.withColumnRenamed(time, "time")
        else:
            rows = rows.withColumn("profile", F.array(*[c for c in rows.columns if c not in ("pid", "table_name")]))
        parts.append(rows)
    filled = [p.select("*", *[F.lit(None).alias(n) for n in RECORD.names if n not in p.columns]) for p in parts]
    return reduce(DataFrame.union, [conform(p, RECORD) for p in filled])
