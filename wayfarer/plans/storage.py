"""Where jobs keep what they write: the shared folder the cluster names.

Jobs that store tables (probabilities, recommendations, run history,
materialised features) put them under the session's checkpoint folder, a
location every executor can reach.  A folder is set only when the session
has none, which is the case in local runs and tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  A local session without one gets a
    fresh temporary folder; on a cluster a machine-local folder would not
    survive a lost executor, so the folder must be set."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="wayfarer-")
        spark.conf.set(CHECKPOINT_KEY, path)
    jsc = spark.sparkContext._jsc.sc()
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """``{shared}/{name}``; with ``fresh`` a unique subfolder per call."""
    base = f"{shared_dir(spark)}/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local or distributed)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete the folder ``path``, which the caller itself has written before."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block delete their shuffle files when they end.
    Whoever stores a result and reads it back has no more use for them, and a run
    of many steps would otherwise keep those of all steps on disk at once."""
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own under ``name`` and read it back."""
    path = output_path(df.sparkSession, f"tables/{name}", fresh=True)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``written``, in buckets of ``key``: tables that were stored so meet
    by this key without another shuffle.  The catalog forgets the table at once;
    its files stay, as those of ``written`` do."""
    spark = df.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
    with shuffles_dropped(spark):
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .option("compression", "zstd").option("path", output_path(spark, f"tables/{name}", fresh=True)).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def data_mark(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the tables' places, sizes and times of change: other
    or changed data has another one."""
    said = []
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(p)
        said.append((str(status.getPath()), fs.getContentSummary(p).getLength(), status.getModificationTime()))
    return hashlib.sha256(repr(said).encode()).hexdigest()[:16]
