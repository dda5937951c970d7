"""Session-level helpers: materialising intermediate results and sizing joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Deletes what a query shuffled once it ends, not when the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Largest number of rows a lookup table may have to be broadcast to every
# task.  A stress dictionary row is a short word and a few digits, so this
# bound keeps a broadcast well under 200 MB.
MAX_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, S3, a shared mount),
    so that a checkpointed result survives the loss of the executor that
    wrote it.  The session must name it; nothing here invents one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it reliably and cut its lineage.

    Used where one result feeds several writes (stress guesses, silver rows)
    so that every consumer sees the same rows and nothing is recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for staged tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def sized_for_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when its row count is within ``max_rows``.

    The count is taken, not estimated, so a broadcast never grows with the
    data unnoticed.  Larger tables are returned unchanged and join by shuffle,
    where adaptive execution splits skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def write_folders(df: DataFrame, path: str, columns: Sequence[str] = ("batch_id",), mode: str = "append", fmt: str = "parquet", **options) -> None:
    """Write ``df`` under ``path``, in a folder for each value of ``columns``.

    Rows of a folder are brought together, and only large folders are split.  All cores
    share the folders, however small the table is: Spark would leave a small table to
    one task, which then writes thousands of files alone.  Tasks also move their files
    into place themselves, so what is appended can be seen before the write is complete.
    """
    with setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"):
        (df.hint("rebalance", *map(F.col, columns)).write.format(fmt).mode(mode)
         .options(**{"mapreduce.fileoutputcommitter.algorithm.version": 2} | options).partitionBy(*columns).save(path))
