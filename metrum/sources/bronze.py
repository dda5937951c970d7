"""Bronze text files: one extracted text file per row.

Bronze is append-only, so a file (its ``path``) can arrive more than once:
exact repeats, and late deliveries with revised text.  Every job first
reduces bronze to one row per path, the row with the latest ``landed_at``
(ties go to the greatest text).

That reduction is the one shuffle of whole texts in the text pipeline.  It
hash-partitions the files by ``path``; tokens derived from them keep that
partitioning, so per-file aggregates later need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_COLUMNS = ("path", "batch_id", "filename", "text", "landed_at")


def latest_files(bronze: DataFrame) -> DataFrame:
    """One row per path: the latest delivery, ties to the greatest text."""
    newest_first = Window.partitionBy("path").orderBy(
        F.col("landed_at").desc(), F.col("text").desc_nulls_last()
    )
    return (
        bronze.select(*FILE_COLUMNS)
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def batch_files(bronze: DataFrame, batch_id: str) -> DataFrame:
    """Latest row per path of one batch only; the filter reaches the scan."""
    return latest_files(bronze.where(F.col("batch_id") == F.lit(batch_id)))


def latest_versions(bronze: DataFrame) -> DataFrame:
    """Newest delivered version of each file name across batches.

    The chosen row has the greatest batch_id, then the latest landed_at,
    then the greatest text (null lowest); ``n_versions`` counts the distinct
    paths that carry the name.  Both are aggregates with a map-side partial
    step, so a name delivered very many times does not overload one task.
    """
    newest = F.max(F.struct("batch_id", "landed_at", "text", "path")).alias("_newest")
    return (
        bronze.groupBy("filename")
        .agg(newest, F.countDistinct("path").alias("n_versions"))
        .select(
            "filename",
            F.col("_newest.path").alias("path"),
            F.col("_newest.batch_id").alias("batch_id"),
            F.col("_newest.text").alias("text"),
            "n_versions",
        )
    )
