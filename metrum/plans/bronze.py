"""Jobs over the bronze file table: batches, checks, versions and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.functions.stress import BARRIER
from metrum.functions.text import LINE_MARK, clean_text, lookup_word, tokens
from metrum.operators import estimate as est
from metrum.operators.scan import score_tokens
from metrum.operators.tokens import file_tokens, is_unknown, lookup_stress
from metrum.session import materialize, scratch_path
from metrum.sources.bronze import batch_files, latest_files, latest_versions
from metrum.sources.tables import read_table
from metrum.plans.lexicon import UNKNOWN_SQL, estimate_sql
from metrum.plans.text import FILES_SQL, TEXT_PIPELINE_SQL, dictionary

# The bulk-import batch: the default batch to scan.
DEFAULT_BATCH = "20230414093012"


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_texts")


def scan_batch(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """``path, filename, text``: the files of one batch (the filter reaches the Parquet scan)."""
    return batch_files(bronze(spark, root), batch_id).select("path", "filename", "text")


def bronze_faults(files: DataFrame) -> DataFrame:
    """``path, reason`` for files that cannot yield a stress sequence."""
    text = F.col("text")
    reason = (
        F.when(F.col("filename").startswith("._"), "sidecar")
        .when(text.isNull(), "null_text")
        .when(F.trim(text, F.lit(" \t\n\r\f\u000b")) == "", "empty")
        .when(~text.rlike("[A-Za-z]"), "no_words")
    )
    return files.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_bronze(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write the files that cannot be scored, with their reason, to a quarantine table."""
    rows = bronze_faults(latest_files(bronze(spark, root)))
    target = quarantine or scratch_path(spark, "bronze-quarantine")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """``filename, path, batch_id, text, n_versions``: newest version of every file name."""
    return latest_versions(bronze(spark, root))


def approx_distinct_words(spark: SparkSession, root: str, lg_k: int = 15) -> DataFrame:
    """``batch_id, n_files, distinct_words``: files with words and an estimate of distinct words per batch.

    HyperLogLog sketches of ``2**lg_k`` bytes (0.5% standard error) are built
    per task and merged, so a batch of any size costs one small state.  Each
    file gives its distinct words once; its first one also counts the file.
    """
    found = F.transform(tokens(clean_text(F.col("text"))), lookup_word)
    words = F.array_remove(F.array_distinct(found), LINE_MARK)
    files = latest_files(bronze(spark, root)).select("batch_id", F.posexplode(words).alias("i", "word"))
    return files.groupBy("batch_id").agg(
        F.count_if(F.col("i") == 0).alias("n_files"), F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("distinct_words")
    )


def batch_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: files, files scored, tokens, barriers, unknown words and words the guesser can place.

    One pass over the tokens counts them per batch and unknown word (null for
    the known ones); everything else comes from that small table.
    """
    files = latest_files(bronze(spark, root))
    training = dictionary(spark, root)
    scored = score_tokens(lookup_stress(file_tokens(files, keep=("path", "batch_id")), training))
    unknown = F.when(is_unknown(F.col("word"), F.col("stress")), F.col("word"))
    counts = materialize(scored.groupBy("batch_id", unknown.alias("word")).agg(
        F.count_if(F.col("pos") == 0).alias("scored"),  # every scored file has one first token
        F.count(F.lit(1)).alias("tokens"),
        F.sum(F.regexp_count("tstress", F.lit(BARRIER))).alias("barriers"),
    ))
    totals = counts.groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in ("scored", "tokens", "barriers")])
    words = counts.where("word is not null").select("batch_id", "word")
    guessed = est.estimate(words.select("word").distinct(), training).select("word", "stress")
    words = words.join(guessed, "word", "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("unknown"), F.count("stress").alias("guessed")
    )
    per_batch_files = files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))
    return per_batch_files.join(totals, "batch_id", "left").join(words, "batch_id", "left").select(
        "batch_id", "files",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("scored", "tokens", "barriers", "unknown", "guessed")],
    )


# SQL (DuckDB dialect) of the expected rows for the jobs above.

SCAN_BATCH_SQL = "WITH" + FILES_SQL + "\nSELECT path, filename, text FROM files WHERE batch_id = '20230414093012'"

VALIDATE_BRONZE_SQL = "WITH" + FILES_SQL + """
SELECT path, reason FROM (SELECT path, CASE
  WHEN starts_with(filename, '._') THEN 'sidecar'
  WHEN text IS NULL THEN 'null_text'
  WHEN trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'empty'
  WHEN NOT regexp_matches(text, '[A-Za-z]') THEN 'no_words' END AS reason FROM files)
WHERE reason IS NOT NULL"""

LATEST_FILE_VERSIONS_SQL = """
SELECT filename, path, batch_id, text, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY batch_id DESC, landed_at DESC, text DESC NULLS LAST,
                                path DESC) AS rk,
         count(DISTINCT path) OVER (PARTITION BY filename) AS n_versions
  FROM bronze_texts) WHERE rk = 1"""

BATCH_RUN_REPORT_SQL = (
    TEXT_PIPELINE_SQL + UNKNOWN_SQL + estimate_sql("(SELECT DISTINCT word FROM unknown_pairs)") + """,
per_files AS (SELECT batch_id, count(*) AS files FROM files GROUP BY batch_id),
per_scan AS (SELECT batch_id, count(*) AS scored, sum(n_tokens)::BIGINT AS tokens,
             sum(length(stress) - length(replace(stress, '9', '')))::BIGINT AS barriers FROM scanned GROUP BY batch_id),
per_unknown AS (SELECT u.batch_id, count(*) AS unknown, count(g.stress) AS guessed
                FROM (SELECT DISTINCT batch_id, word FROM unknown_pairs) u LEFT JOIN guessed g USING (word)
                GROUP BY u.batch_id)
SELECT f.batch_id, f.files, coalesce(s.scored, 0)::BIGINT AS scored, coalesce(s.tokens, 0)::BIGINT AS tokens,
       coalesce(s.barriers, 0)::BIGINT AS barriers, coalesce(u.unknown, 0)::BIGINT AS unknown,
       coalesce(u.guessed, 0)::BIGINT AS guessed
FROM per_files f LEFT JOIN per_scan s USING (batch_id) LEFT JOIN per_unknown u USING (batch_id)"""
)
