"""Text-to-stress jobs over ``bronze_texts`` and ``stress_lexicon``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.functions.paths import title_before_dot
from metrum.functions.stress import foot_densities
from metrum.functions.text import clean_text as clean_column
from metrum.operators.scan import assemble, reassembled_text, score_tokens
from metrum.operators.tokens import file_tokens, lookup_stress as lookup
from metrum.sources.bronze import latest_files
from metrum.sources.lexicon import load_dictionary as resolve_dictionary
from metrum.sources.tables import read_table


def bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Latest row of every bronze path."""
    return latest_files(read_table(spark, root, "bronze_texts"))


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The stress dictionary resolved to one stress per word."""
    return resolve_dictionary(read_table(spark, root, "stress_lexicon"))


def load_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """``dictWord, stress, n_entries``: one usable stress per dictionary word."""
    return dictionary(spark, root)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """``path, clean_text``: each file's normalised text (null for null text)."""
    return bronze_files(spark, root).select("path", clean_column(F.col("text")).alias("clean_text"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """``path, pos, token, word``: every token of every file in reading order."""
    return file_tokens(bronze_files(spark, root))


def looked_up_tokens(spark: SparkSession, root: str, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    return lookup(file_tokens(bronze_files(spark, root), keep), dictionary(spark, root))


def lookup_stress(spark: SparkSession, root: str) -> DataFrame:
    """``path, pos, word, stress, source``: dictionary stress of every token."""
    return looked_up_tokens(spark, root).select("path", "pos", "word", "stress", "source")


def scanned_files(spark: SparkSession, root: str, keep: tuple[str, ...] = ("path",), text: bool = True) -> DataFrame:
    """Silver rows from the dictionary alone, with token and barrier counts; without ``text`` their stress only."""
    return assemble(score_tokens(looked_up_tokens(spark, root, keep)), keys=keep, text=text)


def stress_sequence(spark: SparkSession, root: str) -> DataFrame:
    """``path, stress, n_tokens, n_barriers``: each file's stress sequence."""
    return scanned_files(spark, root, text=False).select("path", "stress", "n_tokens", "n_barriers")


def scan_stress(spark: SparkSession, root: str) -> DataFrame:
    """``path, text, stress``: silver rows without guessing and without writing."""
    return scanned_files(spark, root).select("path", "text", "stress")


def text_reassembly(spark: SparkSession, root: str) -> DataFrame:
    """``path, text``: each file's cleaned words joined by single spaces."""
    return reassembled_text(bronze_files(spark, root))


def foot_profile(spark: SparkSession, root: str) -> DataFrame:
    """``path, title, dens_*``: foot profile of every file, dictionary only."""
    scanned = scanned_files(spark, root, keep=("path", "filename"), text=False)
    return scanned.select(
        "path", title_before_dot(F.col("filename")).alias("title"), *foot_densities(F.col("stress"))
    )


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """``path, n_words, n_known, coverage``: share of a file's words the dictionary resolves."""
    toks = looked_up_tokens(spark, root)
    is_word = F.col("word") != "nnn"
    counted = toks.groupBy("path").agg(
        F.count(F.when(is_word, 1)).alias("n_words"),
        F.count(F.when(is_word & F.col("stress").isNotNull(), 1)).alias("n_known"),
    )
    return counted.withColumn("coverage", F.try_divide(F.col("n_known"), F.col("n_words")).cast("double"))


# SQL (DuckDB dialect) of the expected rows stating what the jobs above return, over
# the tables registered as views under their own names.  Tests compare the
# Spark jobs with it.

FILES_SQL = """
files AS (
  SELECT path, batch_id, filename, text FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, text DESC NULLS LAST) AS rk
    FROM bronze_texts) WHERE rk = 1
)"""

CLEAN_SQL = """
cleaned AS (
  SELECT path, batch_id, filename, regexp_replace(regexp_replace(regexp_replace(
           lower(replace(text, chr(10), ' nnn ')), '[^a-z'']+', ' ', 'g'), '''s\\b', '', 'g'), ' {2,}', ' ', 'g')
         AS clean_text
  FROM files
)"""

TOKENS_SQL = """
token_lists AS (
  SELECT path, batch_id, filename, regexp_extract_all(clean_text, '[a-z'']+') AS toks FROM cleaned
),
tokens AS (
  SELECT path, batch_id, filename, pos, token, regexp_replace(token, '^''\\b|\\b''$', '', 'g') AS word
  FROM (SELECT path, batch_id, filename, unnest(toks) AS token,
               CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS pos FROM token_lists)
)"""

DICTIONARY_SQL = """
dict AS (
  SELECT dictWord, min(stress) AS stress, count(*) AS n_entries FROM stress_lexicon
  WHERE dictWord IS NOT NULL AND stress IS NOT NULL AND regexp_full_match(stress, '[012]*')
  GROUP BY dictWord
)"""

LOOKUP_SQL = """
looked AS (
  SELECT t.*, coalesce(a.stress, b.stress) AS stress,
         CASE WHEN a.stress IS NOT NULL THEN 'token' WHEN b.stress IS NOT NULL THEN 'word' END AS source,
         CASE WHEN t.word = 'nnn' THEN '9' ELSE coalesce(a.stress, b.stress, '9') END AS tstress
  FROM tokens t LEFT JOIN dict a ON t.token = a.dictWord LEFT JOIN dict b ON t.word = b.dictWord
)"""

SCAN_SQL = """
scanned AS (
  SELECT path, any_value(filename) AS filename, any_value(batch_id) AS batch_id,
         string_agg(word, ' ' ORDER BY pos) AS text, string_agg(tstress, '' ORDER BY pos) AS stress,
         count(*) AS n_tokens
  FROM looked GROUP BY path
)"""

TEXT_PIPELINE_SQL = "WITH" + ",".join([FILES_SQL, CLEAN_SQL, TOKENS_SQL, DICTIONARY_SQL, LOOKUP_SQL, SCAN_SQL])

LOAD_DICTIONARY_SQL = "WITH" + DICTIONARY_SQL + "\nSELECT dictWord, stress, n_entries FROM dict"

CLEAN_TEXT_SQL = "WITH" + FILES_SQL + "," + CLEAN_SQL + "\nSELECT path, clean_text FROM cleaned"

TOKENIZE_SQL = (
    "WITH" + ",".join([FILES_SQL, CLEAN_SQL, TOKENS_SQL]) + "\nSELECT path, pos, token, word FROM tokens"
)

LOOKUP_STRESS_SQL = TEXT_PIPELINE_SQL + "\nSELECT path, pos, word, stress, source FROM looked"

STRESS_SEQUENCE_SQL = (
    TEXT_PIPELINE_SQL
    + "\nSELECT path, stress, n_tokens, CAST(length(stress) - length(replace(stress, '9', '')) AS BIGINT)"
    " AS n_barriers FROM scanned"
)

SCAN_STRESS_SQL = TEXT_PIPELINE_SQL + "\nSELECT path, text, stress FROM scanned"

TEXT_REASSEMBLY_SQL = (
    "WITH" + ",".join([FILES_SQL, CLEAN_SQL, TOKENS_SQL])
    + "\nSELECT path, string_agg(word, ' ' ORDER BY pos) AS text FROM tokens GROUP BY path"
)


def density_sql(stress: str, pattern: str) -> str:
    return f"CAST(len(regexp_extract_all({stress}, '{pattern}')) AS DOUBLE) / nullif(length({stress}), 0)"


FOOT_PROFILE_SQL = (
    TEXT_PIPELINE_SQL
    + "\nSELECT path, split_part(filename, '.', 1) AS title, "
    + ", ".join(f"{density_sql('stress', p)} AS dens_{p}" for p in ("11", "100", "001", "10", "01"))
    + " FROM scanned"
)

DICTIONARY_COVERAGE_SQL = (
    TEXT_PIPELINE_SQL
    + """
SELECT path, count(*) FILTER (WHERE word <> 'nnn') AS n_words,
       count(*) FILTER (WHERE word <> 'nnn' AND stress IS NOT NULL) AS n_known,
       CAST(count(*) FILTER (WHERE word <> 'nnn' AND stress IS NOT NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE word <> 'nnn'), 0) AS coverage
FROM looked GROUP BY path"""
)
