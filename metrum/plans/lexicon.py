"""Dictionary jobs: building, checking, growing and measuring the stress dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.operators import estimate as est
from metrum.operators.scan import apply_guesses, assemble, score_tokens
from metrum.operators.tokens import file_tokens, lookup_stress
from metrum.operators.unknown import ranked, unknown_per_file, unknown_word_sets as word_sets
from metrum.operators.unknown import unknown_words as gather_words
from metrum.session import materialize, scratch_path
from metrum.sources import lexicon
from metrum.sources.tables import read_table
from metrum.plans.text import DICTIONARY_SQL, TEXT_PIPELINE_SQL, bronze_files, dictionary, looked_up_tokens


def dictionary_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """``dictWord, stress`` parsed from raw guesser output lines."""
    return lexicon.dictionary_from_lines(read_table(spark, root, "model_output"))


def dictionary_from_phonemes(spark: SparkSession, root: str) -> DataFrame:
    """``dictWord, stress`` built from the pronunciation table."""
    return lexicon.dictionary_from_phonemes(read_table(spark, root, "pronunciations"))


def dictionary_union(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary merged with parsed guesser output, one stress per word."""
    return lexicon.dictionary_union(
        read_table(spark, root, "stress_lexicon"), read_table(spark, root, "model_output")
    )


def dictionary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Words recorded with more than one stress."""
    return lexicon.dictionary_conflicts(read_table(spark, root, "stress_lexicon"))


def validate_dictionary(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write the unusable dictionary rows, with their reason, to a quarantine table.

    Returns the quarantine table as written.  Without a ``quarantine`` path
    the table goes to a fresh folder under the shared checkpoint folder.
    """
    target = quarantine or scratch_path(spark, "dictionary-quarantine")
    rows = lexicon.dictionary_faults(read_table(spark, root, "stress_lexicon"))
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def unknown_words(spark: SparkSession, root: str, min_size: int = 1) -> DataFrame:
    """``word, n_files, n_tokens``: distinct words the dictionary cannot resolve."""
    return gather_words(unknown_per_file(looked_up_tokens(spark, root), min_size))


def unknown_word_sets(spark: SparkSession, root: str, min_size: int = 1) -> DataFrame:
    """``path, unknown_words, n``: each file's set of words missing from the dictionary."""
    return word_sets(unknown_per_file(looked_up_tokens(spark, root), min_size))


def unknown_word_frequency(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """``rank, word, n_files, n_tokens``: the k most widely missed words."""
    return ranked(unknown_words(spark, root), k)


def estimate_stress(spark: SparkSession, root: str) -> DataFrame:
    """``word, n, stress``: a spelling-based guess for every unknown word."""
    return est.estimate(unknown_words(spark, root).select("word"), dictionary(spark, root))


def estimator_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """``n, words, correct, accuracy``: leave-one-out accuracy of the guesser."""
    return est.accuracy(dictionary(spark, root))


def guesses(looked_up: DataFrame, training: DataFrame, min_size: int = 1, estimate=est.estimate) -> DataFrame:
    """Materialised ``word, guess`` for every unknown word that gets a guess.

    Computed once and stored, so the dictionary append and the silver rows
    see exactly the same guesses.  ``estimate`` guesses (None: nothing is
    guessed); files with fewer than ``min_size`` distinct unknown words are not
    learned from.
    """
    words = materialize(gather_words(unknown_per_file(looked_up, min_size)).select("word"))
    if estimate is None or words.isEmpty():
        words = words.limit(0)
        return words.select("word", F.lit(None).cast("string").alias("guess"))
    guessed = estimate(words, training).where(F.col("stress").isNotNull())
    return materialize(guessed.select("word", F.col("stress").alias("guess")))


def guessed_tokens(spark: SparkSession, root: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """Scored tokens of all bronze files, where unknown words take a stress guessed from the dictionary."""
    training = dictionary(spark, root)
    looked = lookup_stress(file_tokens(bronze_files(spark, root)), training)
    learned = guesses(looked, training)
    return score_tokens(apply_guesses(looked, learned, learned.count(), max_broadcast_rows))


def silver_with_guesses(spark: SparkSession, root: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """``path, text, stress``: silver rows where unknown words take a guessed stress."""
    return assemble(guessed_tokens(spark, root, max_broadcast_rows)).select("path", "text", "stress")


def append_guesses(spark: SparkSession, learned: DataFrame, dictionary_path: str) -> DataFrame:
    """Append guessed words the dictionary at ``dictionary_path`` does not hold yet.

    Returns the appended rows (``dictWord, stress``).  Nothing is written
    when there is nothing new, and a word already present is never added,
    so running the append twice adds nothing the second time.
    """
    present = (
        spark.read.schema(lexicon.DICTIONARY_SCHEMA).parquet(dictionary_path)
        .where(F.col("dictWord").isNotNull()).select("dictWord").distinct()
    )
    new = learned.select(F.col("word").alias("dictWord"), F.col("guess").alias("stress")).join(
        present, "dictWord", "left_anti"
    )
    new = materialize(new)
    if not new.isEmpty():
        new.write.mode("append").parquet(dictionary_path)
    return new


def append_dictionary(spark: SparkSession, bronze: DataFrame, dictionary_path: str) -> DataFrame:
    """Guess the unknown words of ``bronze`` and append them to the dictionary.

    Returns the appended rows.  Guessing is skipped when no word is unknown.
    """
    training = lexicon.load_dictionary(spark.read.schema(lexicon.DICTIONARY_SCHEMA).parquet(dictionary_path))
    from metrum.sources.bronze import latest_files

    looked = lookup_stress(file_tokens(latest_files(bronze)), training)
    learned = guesses(looked, training)
    return append_guesses(spark, learned, dictionary_path)


# SQL (DuckDB dialect) of the expected rows for the jobs above.

DICTIONARY_FROM_LINES_SQL = """
SELECT split_part(value, ',', 1) AS dictWord, split_part(value, ',', 2) AS stress FROM model_output
WHERE value IS NOT NULL AND trim(value) <> '' AND contains(value, ',')"""

DICTIONARY_FROM_PHONEMES_SQL = """
SELECT DISTINCT word AS dictWord, regexp_replace(array_to_string(phonemes, ''), '[^012]', '', 'g') AS stress
FROM pronunciations WHERE phonemes IS NOT NULL"""

DICTIONARY_UNION_SQL = f"""
WITH all_rows AS (
  SELECT dictWord, stress FROM stress_lexicon
  UNION ALL ({DICTIONARY_FROM_LINES_SQL})
)
SELECT dictWord, min(stress) AS stress, count(*) AS n_entries FROM all_rows
WHERE dictWord IS NOT NULL AND stress IS NOT NULL AND regexp_full_match(stress, '[012]*')
GROUP BY dictWord"""

DICTIONARY_CONFLICTS_SQL = """
SELECT dictWord, list_sort(list(DISTINCT stress)) AS stresses, count(*) AS n_rows,
       min(stress) FILTER (WHERE regexp_full_match(stress, '[012]*')) AS chosen
FROM stress_lexicon WHERE dictWord IS NOT NULL AND stress IS NOT NULL
GROUP BY dictWord HAVING count(DISTINCT stress) >= 2"""

VALIDATE_DICTIONARY_SQL = """
SELECT dictWord, stress, reason, count(*) AS n_rows FROM (
  SELECT dictWord, stress, CASE
    WHEN dictWord IS NULL THEN 'null_word'
    WHEN stress IS NULL THEN 'null_stress'
    WHEN dictWord = '' THEN 'empty_word'
    WHEN NOT regexp_full_match(stress, '[012]*') THEN 'bad_stress'
    WHEN NOT regexp_full_match(dictWord, '[a-z'']*') THEN 'unmatchable'
    WHEN dictWord = 'nnn' THEN 'marker' END AS reason
  FROM stress_lexicon)
WHERE reason IS NOT NULL GROUP BY ALL"""

UNKNOWN_SQL = """,
unknown_pairs AS (
  SELECT path, batch_id, word, count(*) AS n_tokens FROM looked
  WHERE stress IS NULL AND word <> 'nnn' AND word <> '' GROUP BY path, batch_id, word
),
unknown AS (
  SELECT word, count(*) AS n_files, sum(n_tokens)::BIGINT AS n_tokens FROM unknown_pairs GROUP BY word
)"""


def syllables_sql(w: str) -> str:
    runs = f"len(regexp_extract_all({w}, '[aeiouy]+'))"
    return (f"CAST(CASE WHEN {runs} > 1 AND regexp_matches({w}, '[b-df-hj-km-np-tv-xzA-Z]e$') "
            f"THEN {runs} - 1 ELSE {runs} END AS INTEGER)")


def estimate_sql(words: str) -> str:
    """CTEs ``entries``, ``best3``, ``best2``, ``best1`` and ``guessed`` over the relation ``words``."""
    return f""",
entries AS (
  SELECT dictWord AS word, stress, {syllables_sql('dictWord')} AS n, right(dictWord, 3) AS end3,
         right(dictWord, 2) AS end2 FROM dict WHERE {syllables_sql('dictWord')} >= 1
),
best3 AS (SELECT n, end3, stress FROM (SELECT n, end3, stress, row_number() OVER
  (PARTITION BY n, end3 ORDER BY count(*) DESC, stress) AS r FROM entries GROUP BY n, end3, stress) WHERE r = 1),
best2 AS (SELECT n, end2, stress FROM (SELECT n, end2, stress, row_number() OVER
  (PARTITION BY n, end2 ORDER BY count(*) DESC, stress) AS r FROM entries GROUP BY n, end2, stress) WHERE r = 1),
best1 AS (SELECT n, stress FROM (SELECT n, stress, row_number() OVER
  (PARTITION BY n ORDER BY count(*) DESC, stress) AS r FROM entries GROUP BY n, stress) WHERE r = 1),
wk AS (SELECT word, {syllables_sql('word')} AS n, right(word, 3) AS end3, right(word, 2) AS end2 FROM {words}),
guessed AS (
  SELECT wk.word, wk.n, CASE WHEN wk.n >= 1 THEN coalesce(b3.stress, b2.stress, b1.stress,
         '1' || repeat('0', wk.n - 1)) END AS stress
  FROM wk LEFT JOIN best3 b3 ON wk.n = b3.n AND wk.end3 = b3.end3
          LEFT JOIN best2 b2 ON wk.n = b2.n AND wk.end2 = b2.end2
          LEFT JOIN best1 b1 ON wk.n = b1.n
)"""


UNKNOWN_WORDS_SQL = TEXT_PIPELINE_SQL + UNKNOWN_SQL + "\nSELECT word, n_files, n_tokens FROM unknown"

UNKNOWN_WORD_SETS_SQL = (
    TEXT_PIPELINE_SQL + UNKNOWN_SQL
    + "\nSELECT path, list_sort(list(word)) AS unknown_words, CAST(count(*) AS INTEGER) AS n"
    " FROM unknown_pairs GROUP BY path"
)

UNKNOWN_WORD_FREQUENCY_SQL = (
    TEXT_PIPELINE_SQL + UNKNOWN_SQL
    + "\nSELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n_files DESC, n_tokens DESC, word) AS INTEGER)"
    " AS rank, word, n_files, n_tokens FROM unknown) WHERE rank <= 100"
)

ESTIMATE_STRESS_SQL = (
    TEXT_PIPELINE_SQL + UNKNOWN_SQL + estimate_sql("unknown") + "\nSELECT word, n, stress FROM guessed"
)

GUESSED_TOKENS_SQL = (
    TEXT_PIPELINE_SQL + UNKNOWN_SQL + estimate_sql("unknown")
    + """,
told AS (
  SELECT l.path, l.pos, l.word, CASE WHEN l.word = 'nnn' THEN '9' ELSE coalesce(l.stress, g.stress, '9') END AS stress
  FROM looked l LEFT JOIN guessed g ON l.word = g.word
)"""
)

SILVER_WITH_GUESSES_SQL = (
    GUESSED_TOKENS_SQL
    + """
SELECT path, string_agg(word, ' ' ORDER BY pos) AS text, string_agg(stress, '' ORDER BY pos) AS stress
FROM told GROUP BY path"""
)

ESTIMATOR_ACCURACY_SQL = (
    "WITH" + DICTIONARY_SQL + estimate_sql("(SELECT NULL AS word WHERE false)")
    + """,
loo3 AS (SELECT e.word, o.stress, count(*) AS c FROM entries e JOIN entries o
         ON e.n = o.n AND e.end3 = o.end3 AND e.word <> o.word GROUP BY e.word, o.stress),
loo2 AS (SELECT e.word, o.stress, count(*) AS c FROM entries e JOIN entries o
         ON e.n = o.n AND e.end2 = o.end2 AND e.word <> o.word GROUP BY e.word, o.stress),
loo1 AS (SELECT e.word, o.stress, count(*) AS c FROM entries e JOIN entries o
         ON e.n = o.n AND e.word <> o.word GROUP BY e.word, o.stress),
pick3 AS (SELECT word, arg_min(stress, (-c, stress)) AS s FROM loo3 GROUP BY word),
pick2 AS (SELECT word, arg_min(stress, (-c, stress)) AS s FROM loo2 GROUP BY word),
pick1 AS (SELECT word, arg_min(stress, (-c, stress)) AS s FROM loo1 GROUP BY word),
judged AS (
  SELECT e.n, e.stress = coalesce(p3.s, p2.s, p1.s, '1' || repeat('0', e.n - 1)) AS ok
  FROM entries e LEFT JOIN pick3 p3 USING (word) LEFT JOIN pick2 p2 USING (word) LEFT JOIN pick1 p1 USING (word)
)
SELECT n, count(*) AS words, count(*) FILTER (WHERE ok) AS correct,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / count(*) AS accuracy
FROM judged GROUP BY n"""
)
