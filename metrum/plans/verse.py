"""Jobs that look for rhythm inside the texts: passages and the meter of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrum.operators import rhythm
from metrum.plans.lexicon import GUESSED_TOKENS_SQL, guessed_tokens

PENTAMETER = "01" * 5


def passages_by_rhythm(spark: SparkSession, root: str, wanted: str = PENTAMETER) -> DataFrame:
    """``path, pos, end_pos, passage``: passages of whole words that scan to the ``wanted`` rhythm."""
    return rhythm.passages(guessed_tokens(spark, root), wanted)


def verse_meter(spark: SparkSession, root: str) -> DataFrame:
    """``path, foot, feet, lines, share``: the meters that lines of each text keep, such as five iambs."""
    return rhythm.verse_meter(guessed_tokens(spark, root))


# SQL (DuckDB dialect) of the expected rows for the jobs above.

PASSAGES_BY_RHYTHM_SQL = GUESSED_TOKENS_SQL + f""",
placed AS (
  SELECT path, pos, sum(length(stress)) OVER (PARTITION BY path ORDER BY pos) AS stop, length(stress) AS n FROM told
),
sequences AS (SELECT path, string_agg(stress, '' ORDER BY pos) AS stress FROM told GROUP BY path),
found AS (
  SELECT a.path, a.pos, z.pos AS end_pos
  FROM placed a JOIN sequences s ON a.path = s.path JOIN placed z ON z.path = a.path AND z.stop = a.stop - a.n + {len(PENTAMETER)}
  WHERE a.n > 0 AND z.n > 0 AND substr(s.stress, CAST(a.stop - a.n + 1 AS BIGINT), {len(PENTAMETER)}) = '{PENTAMETER}'
)
SELECT f.path, f.pos, f.end_pos, string_agg(t.word, ' ' ORDER BY t.pos) AS passage
FROM found f JOIN told t ON t.path = f.path AND t.pos BETWEEN f.pos AND f.end_pos GROUP BY ALL"""

VERSE_METER_SQL = GUESSED_TOKENS_SQL + """,
numbered AS (SELECT *, count(*) FILTER (WHERE word = 'nnn') OVER (PARTITION BY path ORDER BY pos) AS line FROM told),
verses AS (
  SELECT path, string_agg(stress, '' ORDER BY pos) AS stress, count(*) OVER (PARTITION BY path) AS all_lines
  FROM numbered WHERE word <> 'nnn' GROUP BY path, line
),
feet(pattern, foot) AS (VALUES ('01', 'iamb'), ('10', 'trochee'), ('001', 'anapest'), ('100', 'dactyl'), ('11', 'spondee'))
SELECT path, foot, CAST(length(stress) / length(pattern) AS INTEGER) AS feet, count(*) AS lines, count(*) / any_value(all_lines) AS share
FROM verses JOIN feet ON regexp_full_match(stress, '(' || pattern || ')+')
GROUP BY ALL"""
