"""The stress dictionary and the tables that feed it.

The dictionary is append-only and nothing enforces uniqueness: a word can
repeat, sometimes with another stress from an earlier guess.  Jobs never
join against the raw table; they use :func:`load_dictionary`, which keeps
one usable stress per word so that repeated entries can never multiply
tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrum.functions.stress import is_valid_stress, phoneme_stress
from metrum.functions.text import LINE_MARK

DICTIONARY_SCHEMA = T.StructType(
    [T.StructField("dictWord", T.StringType()), T.StructField("stress", T.StringType())]
)


def dictionary_rows(raw: DataFrame) -> DataFrame:
    """The two dictionary columns of a table; any other columns are ignored."""
    return raw.select(F.col("dictWord").cast("string"), F.col("stress").cast("string"))


def load_dictionary(raw: DataFrame) -> DataFrame:
    """One usable stress per word: ``dictWord, stress, n_entries``.

    Rows with a null word or stress, or a stress with characters other than
    0, 1 and 2, are dropped.  Words compare exactly.  The smallest stress in
    character order wins; ``n_entries`` counts the remaining rows.
    """
    valid = dictionary_rows(raw).where(
        F.col("dictWord").isNotNull() & F.col("stress").isNotNull() & is_valid_stress(F.col("stress"))
    )
    return valid.groupBy("dictWord").agg(
        F.min("stress").alias("stress"), F.count(F.lit(1)).alias("n_entries")
    )


def dictionary_from_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Entries from guesser output lines ``word,stress``.

    Null lines, blank lines and lines without a comma are dropped; fields
    past the second are ignored; nothing is trimmed.  ``word,`` keeps an
    empty stress.
    """
    value = F.col(column)
    fields = F.split(value, ",")
    return (
        lines.where(value.isNotNull() & (F.trim(value) != "") & value.contains(","))
        .select(fields.getItem(0).alias("dictWord"), fields.getItem(1).alias("stress"))
    )


def dictionary_from_phonemes(pronunciations: DataFrame) -> DataFrame:
    """Entries from a pronunciation table: the stress digits of the phonemes.

    One row per distinct ``(dictWord, stress)``; a word with two
    pronunciations may give two rows.
    """
    return (
        pronunciations.where(F.col("phonemes").isNotNull())
        .select(F.col("word").alias("dictWord"), phoneme_stress(F.col("phonemes")).alias("stress"))
        .distinct()
    )


def dictionary_union(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """The dictionary merged with parsed guesser output, resolved as on load."""
    return load_dictionary(dictionary_rows(raw).unionByName(dictionary_from_lines(lines)))


def dictionary_conflicts(raw: DataFrame) -> DataFrame:
    """Words recorded with at least two distinct stresses.

    ``chosen`` is the stress :func:`load_dictionary` keeps, null when none
    of the word's stresses is valid.
    """
    stress = F.col("stress")
    return (
        dictionary_rows(raw)
        .where(F.col("dictWord").isNotNull() & stress.isNotNull())
        .groupBy("dictWord")
        .agg(
            F.array_sort(F.collect_set(stress)).alias("stresses"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.when(is_valid_stress(stress), stress)).alias("chosen"),
        )
        .where(F.size("stresses") >= 2)
    )


def dictionary_faults(raw: DataFrame) -> DataFrame:
    """Dictionary rows that can never be used, with the first reason that applies.

    Reasons: ``null_word``, ``null_stress``, ``empty_word``, ``bad_stress``,
    ``unmatchable`` (a character no token can hold) and ``marker`` (the
    line-break token).  One row per distinct failing (dictWord, stress,
    reason) with its row count.
    """
    word, stress = F.col("dictWord"), F.col("stress")
    reason = (
        F.when(word.isNull(), "null_word")
        .when(stress.isNull(), "null_stress")
        .when(word == "", "empty_word")
        .when(~is_valid_stress(stress), "bad_stress")
        .when(word.rlike("[^a-z']"), "unmatchable")
        .when(word == LINE_MARK, "marker")
    )
    return (
        dictionary_rows(raw)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("dictWord", "stress", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
