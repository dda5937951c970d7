"""Stress strings and metrical feet as Column expressions.

A stress string has one digit per syllable: ``0`` unstressed, ``1`` primary,
``2`` secondary.  In a file's sequence ``9`` is a barrier: a line break or a
word whose stress is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BARRIER = "9"

# The five metrical feet as stress patterns, in the column order of the
# gold table: spondee, dactyl, anapest, trochee, iamb.
FEET = ("11", "100", "001", "10", "01")

FOOT_NAMES = {"01": "iamb", "10": "trochee", "001": "anapest", "100": "dactyl", "11": "spondee"}

DENSITY_COLUMNS = tuple(f"dens_{p}" for p in FEET)


def density(stress: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` per stress character.

    Null for an empty stress.  ``2`` and ``9`` count in the length only.
    """
    return F.try_divide(F.regexp_count(stress, F.lit(pattern)), F.length(stress)).cast("double")


def foot_densities(stress: Column) -> list[Column]:
    """One ``dens_<pattern>`` column per foot, in gold column order."""
    return [density(stress, p).alias(f"dens_{p}") for p in FEET]


def is_valid_stress(stress: Column) -> Column:
    """True when the string holds only 0, 1 and 2 (the empty string is valid)."""
    return ~stress.rlike("[^012]")


def phoneme_stress(phonemes: Column) -> Column:
    """Stress digits of a phoneme list: joined, keeping only 0, 1 and 2."""
    return F.regexp_replace(F.array_join(phonemes, ""), "[^012]", "")


def syllable_count(word: Column) -> Column:
    """Vowel-group count used by the spelling-based stress estimator.

    The count of maximal runs of ``[aeiouy]``, less one when there is more
    than one and the word ends in a silent ``e`` (a letter other than
    a, e, i, o, u, y, l followed by ``e``).
    """
    runs = F.regexp_count(word, F.lit("[aeiouy]+"))
    silent_e = word.rlike("[b-df-hj-km-np-tv-xzA-Z]e$")
    return F.when((runs > 1) & silent_e, runs - 1).otherwise(runs).cast("int")


def default_stress(n: Column) -> Column:
    """``1`` followed by ``n - 1`` zeros: the guess when nothing else applies."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), n - 1))
