"""Rhythm inside texts: lines of verse and their meters, and passages that scan to a given rhythm.

All tokens of a file are written into one string, in reading order, and searched there
by regular expressions, so a file is read once and no token meets another by a join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrum.functions.stress import FEET, FOOT_NAMES
from metrum.functions.text import LINE_MARK
from metrum.operators.scan import join_tokens

# Position digits written as letters, so that they cannot be taken for stresses.
_DIGITS, _LETTERS = "0123456789", "ABCDEFGHIJ"


def file_strings(scored: DataFrame, token: Column) -> DataFrame:
    """``path`` and ``tokens``: what ``token`` writes for each scored token, joined in reading order."""
    return join_tokens(scored, {"tokens": (token, "")}).drop("n_tokens")


def passages(scored: DataFrame, rhythm: str) -> DataFrame:
    """``path``, ``pos``, ``end_pos``, ``passage``: every run of whole words whose joined stress is ``rhythm``.

    ``scored`` holds tokens with their stress (``path, pos, word, tstress``).  A passage
    starts and ends with a word that has a syllable; words without one may stand
    inside.  Overlapping passages all count.  As ``rhythm`` holds only 0, 1 and 2,
    no passage crosses a line break or an unknown word.
    """
    if not re.fullmatch("[012]+", rhythm):
        raise ValueError(f"a rhythm is a string of 0, 1 and 2, not {rhythm!r}")
    # A token is written as 01:above/BC and a space: stress, word, position.
    place = F.translate(F.col("pos").cast("string"), _DIGITS, _LETTERS)
    written = F.concat("tstress", F.lit(":"), "word", F.lit("/"), place, F.lit(" "))
    word_end = "(?::[a-z']*+/[A-J]++ )*+"
    # Looking ahead matches no characters, so the search goes on inside a passage it has found.
    pattern = f"(?<![^ ])(?=({word_end.join(rhythm)}:[a-z']*+/[A-J]++))"
    found = file_strings(scored, written).select("path", F.explode(F.regexp_extract_all("tokens", F.lit(pattern), F.lit(1))).alias("found"))
    number = lambda letters: F.translate(letters, _LETTERS, _DIGITS).cast("long")
    return found.select(
        "path", number(F.regexp_extract("found", "/([A-J]+)", 1)).alias("pos"), number(F.substring_index("found", "/", -1)).alias("end_pos"),
        F.array_join(F.regexp_extract_all("found", F.lit(":([a-z']*)/"), F.lit(1)), " ").alias("passage"),
    )


def line_stresses(scored: DataFrame) -> DataFrame:
    """``path`` and ``lines``: the joined stress of each line of a file that holds a token.

    A line is what stands between line marks or the file's ends.
    """
    written = F.when(F.col("word") == LINE_MARK, "/").otherwise(F.concat("tstress", F.lit(" ")))
    lines = F.regexp_extract_all("tokens", F.lit("[^/]+"), F.lit(0))
    return file_strings(scored, written).select("path", F.transform(lines, lambda line: F.replace(line, F.lit(" "), F.lit(""))).alias("lines"))


def meter(stress: Column) -> Column:
    """The foot that a stress repeats from end to end and nothing else, as ``foot`` and ``feet``; null for other stresses."""
    named = F.when(F.lit(False), F.struct(F.lit("").alias("foot"), F.lit(0).alias("feet")))
    for foot in FEET:
        feet = F.length(stress).cast("int") / F.lit(len(foot))
        named = named.when(stress.rlike(f"^({foot})+$"), F.struct(F.lit(FOOT_NAMES[foot]).alias("foot"), feet.cast("int").alias("feet")))
    return named


def verse_meter(scored: DataFrame) -> DataFrame:
    """``path``, ``foot``, ``feet``, ``lines``, ``share``: the meters of each file's lines and how many lines keep them."""
    lines = line_stresses(scored).select("path", F.size("lines").alias("all_lines"), F.explode("lines").alias("line"))
    named = lines.select("path", "all_lines", meter(F.col("line")).alias("meter")).where("meter is not null")
    counted = named.groupBy("path", "all_lines", "meter.foot", "meter.feet").agg(F.count("*").alias("lines"))
    return counted.select("path", "foot", "feet", "lines", (F.col("lines") / F.col("all_lines")).alias("share"))
