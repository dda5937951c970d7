"""Tokens of files and their dictionary stresses.

Tokens are exploded from each file's row in place, so they stay in the
partition of their file: the only exchange of the text pipeline is the one
that picks the latest row per path.  Dictionary lookups are broadcast hash
joins when the resolved dictionary's counted size allows it, which also
keeps very frequent words (``the``, the line mark) from skewing a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrum.functions.stress import BARRIER
from metrum.functions.text import LINE_MARK, clean_text, lookup_word, tokens
from metrum.session import MAX_BROADCAST_ROWS


def file_tokens(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per token: ``*keep, pos, token, word`` in reading order.

    ``pos`` counts from 0 per file; files without tokens give no row.
    """
    exploded = files.select(
        *keep, F.posexplode(tokens(clean_text(F.col("text")))).alias("pos", "token")
    )
    return exploded.select(
        *keep, F.col("pos").cast("long").alias("pos"), "token", lookup_word(F.col("token")).alias("word")
    )


def lookup_stress(
    toks: DataFrame, dictionary: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Attach ``stress`` and ``source`` to every token.

    ``dictionary`` must hold one row per ``dictWord`` (see
    ``sources.lexicon.load_dictionary``), so every token keeps exactly one
    row.  The token as written is looked up first, then its lookup word;
    ``source`` says which matched.  Both lookups join the same plan, so the
    dictionary is read and broadcast once.
    """
    side = dictionary.select(F.col("dictWord").alias("_key"), F.col("stress").alias("_stress"))
    if dictionary.count() <= max_broadcast_rows:
        side = F.broadcast(side)
    by_token, by_word = side.alias("_t"), side.alias("_w")
    joined = toks.join(by_token, F.col("token") == F.col("_t._key"), "left").join(
        by_word, F.col("word") == F.col("_w._key"), "left"
    )
    token_stress_, word_stress = F.col("_t._stress"), F.col("_w._stress")
    source = F.when(token_stress_.isNotNull(), "token").when(word_stress.isNotNull(), "word")
    return joined.select(
        *[toks[c] for c in toks.columns],
        F.coalesce(token_stress_, word_stress).alias("stress"),
        source.alias("source"),
    )


def token_stress(word: Column, stress: Column) -> Column:
    """Stress a token contributes: a barrier for the line mark or an unknown word."""
    return F.when(word == LINE_MARK, F.lit(BARRIER)).otherwise(F.coalesce(stress, F.lit(BARRIER)))


def is_unknown(word: Column, stress: Column) -> Column:
    """A token both lookups missed, other than the line mark."""
    return stress.isNull() & (word != LINE_MARK) & (word != "")
