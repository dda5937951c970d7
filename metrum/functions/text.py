"""Cleaning and tokenizing text as Column expressions (all JVM-side).

The rules, applied in this order:

1. every LF becomes `` nnn `` (the line-break token), then the text is
   lower-cased;
2. every character other than ASCII ``a-z`` and the straight apostrophe
   becomes a space, so digits, punctuation, tabs, CR, hyphens, curly quotes
   and accented letters all separate words;
3. ``'s`` is deleted where no letter follows it (``it's`` -> ``it``);
4. runs of white space become one space; nothing is trimmed.

Tokens are the maximal runs of ``[a-z']``.  The lookup word of a token drops
one leading apostrophe before a letter and one trailing apostrophe after a
letter, so ``'tis`` -> ``tis`` and ``'garden'`` -> ``garden``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token that stands for a line break.  It always scans as a barrier.
LINE_MARK = "nnn"

TOKEN_PATTERN = "[a-z']+"


def clean_text(text: Column) -> Column:
    """Normalised text: lower-case words, single spaces, ``nnn`` at line breaks."""
    marked = F.lower(F.regexp_replace(text, "\n", f" {LINE_MARK} "))
    letters = F.regexp_replace(marked, "[^a-z']+", " ")
    no_possessive = F.regexp_replace(letters, "'s\\b", "")
    return F.regexp_replace(no_possessive, " {2,}", " ")


def tokens(clean: Column) -> Column:
    """Array of tokens of a cleaned text, in reading order (null for null)."""
    return F.regexp_extract_all(clean, F.lit(TOKEN_PATTERN), 0)


def lookup_word(token: Column) -> Column:
    """The token without one edge apostrophe at each end that touches a letter."""
    return F.regexp_replace(token, "^'\\b|\\b'$", "")


def words(clean: Column) -> Column:
    """Array of lookup words of a cleaned text, in reading order."""
    return F.transform(tokens(clean), lookup_word)
