"""Every job with expected-rows SQL gives exactly the rows the SQL states, on two data folders."""

from __future__ import annotations

import pytest

from metrum.plans import  lexicon
from tests.oracle import assert_same


def test_guesses_applied_without_broadcast_match(spark, odd_root):
    """The per-file path used for very large guess tables gives the same silver rows."""
    assert_same(lexicon.silver_with_guesses(spark, odd_root, max_broadcast_rows=0), odd_root,
                lexicon.SILVER_WITH_GUESSES_SQL)
