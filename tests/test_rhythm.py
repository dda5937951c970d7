"""Passages and meters on hand-built texts."""

from __future__ import annotations

import pytest

from metrum.operators import rhythm
from metrum.operators.scan import score_tokens
from metrum.operators.tokens import file_tokens, lookup_stress
from metrum.sources.bronze import latest_files
from tests.helpers import bronze, dictionary


def scored(spark, *texts):
    files = latest_files(bronze(spark, [(f"{i}.txt", t) for i, t in enumerate(texts)]))
    return score_tokens(lookup_stress(file_tokens(files), dictionary(spark)))


def found(spark, wanted, *texts):
    return sorted((r["path"][3], r["pos"], r["end_pos"], r["passage"]) for r in rhythm.passages(scored(spark, *texts), wanted).collect())


def test_passages_keep_whole_words_and_may_overlap(spark):
    assert found(spark, "0101", "Above the sun") == [("0", 0, 2, "above the sun")]
    assert found(spark, "010", "The cat the dog the sun") == [("0", 0, 2, "the cat the"), ("0", 2, 4, "the dog the")]
    assert found(spark, "11", "cat dog sun dog") == [("0", 0, 1, "cat dog"), ("0", 1, 2, "dog sun"), ("0", 2, 3, "sun dog")]
    assert found(spark, "10", "above the sun") == []  # would start inside a word


def test_passages_skip_words_without_syllables_only_inside(spark):
    assert found(spark, "01", "hmm the hmm hmm cat hmm") == [("0", 1, 4, "the hmm hmm cat")]
    assert found(spark, "1", "hmm", "cat", "hmm sun hmm") == [("1", 0, 0, "cat"), ("2", 1, 1, "sun")]


def test_passages_stop_at_line_breaks_and_unknown_words(spark):
    assert found(spark, "01", "the\ncat", "the zorb cat", "the zorb the dog", None, "") == [("2", 2, 3, "the dog")]


def test_long_texts_count_positions_right(spark):
    (last,) = found(spark, "201", "the cat " * 60_000 + "understand")
    assert last == ("0", 120_000, 120_000, "understand")


@pytest.mark.parametrize("wanted", ["", "019", "0(1)", "x"])
def test_a_rhythm_has_only_stresses(spark, wanted):
    with pytest.raises(ValueError):
        rhythm.passages(scored(spark, "the cat"), wanted)


def test_meters_of_lines(spark):
    rows = rhythm.verse_meter(scored(spark, "Above the sun,\nthe cat", "cat dog\n\n\nhmm\ngarden\nGARDEN\n", "zorb", "the\nthe", "merrily merrily\nthe the sun")).collect()
    assert sorted((r["path"][3], *r[1:]) for r in rows) == [
        ("0", "iamb", 1, 1, 0.5), ("0", "iamb", 2, 1, 0.5), ("1", "spondee", 1, 1, 0.25), ("1", "trochee", 1, 2, 0.5),
        ("4", "anapest", 1, 1, 0.5), ("4", "dactyl", 2, 1, 0.5),
    ]


def test_very_many_words_without_syllables(spark):
    (only,) = found(spark, "01", "the " + "hmm " * 50_000 + "cat")
    assert only[:3] == ("0", 0, 50_001)
