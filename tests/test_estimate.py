"""The spelling-based stress guesser and dictionary parsing."""

from __future__ import annotations
from metrum.sources.lexicon import (
    dictionary_conflicts, dictionary_faults, dictionary_from_lines, dictionary_from_phonemes, load_dictionary,
)
from tests.helpers import dictionary


def test_dictionary_load_resolves_repeats(spark):
    raw = spark.createDataFrame(
        [("cat", "1"), ("cat", "0"), ("cat", "1"), ("Cat", "1"), ("dog ", "1"), (None, "1"), ("x", None),
         ("hmm", ""), ("bad", "1a")],
        "dictWord string, stress string",
    )
    got = {r["dictWord"]: (r["stress"], r["n_entries"]) for r in load_dictionary(raw).collect()}
    assert got == {"cat": ("0", 3), "Cat": ("1", 1), "dog ": ("1", 1), "hmm": ("", 1)}


def test_guesser_output_lines(spark):
    lines = spark.createDataFrame([("above,01",), ("hmm,",), ("",), ("  ",), (None,), ("nocomma",), ("a,1,x",)], "value string")
    assert sorted(tuple(r) for r in dictionary_from_lines(lines).collect()) == [("a", "1"), ("above", "01"), ("hmm", "")]


def test_phonemes_to_stress(spark):
    prons = spark.createDataFrame([("above", ["AH0", "B", "AH1", "V"]), ("hmm", ["HH", "M"]), ("x", None), ("e", [])],
                                  "word string, phonemes array<string>")
    assert sorted(tuple(r) for r in dictionary_from_phonemes(prons).collect()) == [("above", "01"), ("e", ""), ("hmm", "")]


def test_conflicts_and_faults(spark):
    raw = spark.createDataFrame([("cat", "1"), ("cat", "0"), ("cat", "x"), ("nnn", "1"), ("Dog", "1"), ("", "1"),
                                 (None, "1"), ("a", None)], "dictWord string, stress string")
    c = {r["dictWord"]: (r["stresses"], r["n_rows"], r["chosen"]) for r in dictionary_conflicts(raw).collect()}
    assert c == {"cat": (["0", "1", "x"], 3, "0")}
    f = {(r["dictWord"], r["stress"]): r["reason"] for r in dictionary_faults(raw).collect()}
    assert f == {("cat", "x"): "bad_stress", ("nnn", "1"): "marker", ("Dog", "1"): "unmatchable",
                 ("", "1"): "empty_word", (None, "1"): "null_word", ("a", None): "null_stress"}
