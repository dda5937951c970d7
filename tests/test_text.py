"""Cleaning, tokens, lookups and stress sequences on hand-built files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrum.functions.stress import foot_densities
from metrum.functions.text import clean_text
from metrum.operators.scan import join_tokens
from metrum.operators.tokens import file_tokens
from metrum.plans.text import foot_profile
from metrum.sources.bronze import latest_files
from tests.helpers import T0, bronze, silver

CASES = [
    ("iambs.txt", "The cat, the dog,\nabove the sun.\n", "the cat the dog nnn above the sun nnn", "0101901019"),
    ("overlap.v2.txt", "cat dog sun", "cat dog sun", "111"),
    ("feet.txt", "merrily above", "merrily above", "10001"),
    ("apostrophes.txt", "'Tis the dogs' 'garden' it's cat's", "tis the dogs garden it cat", "1011011"),
    ("separators.txt", "Well-known\tmerrily\r\nunderstand 42", "well known merrily nnn understand", "111009201"),
    ("unknown.txt", "the zorbling cat", "the zorbling cat", "091"),
    ("accents.txt", "café don’t", "caf don t", "999"),
    ("marker.txt", "cat nnn dog", "cat nnn dog", "191"),
    ("quote.txt", "cat ' dog", "cat ' dog", "191"),
    ("silent.txt", "cat hmm dog", "cat hmm dog", "11"),
]


def test_silver_rows_of_hand_cases(spark):
    got = silver(spark, [(name, text) for name, text, _, _ in CASES])
    for name, _, text, stress in CASES:
        assert got[name] == (text, stress), name


def test_files_without_words_give_no_row(spark):
    got = silver(spark, [("digits.txt", "123 !!!"), ("empty.txt", ""), ("none.txt", None), ("hmm.txt", "hmm")])
    assert set(got) == {"hmm.txt"}
    assert got["hmm.txt"] == ("hmm", "")


def test_clean_text_keeps_edge_spaces(spark):
    df = spark.createDataFrame([("The cat, the dog,\nabove",), (" Hi ",), (None,)], "text string")
    got = [r[0] for r in df.select(clean_text(F.col("text"))).collect()]
    assert got == ["the cat the dog nnn above", " hi ", None]


def test_upper_case_changes_nothing(spark):
    text = "The Cat, the DOG above\nthe sun"
    assert silver(spark, [("a", text)])["a"] == silver(spark, [("a", text.upper())])["a"]


def test_latest_row_per_path_wins(spark):
    rows = [
        ("b1/a.txt", "b1", "a.txt", "cat", T0),
        ("b1/a.txt", "b1", "a.txt", "dog dog", T0.replace(hour=13)),
        ("b1/a.txt", "b1", "a.txt", "dog dog", T0.replace(hour=13)),  # exact repeat
        ("b1/b.txt", "b1", "b.txt", None, T0),
        ("b1/b.txt", "b1", "b.txt", "sun", T0),  # tie: the greater text wins over null
    ]
    df = spark.createDataFrame(rows, "path string, batch_id string, filename string, text string, landed_at timestamp")
    got = {r["path"]: r["text"] for r in latest_files(df).collect()}
    assert got == {"b1/a.txt": "dog dog", "b1/b.txt": "sun"}


def test_tokens_are_numbered_in_reading_order(spark):
    toks = file_tokens(latest_files(bronze(spark, [("a", "'Tis the dogs'\nnight")])))
    got = [(r["pos"], r["token"], r["word"]) for r in toks.orderBy("pos").collect()]
    assert got == [(0, "'tis", "tis"), (1, "the", "the"), (2, "dogs'", "dogs"), (3, "nnn", "nnn"), (4, "night", "night")]


def test_exact_token_entry_beats_stripped_word(spark):
    # "'tis" has its own entry (1); the bare word "tis" is 0.
    assert silver(spark, [("a", "'tis tis")])["a"] == ("tis tis", "10")


def test_repeated_dictionary_rows_do_not_multiply_tokens(spark):
    entries = [("cat", "1"), ("cat", "1"), ("cat", "0"), ("dog", "1"), ("dog", None), ("dog", "1x")]
    assert silver(spark, [("a", "cat dog")], entries)["a"] == ("cat dog", "01")


@pytest.mark.parametrize(
    "stress, expected",
    [
        ("111", (1 / 3, 0, 0, 0, 0)),
        ("1111", (2 / 4, 0, 0, 0, 0)),
        ("10001", (0, 1 / 5, 1 / 5, 1 / 5, 1 / 5)),
        ("0101901019", (0, 0, 0, 2 / 10, 4 / 10)),
        ("", (None,) * 5),
    ],
)
def test_foot_densities(spark, stress, expected):
    df = spark.createDataFrame([(stress,)], "stress string")
    row = df.select(*foot_densities(F.col("stress"))).first()
    for got, want in zip(row, expected):
        assert (got is None and want is None) or abs(got - want) < 1e-12


def test_result_does_not_depend_on_partitioning(spark):
    files = [(f"f{i}.txt", "The cat above the sun\n" * (i % 7 + 1)) for i in range(40)]
    df = bronze(spark, files)
    from metrum.operators.scan import assemble, score_tokens
    from metrum.operators.tokens import lookup_stress
    from tests.helpers import dictionary

    def run(frame):
        looked = lookup_stress(file_tokens(latest_files(frame)), dictionary(spark))
        return sorted(assemble(score_tokens(looked)).select("path", "stress").collect())

    assert run(df) == run(df.repartition(13)) == run(df.coalesce(1))


def test_tokens_are_joined_in_reading_order_however_they_are_dealt(spark):
    rows = [(f"f{f}", line, pos, f"w{line}.{pos}") for f in range(300) for line in range(3) for pos in range(f % 4 + 1)]
    toks = spark.createDataFrame(rows, "path string, line int, pos int, word string")
    want = {f"f{f}": ("|".join(f"w{line}.{pos}" for line in range(3) for pos in range(f % 4 + 1)), 3 * (f % 4 + 1)) for f in range(300)}
    for dealt in (toks, toks.repartition(7), toks.orderBy("pos", "path"), toks.orderBy(F.desc("path"), F.desc("pos"))):
        joined = join_tokens(dealt, {"words": (F.col("word"), "|")}, order=("line", "pos"))
        assert {r["path"]: (r["words"], r["n_tokens"]) for r in joined.collect()} == want


def test_files_are_gathered_from_pieces_not_from_single_tokens(spark, small_root):
    plan = foot_profile(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan.split("collect_list")[-1] and "posexplode" in plan.split("MapInArrow")[-1]
