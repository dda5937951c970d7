"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metrum.operators.scan import assemble, score_tokens
from metrum.operators.tokens import file_tokens, lookup_stress
from metrum.sources.bronze import latest_files
from metrum.sources.lexicon import load_dictionary

BRONZE = "path string, batch_id string, filename string, text string, landed_at timestamp"
T0 = dt.datetime(2023, 1, 1, 12, 0, 0)

# A tiny hand-made dictionary (stress digits per word).
DICTIONARY = [
    ("the", "0"), ("tis", "0"), ("cat", "1"), ("dog", "1"), ("dogs", "1"), ("sun", "1"), ("it", "1"),
    ("well", "1"), ("known", "1"), ("'tis", "1"), ("above", "01"), ("garden", "10"), ("morning", "10"),
    ("merrily", "100"), ("understand", "201"), ("hmm", ""),
]


def bronze(spark, files):
    """files: (filename, text) pairs in batch b1, landed at T0."""
    rows = [(f"b1/{name}", "b1", name, text, T0) for name, text in files]
    return spark.createDataFrame(rows, BRONZE)


def dictionary(spark, entries=DICTIONARY):
    return load_dictionary(spark.createDataFrame(entries, "dictWord string, stress string"))


def silver(spark, files, entries=DICTIONARY):
    looked = lookup_stress(file_tokens(latest_files(bronze(spark, files)), ("path", "filename")),
                           dictionary(spark, entries))
    out = assemble(score_tokens(looked), keys=("path", "filename"))
    return {r["filename"]: (r["text"], r["stress"]) for r in out.collect()}
