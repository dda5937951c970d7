"""Distances over several blocks, damaged archives, late uploads, emptied batches and strict inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from metrum.functions.stress import DENSITY_COLUMNS, is_valid_stress
from metrum.operators.profile import pattern_densities
from tests.helpers import DICTIONARY

GOLD = ", ".join(f"{c} double" for c in DENSITY_COLUMNS) + ", title string"


def test_stress_and_patterns_are_strict(spark):
    rows = spark.createDataFrame([("10",), ("10\r",), ("10\n",), ("",)], "s string")
    assert [r[0] for r in rows.select(is_valid_stress(F.col("s"))).collect()] == [True, False, False, True]
    silver = spark.createDataFrame([("a", "0100")], "filename string, stress string")
    assert pattern_densities(silver, ["10"]).first()["matches"] == 1
    for pattern in ("(?=100)", r"\p{Digit}*", "0?"):
        with pytest.raises(Exception, match="empty string"):
            pattern_densities(silver, [pattern]).collect()
    for pattern in ("(?=100)", "0?", "9*$", "(?<=2)"):  # on data without such a match, before it is read
        with pytest.raises(ValueError, match="empty string"):
            pattern_densities(silver, ["10", pattern])


def _dictionary(spark, scratch):
    spark.createDataFrame(DICTIONARY, "dictWord string, stress string").write.parquet(f"{scratch}/dictionary")
    return f"{scratch}/dictionary"
