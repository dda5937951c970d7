"""Running a caller's pronunciation model over words.

The model is an outside per-word library, so it runs in Python on the
executors: one model is built per task (loading is usually the expensive
part) and words arrive in Arrow batches.  A word on which the model fails
is skipped, the others go on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame

_NOT_STRESS = re.compile(r"[^012]")


def phonemes_to_stress(phonemes: Iterable[str]) -> str:
    """Stress digits of a phoneme sequence: joined, keeping only 0, 1 and 2."""
    return _NOT_STRESS.sub("", "".join(phonemes))


def apply_model(words: DataFrame, model_factory: Callable[[], Callable[[str], Iterable[str]]]) -> DataFrame:
    """``dictWord, stress`` for each row of ``words`` (column ``word``) the model can sound out.

    ``model_factory`` is called once per task and returns a function from a
    word to its phonemes (codes whose vowels end in a stress digit).
    """

    def run(batches):
        model = model_factory()
        for pdf in batches:
            out_words, out_stress = [], []
            for word in pdf["word"]:
                if word is None:
                    continue
                try:
                    stress = phonemes_to_stress(model(word))
                except Exception:  # the model's own failure on one word
                    continue
                out_words.append(word)
                out_stress.append(stress)
            yield pd.DataFrame({"dictWord": out_words, "stress": out_stress}, dtype=object)

    return words.select("word").mapInPandas(run, "dictWord string, stress string")
