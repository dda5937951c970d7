"""Classify text quality by a sparse ensemble of rules.

Every path of small decision trees, grown on statistics of labelled texts, is a
rule: a conjunction of thresholds.  A logistic regression with a lasso penalty
weighs the rules and drops most of them.  What remains is one Spark column
expression, so scoring needs no model at run time and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.llm.folds import in_fold, labelled_texts
from metrum.session import materialize
from metrum.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7
PENALTY = 0.002


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, 0 where there is nothing to count."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))
    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_length": F.length(text) / n_words,
        "capitals": count(r"\p{Lu}") / chars,
        "digits": count("[0-9]") / chars,
        "symbols": count(r"[^\p{L}\p{N}\s.,;:'\"-]") / chars,
        "repeated_signs": count(r"([^\p{L}\p{N}\s])\1") / n_words,
        "sentence_ends": count(r"[.!?](\s|$)") / n_words,
        "lines": count(r"\n") / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds: statistic, whether it must exceed the value, value."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, value in self.bounds:
            out = out & ((F.col(name) > value) if above else (F.col(name) <= value))
        return out


def rules_of(forest: str, names: list[str]) -> list[Rule]:
    """The distinct rules of a forest's printed trees: every path from a root to any inner or outer node."""
    found, path = {}, []
    for line in forest.splitlines():
        step = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, names[int(step[3])], step[4] == ">", float(step[5]))]
            tight: dict[tuple[str, bool], float] = {}
            for _, name, above, value in path:
                tight[name, above] = (max if above else min)(value, tight.get((name, above), value))
            found[Rule(tuple((n, a, v) for (n, a), v in sorted(tight.items())))] = None
    return list(found)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` compiles them into one expression."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1, over the columns of ``text_statistics``."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def train(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = PENALTY) -> RuleEnsemble:
    """Learn an ensemble from ``text`` and ``label`` (0 or 1).

    With one label only, or none, there are no rules and the score is the smoothed share of label 1.
    """
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    rows = materialize(labelled.select(*(c.cast("double").alias(n) for n, c in statistics.items()), F.col("label").cast("double")).coalesce(4))
    total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (positive + 1) / (total + 2)
    if not 0 < positive < total:
        return RuleEnsemble(math.log(share / (1 - share)), ())
    # Both labels weigh the same, whatever their shares.
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, total / (2 * positive)).otherwise(total / (2 * (total - positive))))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, weightCol="weight", seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = rules_of(forest.toDebugString, names)
    if not rules:
        return RuleEnsemble(0.0, ())
    indicators = rows.select("label", "weight", array_to_vector(F.array(*(r.column().cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, weightCol="weight", standardization=False, maxIter=60).fit(indicators)
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleEnsemble(float(lasso.intercept), kept)


def with_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``docs`` and the ``quality_score`` of each text; null and empty texts are scored by their zero statistics."""
    packed = docs.select(F.struct("*").alias("doc"), *(c.cast("double").alias(n) for n, c in text_statistics(docs["text"]).items()))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "quality_score"]
    return packed.select(*kept, ensemble.score().alias("quality_score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by rules that have not seen the held-out quarter's labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 4, 2))
    ensemble = train(labelled_texts(docs, labels, "quality", MAX_TRAINING_ROWS))
    scored = with_quality(docs, ensemble).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("quality_score").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
