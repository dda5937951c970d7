"""Foot profiles of stored silver and gold rows, and summaries of them."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.functions.paths import title_from_uri
from metrum.functions.stress import BARRIER, DENSITY_COLUMNS, FEET, FOOT_NAMES, foot_densities

# Patterns searched when the caller names none: iamb, trochee, anapest,
# dactyl, spondee.
DEFAULT_PATTERNS = ("01", "10", "001", "100", "11")

# Length of the stress strings on which patterns are tried out.
_TRIED = 5

def gold_rows(silver: DataFrame) -> DataFrame:
    """``filename, stress, title, dens_*`` for every distinct (filename, stress)."""
    distinct = silver.select("filename", "stress").distinct()
    return distinct.select(
        "filename", "stress", title_from_uri(F.col("filename")).alias("title"), *foot_densities(F.col("stress"))
    )


def refuse_empty_matches(spark: SparkSession, patterns: list[str]) -> None:
    """Fail if one of ``patterns`` matches the empty string anywhere in a short stress string.

    This is decided by Java's regular expressions on all strings of up to ``_TRIED``
    stresses, before any data is read.
    """
    tried = [""]
    for _ in range(_TRIED):
        tried += [s + d for s in tried[-(4 ** (len(tried[-1]))):] for d in "0129"]
    strings = F.explode(F.split(F.lit(",".join(tried)), ",")).alias("s")
    empty = [F.bool_or(F.array_contains(F.regexp_extract_all("s", F.lit(p), F.lit(0)), "") | ((F.col("s") == "") & F.col("s").rlike(p))) for p in patterns]
    found = spark.range(1).select(strings).agg(*(e.alias(str(i)) for i, e in enumerate(empty))).first()
    for p, is_empty in zip(patterns, found):
        if is_empty:
            raise ValueError(f"pattern {p!r} can match the empty string")


def count_matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right without overlap; the query fails if one of them is empty."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    failure = F.raise_error(F.lit(f"pattern {pattern!r} can match the empty string"))
    return F.when(F.array_contains(found, ""), failure).otherwise(F.size(found)).cast("long")


def pattern_densities(silver: DataFrame, patterns=DEFAULT_PATTERNS) -> DataFrame:
    """``filename, stress, pattern, matches, density`` per distinct sequence and pattern.

    Matches are counted left to right without overlap by the JVM regex
    engine, one compiled pattern per literal, with no Python in the loop.
    """
    patterns = list(patterns)
    if not patterns or not all(isinstance(p, str) and p for p in patterns):
        raise ValueError("name at least one pattern, and none that is empty")
    refuse_empty_matches(silver.sparkSession, patterns)
    stress = F.col("stress")
    per_pattern = F.array(
        *[F.struct(F.lit(p).alias("pattern"), count_matches(stress, p).alias("matches"))
          for p in patterns]
    )
    exploded = silver.select("filename", "stress").distinct().select(
        "filename", "stress", F.inline(per_pattern)
    )
    return exploded.withColumn(
        "density", F.try_divide(F.col("matches"), F.length(stress)).cast("double")
    )


def complete_rows(gold: DataFrame) -> DataFrame:
    """Gold rows with no null or NaN density."""
    ok = F.lit(True)
    for c in DENSITY_COLUMNS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return gold.where(ok)


def feature_vectors(gold: DataFrame) -> DataFrame:
    """``title, features``: densities as an array in gold order."""
    return complete_rows(gold).select("title", F.array(*DENSITY_COLUMNS).alias("features"))


def first_profiles(gold: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` rows by title then densities (NaN last), with ``rank``."""
    keys = [F.asc("title")] + [F.asc_nulls_last(c) for c in DENSITY_COLUMNS]
    top = gold.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).alias("rank"), "title", *DENSITY_COLUMNS)


def dominant_foot(gold: DataFrame) -> DataFrame:
    """Distinct complete rows labelled with the foot of greatest density."""
    rows = complete_rows(gold).select("title", *DENSITY_COLUMNS).distinct()
    best = F.greatest(*[F.col(c) for c in DENSITY_COLUMNS])
    label = F.when(best == 0, F.lit("none"))
    for pattern in ("01", "10", "001", "100", "11"):  # tie order: iamb first, spondee last
        label = label.when(F.col(f"dens_{pattern}") == best, F.lit(FOOT_NAMES[pattern]))
    return rows.select("*", label.alias("foot"), best.alias("density"))


def batch_foot_summary(silver: DataFrame) -> DataFrame:
    """Per batch: sequences, total stress length and mean density of each foot."""
    seqs = silver.select("batch_id", "filename", "stress").distinct()
    profiled = seqs.select("batch_id", F.length("stress").alias("_len"), *foot_densities(F.col("stress")))
    return profiled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_len").cast("long").alias("total_length"),
        *[F.avg(f"dens_{p}").alias(f"mean_{p}") for p in FEET],
    )


def title_collisions(silver: DataFrame) -> DataFrame:
    """Titles held by at least two distinct file names."""
    titled = silver.select("filename").distinct().select("filename", title_from_uri(F.col("filename")).alias("title"))
    return (
        titled.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("filename")).alias("filenames"))
        .where(F.col("n_files") >= 2)
    )


def stress_ngram_counts(silver: DataFrame, max_n: int = 4) -> DataFrame:
    """Every barrier-free stress n-gram (n = 1..max_n), overlapping, with counts.

    Each position of a sequence gives the longest n-gram that starts there,
    counted per sequence before any shuffle; the shorter n-grams are its
    beginnings.  So a sequence of any length sends on at most ``4**max_n`` rows.
    """
    if max_n < 1:
        raise ValueError("max_n must be at least 1")
    seqs = silver.select("filename", "stress").distinct().select(
        F.monotonically_increasing_id().alias("seq"), F.split("stress", "").alias("s")
    )
    at = seqs.select("seq", "s", F.posexplode("s").alias("i", "first"))
    longest = F.concat_ws("", "first", *[F.get("s", F.col("i") + k) for k in range(1, max_n)])
    starts = at.groupBy("seq", longest.alias("longest")).agg(F.count(F.lit(1)).alias("times"))
    beginnings = F.array(*[F.struct(F.lit(n).alias("n"), F.substring("longest", 1, n).alias("ngram")) for n in range(1, max_n + 1)])
    grams = starts.select("seq", "times", F.inline(beginnings)).where(
        (F.length("ngram") == F.col("n")) & ~F.contains("ngram", F.lit(BARRIER))
    )
    per_seq = grams.groupBy("seq", "ngram", "n").agg(F.sum("times").alias("times"))
    return per_seq.groupBy("ngram", "n").agg(F.sum("times").alias("occurrences"), F.count(F.lit(1)).alias("n_files"))


def density_quantiles(gold: DataFrame, qs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each foot density, NaN left out per column.

    One global aggregate of five quantile sketches (relative rank error
    ``1/accuracy``), merged map-side, so the data is never sorted.
    """
    aggs = []
    for p in FEET:
        v = F.col(f"dens_{p}")
        kept = F.when(~F.isnan(v), v)
        aggs += [F.percentile_approx(kept, list(qs), accuracy).alias(f"q_{p}"), F.count(kept).alias(f"n_{p}")]
    sketches = gold.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(p).alias("foot"), F.lit(q).alias("q"), F.col(f"q_{p}")[i].alias("value"), F.col(f"n_{p}").alias("n"))
        for p in FEET for i, q in enumerate(qs)
    ])
    return sketches.select(F.inline(rows))
