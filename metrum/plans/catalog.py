"""Foot profiles by what the library catalogue says of a text: its language and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.functions.stress import DENSITY_COLUMNS, FEET, foot_densities
from metrum.operators.genre import predict_genre as predict
from metrum.plans.text import TEXT_PIPELINE_SQL, density_sql, scanned_files
from metrum.session import materialize
from metrum.sources.tables import read_table

NO_LANGUAGE = "und"


def catalogued_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``filename``, ``dens_*``, ``language``, ``genre`` of every file; what the catalogue lacks is null."""
    profiles = scanned_files(spark, root, keep=("path", "filename"), text=False).select("path", "filename", *foot_densities(F.col("stress")))
    return profiles.join(read_table(spark, root, "text_catalog").select("filename", "language", "genre"), "filename", "left")


def foot_profile_by_language(spark: SparkSession, root: str) -> DataFrame:
    """``language, n_files, mean_*``: mean foot densities of the texts in each language, whatever its region."""
    tag = F.lower(F.substring_index("language", "-", 1))
    language = F.when(tag != "", tag).otherwise(NO_LANGUAGE).alias("language")
    means = [F.avg(f"dens_{p}").alias(f"mean_{p}") for p in FEET]
    return catalogued_profiles(spark, root).groupBy(language).agg(F.count("*").alias("n_files"), *means)


def fiction_contrast(spark: SparkSession, root: str) -> DataFrame:
    """``foot, n_fiction, n_nonfiction, mean_fiction, mean_nonfiction, t``: does fiction hold more of a foot than nonfiction?

    ``t`` is Welch's statistic, null where a genre has fewer than two files or no
    density varies.  Counts, means and variances are merged from parts, so one row
    leaves each task.
    """
    files = catalogued_profiles(spark, root).dropna(subset=list(DENSITY_COLUMNS))
    figures = []
    for p in FEET:
        for genre in ("fiction", "nonfiction"):
            x = F.when(F.col("genre") == genre, F.col(f"dens_{p}"))
            figures += [F.count(x).alias(f"n_{genre}_{p}"), F.avg(x).alias(f"mean_{genre}_{p}"), F.var_samp(x).alias(f"var_{genre}_{p}")]
    rows = F.array(*(F.struct(F.lit(p).alias("foot"), *(F.col(f"{f}_{g}_{p}").alias(f"{f}_{g}") for f in ("n", "mean", "var") for g in ("fiction", "nonfiction"))) for p in FEET))
    error = F.sqrt(F.col("var_fiction") / F.col("n_fiction") + F.col("var_nonfiction") / F.col("n_nonfiction"))
    t = F.when((F.col("n_fiction") > 1) & (F.col("n_nonfiction") > 1) & (F.col("var_fiction") + F.col("var_nonfiction") > 0),
               F.try_divide(F.col("mean_fiction") - F.col("mean_nonfiction"), error))
    return files.agg(*figures).select(F.inline(rows)).select("foot", "n_fiction", "n_nonfiction", "mean_fiction", "mean_nonfiction", t.alias("t"))


def predict_genre(spark: SparkSession, root: str) -> DataFrame:
    """``path, genre, predicted``: the catalogue's genre of each text and the one its rhythm suggests."""
    files = materialize(catalogued_profiles(spark, root).dropna(subset=list(DENSITY_COLUMNS)))
    return predict(files).select("path", "genre", "predicted")


# SQL (DuckDB dialect) of the expected rows for the jobs above.

CATALOGUED_SQL = TEXT_PIPELINE_SQL + f""",
profiles AS (
  SELECT path, language, genre, {", ".join(f"{density_sql('stress', p)} AS dens_{p}" for p in FEET)}
  FROM scanned LEFT JOIN text_catalog USING (filename)
)"""

FOOT_PROFILE_BY_LANGUAGE_SQL = CATALOGUED_SQL + f"""
SELECT coalesce(nullif(lower(split_part(language, '-', 1)), ''), 'und') AS language, count(*) AS n_files,
       {", ".join(f"avg(dens_{p}) AS mean_{p}" for p in FEET)}
FROM profiles GROUP BY 1"""

FICTION_CONTRAST_SQL = CATALOGUED_SQL + """,
feet AS (UNPIVOT profiles ON COLUMNS('dens_.*') INTO NAME foot VALUE d),
parts AS (
  SELECT foot, count(*) FILTER (WHERE genre = 'fiction') AS n1, count(*) FILTER (WHERE genre = 'nonfiction') AS n2,
         avg(d) FILTER (WHERE genre = 'fiction') AS m1, avg(d) FILTER (WHERE genre = 'nonfiction') AS m2,
         var_samp(d) FILTER (WHERE genre = 'fiction') AS v1, var_samp(d) FILTER (WHERE genre = 'nonfiction') AS v2
  FROM feet GROUP BY foot
)
SELECT replace(foot, 'dens_', '') AS foot, n1, n2, m1, m2, (m1 - m2) / nullif(sqrt(v1 / n1 + v2 / n2), 0) AS t FROM parts"""
