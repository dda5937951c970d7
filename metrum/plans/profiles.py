"""Jobs over stored silver and gold: profiles, searches, summaries, distances and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.functions.paths import title_from_uri
from metrum.operators import clusters, mds, profile, similarity
from metrum.sources.tables import read_table


def silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_scans")


def gold(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gold_profiles")


def gold_from_silver(spark: SparkSession, root: str) -> DataFrame:
    """``filename, stress, title, dens_*`` for every distinct stored silver sequence."""
    return profile.gold_rows(silver(spark, root))


def title_from_path(spark: SparkSession, root: str) -> DataFrame:
    """``filename, title`` for every distinct silver file name."""
    names = silver(spark, root).select("filename").distinct()
    return names.select("filename", title_from_uri(F.col("filename")).alias("title"))


def pattern_search(spark: SparkSession, root: str, patterns=profile.DEFAULT_PATTERNS) -> DataFrame:
    """``filename, stress, pattern, matches, density`` for caller-given regular expressions."""
    return profile.pattern_densities(silver(spark, root), patterns)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``title, features`` of every complete gold row."""
    return profile.feature_vectors(gold(spark, root))


def first_profiles(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The first ``n`` gold rows in title order, ranked."""
    return profile.first_profiles(gold(spark, root), n)


def dominant_foot(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct complete gold row with its most frequent foot."""
    return profile.dominant_foot(gold(spark, root))


def batch_foot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: sequences, total stress length and mean foot densities."""
    return profile.batch_foot_summary(silver(spark, root))


def title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several distinct silver file names."""
    return profile.title_collisions(silver(spark, root))


def stress_ngram_counts(spark: SparkSession, root: str, max_n: int = 4) -> DataFrame:
    """``ngram, n, occurrences, n_files`` over all stored sequences."""
    return profile.stress_ngram_counts(silver(spark, root), max_n)


def foot_density_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """``foot, q, value, n``: approximate quantiles of each foot density."""
    return profile.density_quantiles(gold(spark, root))


def manhattan_distances(spark: SparkSession, root: str) -> DataFrame:
    """``title_a, title_b, distance``: L1 distance of every pair of complete gold rows."""
    return similarity.pair_distances(gold(spark, root), "manhattan")


def euclidean_distances(spark: SparkSession, root: str) -> DataFrame:
    """``title_a, title_b, distance``: L2 distance of every pair of complete gold rows."""
    return similarity.pair_distances(gold(spark, root), "euclidean")


def nearest_profiles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """``title, rank, neighbour_title, distance``: k nearest rows by L1 distance."""
    return similarity.nearest(gold(spark, root), k)


def first_title(spark: SparkSession, root: str) -> str | None:
    """The smallest title that has a complete profile: a default work to compare with."""
    row = profile.complete_rows(gold(spark, root)).agg(F.min("title")).first()
    return row[0] if row else None


def distances_to_title(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Manhattan and Euclidean distance of every distinct row to the mean profile of ``title``.

    Without ``title`` the smallest title with a complete profile is used.
    """
    chosen = title if title is not None else first_title(spark, root)
    return similarity.distances_to(gold(spark, root), chosen if chosen is not None else "")


def similarity_map(spark: SparkSession, root: str) -> DataFrame:
    """``title, x, y``: classical scaling of the Euclidean profile distances."""
    return mds.classical_map(gold(spark, root))


def profile_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """``title, dens_*, cluster``: all stored profiles in ``k`` families of similar rhythm."""
    return clusters.profile_clusters(gold(spark, root), k)


def mds_manhattan(spark: SparkSession, root: str) -> DataFrame:
    """``title, x, y``: landmark scaling of the Manhattan profile distances."""
    return mds.landmark_map(gold(spark, root), "manhattan")


def mds_stress_majorization(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """``title, x, y``: stress-minimising metric scaling from a seeded random start."""
    return mds.stress_majorization_map(gold(spark, root), seed)


# SQL (DuckDB dialect) of the expected rows for the jobs above.

def _density(pattern: str) -> str:
    return f"CAST(len(regexp_extract_all(stress, '{pattern}')) AS DOUBLE) / nullif(length(stress), 0)"


_TITLE_SQL = "split_part(coalesce(url_decode(string_split(filename, '/')[-1]), ''), '.', 1)"
_DENS = ", ".join(f"{_density(p)} AS dens_{p}" for p in ("11", "100", "001", "10", "01"))
_COLS = "dens_11, dens_100, dens_001, dens_10, dens_01"
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _COLS.split(", "))

GOLD_FROM_SILVER_SQL = f"""
SELECT filename, stress, {_TITLE_SQL} AS title, {_DENS}
FROM (SELECT DISTINCT filename, stress FROM silver_scans)"""

TITLE_FROM_PATH_SQL = f"SELECT filename, {_TITLE_SQL} AS title FROM (SELECT DISTINCT filename FROM silver_scans)"

PATTERN_SEARCH_SQL = """
SELECT filename, stress, p AS pattern, CAST(len(regexp_extract_all(stress, p)) AS BIGINT) AS matches,
       CAST(len(regexp_extract_all(stress, p)) AS DOUBLE) / nullif(length(stress), 0) AS density
FROM (SELECT DISTINCT filename, stress FROM silver_scans), (SELECT unnest(['01', '10', '001', '100', '11']) AS p)"""

FEATURE_VECTORS_SQL = f"SELECT title, [{_COLS}] AS features FROM gold_profiles WHERE {_COMPLETE}"

FIRST_PROFILES_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY title, {_COLS}) AS INTEGER) AS rank, title, {_COLS}
FROM gold_profiles) WHERE rank <= 6"""

DOMINANT_FOOT_SQL = f"""
SELECT title, {_COLS}, CASE WHEN g = 0 THEN 'none' WHEN dens_01 = g THEN 'iamb' WHEN dens_10 = g THEN 'trochee'
  WHEN dens_001 = g THEN 'anapest' WHEN dens_100 = g THEN 'dactyl' ELSE 'spondee' END AS foot, g AS density
FROM (SELECT DISTINCT title, {_COLS}, greatest({_COLS}) AS g FROM gold_profiles WHERE {_COMPLETE})"""

BATCH_FOOT_SUMMARY_SQL = f"""
SELECT batch_id, count(*) AS n_files, sum(length(stress))::BIGINT AS total_length,
  avg(dens_11) AS mean_11, avg(dens_100) AS mean_100, avg(dens_001) AS mean_001, avg(dens_10) AS mean_10,
  avg(dens_01) AS mean_01
FROM (SELECT batch_id, stress, {_DENS} FROM (SELECT DISTINCT batch_id, filename, stress FROM silver_scans))
GROUP BY batch_id"""

TITLE_COLLISIONS_SQL = f"""
SELECT title, count(*) AS n_files, list_sort(list(filename)) AS filenames
FROM ({TITLE_FROM_PATH_SQL}) GROUP BY title HAVING count(*) >= 2"""

STRESS_NGRAM_COUNTS_SQL = """
WITH seqs AS (SELECT DISTINCT filename, stress FROM silver_scans),
grams AS (
  SELECT filename, stress, substr(stress, i, n) AS ngram, n
  FROM (SELECT filename, stress, n, unnest(generate_series(1, length(stress) - n + 1)) AS i
        FROM seqs, range(1, 5) r(n) WHERE length(stress) >= n)
  WHERE NOT contains(substr(stress, i, n), '9')
)
SELECT ngram, any_value(n)::INTEGER AS n, count(*) AS occurrences, count(DISTINCT (filename, stress)) AS n_files
FROM grams GROUP BY ngram"""

_POINTS = f"SELECT row_number() OVER () AS pid, title, {_COLS} FROM gold_profiles WHERE {_COMPLETE}"
_L1 = " + ".join(f"abs(a.{c} - b.{c})" for c in _COLS.split(", "))
_L2 = "sqrt(" + " + ".join(f"(a.{c} - b.{c}) ** 2" for c in _COLS.split(", ")) + ")"

MANHATTAN_DISTANCES_SQL = f"""
WITH p AS ({_POINTS})
SELECT least(a.title, b.title) AS title_a, greatest(a.title, b.title) AS title_b, {_L1} AS distance
FROM p a JOIN p b ON a.pid < b.pid"""

EUCLIDEAN_DISTANCES_SQL = MANHATTAN_DISTANCES_SQL.replace(_L1, _L2)

NEAREST_PROFILES_SQL = f"""
WITH p AS ({_POINTS}),
d AS (SELECT a.pid, a.title, b.title AS neighbour_title, {_L1} AS distance,
        row_number() OVER (PARTITION BY a.pid ORDER BY {_L1}, b.title, b.dens_11, b.dens_100, b.dens_001,
                           b.dens_10, b.dens_01) AS rank
      FROM p a JOIN p b ON a.pid <> b.pid)
SELECT title, CAST(rank AS INTEGER) AS rank, neighbour_title, distance FROM d WHERE rank <= 5"""

DISTANCES_TO_TITLE_SQL = f"""
WITH rows AS (SELECT DISTINCT title, {_COLS} FROM gold_profiles WHERE {_COMPLETE}),
ref AS (SELECT avg(dens_11) r11, avg(dens_100) r100, avg(dens_001) r001, avg(dens_10) r10, avg(dens_01) r01
        FROM rows WHERE title = (SELECT min(title) FROM rows) HAVING count(*) > 0)
SELECT title, {_COLS},
  abs(dens_11 - r11) + abs(dens_100 - r100) + abs(dens_001 - r001) + abs(dens_10 - r10) + abs(dens_01 - r01)
    AS manhattan,
  sqrt((dens_11 - r11) ** 2 + (dens_100 - r100) ** 2 + (dens_001 - r001) ** 2 + (dens_10 - r10) ** 2
    + (dens_01 - r01) ** 2) AS euclidean
FROM rows, ref"""
