"""Whole deliveries in one run: uploads and web pages, from what arrives to their foot profiles.

What is scored goes into a collection (``metrum.plans.updates``), so a delivery that
arrives again changes nothing, and a revised one scores only what differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.functions.stress import DENSITY_COLUMNS
from metrum.plans.intake import intake
from metrum.plans.updates import Collection, current_rows, score_changed
from metrum.session import materialize
from metrum.sources.markup import page_texts

PAGE_BATCH = "pages"


def uploads_to_gold(spark: SparkSession, requests: DataFrame, landing: str, bronze: str, rejected: str, collection: Collection) -> DataFrame:
    """Land ``requests``, extract their texts, score these; returns ``batch_id, filename, title, dens_*`` of the collection.

    Landed copies, rejected requests and bronze files are stored by batch, as the
    upload intake does.  Only files of the requests' batches are looked at.
    """
    intake(spark, requests, landing, bronze, rejected)
    files = spark.read.schema("filename string, text string, received_at timestamp, batch_id string").parquet(bronze)
    files = files.join(requests.select("batch_id").distinct(), "batch_id", "left_semi")
    score_changed(spark, files.withColumns({"path": F.concat("batch_id", F.lit("/"), "filename"), "landed_at": F.col("received_at")}), collection)
    name = F.expr("substring(path, length(batch_id) + 2)")
    return current_rows(spark, collection, "gold").select("batch_id", name.alias("filename"), "title", *DENSITY_COLUMNS)


def html_text_job(spark: SparkSession, pages: DataFrame, collection: Collection) -> DataFrame:
    """Score the text of web ``pages``; returns ``page_id, url, dens_*`` of each page with a word.

    Of several rows with one ``page_id`` the greatest text counts, and the smallest url.
    """
    texts = materialize(page_texts(pages))
    files = texts.select(F.col("page_id").cast("string").alias("path"), F.lit(PAGE_BATCH).alias("batch_id"), F.lit("").alias("filename"),
                         "text", F.lit(None).cast("timestamp").alias("landed_at"))
    score_changed(spark, files, collection)
    gold = current_rows(spark, collection, "gold").withColumn("page_id", F.col("path").cast("long"))
    return texts.groupBy("page_id").agg(F.min("url").alias("url")).join(gold, "page_id").select("page_id", "url", *DENSITY_COLUMNS)
