"""Mix the sources of a collection to target weights.

Every document gets a random-looking key that depends only on its own
content.  Inside a source, documents are ordered by that key; prefix sums of
their word counts, computed per key range and then inside the one range that
holds the cut, tell where the source's budget ends.  The document at the cut
gives its first words, as many as still fit.  A source whose budget exceeds its
size is repeated whole before the cut applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.session import materialize, sized_for_broadcast
from metrum.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
_RANGE_BITS = 51  # the upper 12 of 63 key bits choose one of 4096 key ranges


def _key():
    return F.expr(f"xxhash64(doc_id, text) & {2**63 - 1}L")


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words; 0 for a null text) and the random ``key`` of every document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), _key().alias("key"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share all words out over the sources by weight.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources
    take the weights in turn, in code-point order with null last.  No target
    exceeds ``max_epochs`` times its source; the excess goes to the others by
    weight.  The common words-per-weight level is the largest one reached when
    the sources are capped one after the other, tightest cap first.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ordered = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
    ordered = ordered.withColumn("cap", F.col("source_size") * float(max_epochs))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / sharing
    return ordered.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def source_cuts(counts: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often each source is taken whole, and up to which key once more.

    Returns ``source``, ``source_size``, ``target``, ``epochs``, ``cut_key`` and
    ``cut_words``: documents with a lower key are taken whole once more, and of the
    one with ``cut_key`` the first ``cut_words`` words, which end the budget.  Rows
    equal in id and text share a key; at the cut each gives the same number of
    words, so the source may stay short of its target by less than a word a row.
    """
    ranges = counts.groupBy("source", F.shiftright("key", _RANGE_BITS).alias("range")).agg(F.sum("size").alias("words"))
    ranges = materialize(ranges)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = materialize(
        targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    t = sized_for_broadcast(targets.select(F.col("source").alias("s"), "rest"))
    up_to = Window.partitionBy("source").orderBy("range")
    cut = (
        ranges.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .join(t, F.col("source").eqNullSafe(F.col("s")))
        .where("rest > before and rest <= before + words")
        .select("s", F.col("range").alias("r"), "before", "rest")
    )
    inside = counts.join(
        sized_for_broadcast(materialize(cut)),
        F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("key", _RANGE_BITS) == F.col("r")),
    )
    # Repeated rows count together, so that one row repeated very often is one row here.
    keys = inside.groupBy("s", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.min("before").alias("before"), F.min("rest").alias("rest"))
    earlier = F.col("before") + F.sum("words").over(Window.partitionBy("s").orderBy("key")) - F.col("words")
    cuts = materialize(
        keys.withColumn("earlier", earlier).where("rest > earlier and rest <= earlier + words")
        .select("s", F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("earlier")) / F.col("rows")).alias("cut_words"))
    )
    return materialize(
        targets.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "epochs", F.coalesce("cut_key", F.lit(-1)).alias("cut_key"),
            F.coalesce("cut_words", F.lit(0)).alias("cut_words"),
        )
    )


def whole_copies() -> Column:
    """How often the mix takes a document with ``key`` whole, given its source's cut."""
    return F.col("epochs") + (F.col("key") < F.col("cut_key")).cast("long")


def words_at_cut() -> Column:
    """Words that the mix takes beside the whole copies; 0 for all documents but the one at the cut."""
    return F.when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its ``n``-th word, with its white space."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), n.cast("int")), "")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed collection: every document as often as the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are
    returned, whatever their names, unchanged but for the text of one document
    a source: where the budget ends inside it, one copy holds only its first words.  Null and empty texts count no
    words and follow their key like any other.  A null source is a source of
    its own.  The same rows always give the same mix; no rows give no rows.
    """
    cuts = source_cuts(materialize(word_counts(docs)), weights, max_epochs).select("source", "epochs", "cut_key", "cut_words")
    packed = docs.select(F.struct("*").alias("doc"), F.col("source").alias("doc_source"), _key().alias("key"))
    copies = whole_copies() + (words_at_cut() > 0).cast("long")
    text = F.when(F.col("copy") > F.col("whole"), first_words(F.col("doc.text"), F.col("part"))).otherwise(F.col("doc.text"))
    return (
        packed.join(sized_for_broadcast(cuts), F.col("doc_source").eqNullSafe(F.col("source")))
        .select("doc", whole_copies().alias("whole"), words_at_cut().alias("part"),
                F.explode(F.when(copies > 0, F.sequence(F.lit(1).cast("long"), copies))).alias("copy"))
        .select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))
    )


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    counts = materialize(word_counts(read_table(spark, root, "documents")))
    cuts = source_cuts(counts).withColumnRenamed("source", "s")
    return counts.join(sized_for_broadcast(cuts), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * whole_copies() + words_at_cut()).alias("taken"), "source",
    )
