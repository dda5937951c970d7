"""Per-file stress sequences (silver) and foot profiles (gold)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metrum.functions.paths import title_before_dot
from metrum.functions.stress import BARRIER, foot_densities
from metrum.functions.text import clean_text, words
from metrum.operators.tokens import token_stress


def join_tokens(scored: DataFrame, written: dict[str, tuple[Column, str]], keys: tuple[str, ...] = ("path",),
                order: tuple[str, ...] = ("pos",)) -> DataFrame:
    """``*keys``, the strings named in ``written``, ``n_tokens``: each file's tokens joined in reading order.

    ``written`` gives for each string what a token writes (never null) and what stands
    between two tokens.  Tokens with consecutive positions that arrive together are
    joined in their task first, so the files are put together from a few long pieces:
    gathering single tokens would sort and spill many times the size of the texts.
    The pieces are sorted, so the result never depends on how rows were partitioned.
    """
    rows = scored.select(*keys, *order, *[column.alias(name) for name, (column, _) in written.items()])
    between = {name: mark for name, (_, mark) in written.items()}
    *outer, position = order

    def join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            follows = np.diff(b[position].to_numpy()) == 1
            for c in (*keys, *outer):
                follows &= pc.fill_null(pc.equal(b[c][1:], b[c][:-1]), False).to_numpy(zero_copy_only=False)
            ends = np.append(np.flatnonzero(np.append(True, ~follows)), b.num_rows).astype(np.int32)
            first = b.select([*keys, *order]).take(pa.array(ends[:-1]))
            joined = [pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), b[name]), mark) for name, mark in between.items()]
            yield pa.record_batch([*first.columns, *joined, pa.array(np.diff(ends).astype(np.int64))], [*first.schema.names, *between, "n_tokens"])

    pieces = rows.mapInArrow(join_neighbours, StructType([*rows.schema, StructField("n_tokens", LongType())]))
    gathered = F.array_sort(F.collect_list(F.struct(*order, *between))).alias("_pieces")
    files = pieces.groupBy(*keys).agg(gathered, F.sum("n_tokens").alias("n_tokens"))
    return files.select(*keys, *[F.array_join(F.col(f"_pieces.{name}"), mark).alias(name) for name, mark in between.items()], "n_tokens")


def assemble(scored: DataFrame, keys: tuple[str, ...] = ("path",), order: tuple[str, ...] = ("pos",), text: bool = True) -> DataFrame:
    """Rebuild each file from its scored tokens, in reading order.

    ``scored`` holds ``*keys, *order, word, tstress``.  The result has
    ``*keys, text, stress, n_tokens, n_barriers``; without ``text`` the words are left out.
    """
    written = {"text": (F.col("word"), " ")} if text else {}
    joined = join_tokens(scored, written | {"stress": (F.col("tstress"), "")}, keys, order)
    return joined.withColumn("n_barriers", F.regexp_count("stress", F.lit(BARRIER)).cast("long"))


def score_tokens(looked_up: DataFrame) -> DataFrame:
    """Add ``tstress``: the stress each token contributes to its file's sequence.

    A ``guess`` column, when present, is used for tokens the dictionary missed.
    """
    stress = F.col("stress")
    if "guess" in looked_up.columns:
        stress = F.coalesce(stress, F.col("guess"))
    return looked_up.withColumn("tstress", token_stress(F.col("word"), stress))


def profile(silver: DataFrame, title: str = "filename", decode=None) -> DataFrame:
    """Add ``title`` and the five foot densities to rows holding ``stress``."""
    name = F.col(title)
    return silver.select(
        "*",
        (decode(name) if decode else title_before_dot(name)).alias("title"),
        *foot_densities(F.col("stress")),
    )


def reassembled_text(files: DataFrame) -> DataFrame:
    """Each file's cleaned words joined by single spaces, computed in the row.

    Needs no dictionary, so no token leaves its file's row at all.
    """
    text = F.array_join(words(clean_text(F.col("text"))), " ")
    return files.select("path", text.alias("text")).where(F.col("text") != "")


def apply_guesses(looked_up: DataFrame, guesses: DataFrame, n_guesses: int,
                  max_broadcast_rows: int | None = None) -> DataFrame:
    """Add ``guess`` (the learned stress of the token's word) to looked-up tokens.

    ``guesses`` holds one row per word (``word, guess``) and has been counted
    (``n_guesses``).  A small table is broadcast.  A large one never meets
    the tokens: the (file, word) pairs of unknown words are joined with it,
    gathered into one small map per file, and that map is joined to the
    tokens by file, which are already partitioned by file.  Tokens are thus
    never shuffled by word, so a frequent word cannot skew the job.
    """
    from metrum.session import MAX_BROADCAST_ROWS

    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if n_guesses <= limit:
        return looked_up.join(F.broadcast(guesses), "word", "left")
    from metrum.operators.unknown import unknown_per_file

    pairs = unknown_per_file(looked_up).select("path", "word")
    per_file = (
        pairs.join(guesses, "word")
        .groupBy("path")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "guess"))).alias("_guesses"))
    )
    return (
        looked_up.join(per_file, "path", "left")
        .withColumn("guess", F.try_element_at(F.col("_guesses"), F.col("word")))
        .drop("_guesses")
    )
