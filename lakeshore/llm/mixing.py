"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Within it a document is expected ``e`` times: in
proportion to the binary digits of its number of words, since long texts teach more context,
but at most ``most_repeats`` times, and so that the source's words add up to its target.
``floor(e)`` copies are certain; the rest is a sample without replacement in which the
document has inclusion probability ``p = e - floor(e)``.  It draws ``u`` from a hash of its
id and text and is ranked by its random odds over its inclusion odds,
``(u / (1-u)) / (p / (1-p))``; the lowest ranks are taken until the words are used
up, so the sample has a fixed size.  A document longer than the words that are left is
passed over, and the walk goes on down the ranks until none fits; the shortest one left is
added if that brings the source closer to its target.

The cut between taken and left documents is found from a histogram of ranks per source
and a look at the one bin it falls in, so no source is ever sorted or held as a whole.

Defined results: a null or empty text has size 0; a null source is a source of its own; an
empty table stays empty.  Rows with the same id, source and text have a draw each in
``mix_plan``, so any number of them can be taken; ``mix`` takes or leaves them together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1 << 16


def word_count(text) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``source, source_size``, one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating.  Together they
    get ``share`` times all words; none gets more than ``most_repeats`` times its own, and
    what exceeds that is shared again by weight.  That is the level at which
    ``min(limit, level * weight)`` adds up to the total: sources are ordered by the level
    that fills them, and those filled below the common level stop there.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    fill = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats))) \
        .withColumn("level", F.col("limit") / F.col("weight"))
    up = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fill = (fill.withColumn("below", F.sum("limit").over(up.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("open", F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("full", F.coalesce("below", F.lit(0.0)) + F.col("level") * F.col("open") <= F.col("total")))
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    left = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return fill.withColumn("target", F.when(F.col("full"), F.col("limit"))
                           .otherwise((F.col("total") - spent) * F.col("weight") / left)) \
        .select("source", "source_size", "target")


def _draw(seed: int) -> Column:
    """A number in (0, 1) from the document's id, text and copy number, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "content", "copy", F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def _rank() -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1) in the same order."""
    u, p = F.col("u"), F.col("p")
    return u * (1 - p) / (u * (1 - p) + (1 - u) * p)


def _digits() -> Column:
    return F.length(F.bin("size"))


def expected_copies(targets: DataFrame, words: DataFrame, most_repeats: float = 2.0) -> DataFrame:
    """``of, digits, certain, p, words`` for the documents of each length of each source, and the
    words that the source's sample holds.

    ``words`` has ``source, digits, held``.  Copies rise with ``digits`` until ``most_repeats``,
    so the longest documents reach it first; ``full`` marks those that do."""
    own = Window.partitionBy("source")
    longer = own.orderBy(F.desc("digits")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = own.orderBy(F.desc("digits")).rowsBetween(1, Window.unboundedFollowing)
    most, pull = F.lit(float(most_repeats)), F.col("digits") * F.col("held")
    rows = words.join(targets.select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of")))
    rows = rows.withColumn("full", most * F.sum("held").over(longer) + most / F.col("digits") * F.coalesce(F.sum(pull).over(shorter), F.lit(0))
                           <= F.col("target") * (1 + 1e-12))
    spent = most * F.coalesce(F.sum(F.when(F.col("full"), F.col("held"))).over(own), F.lit(0))
    rate = (F.col("target") - spent) / F.sum(F.when(~F.col("full"), pull)).over(own)
    rows = rows.withColumn("times", F.when(F.col("full"), most).otherwise(F.col("digits") * rate)) \
        .withColumn("certain", F.floor(F.col("times") + 1e-9)).withColumn("p", F.greatest(F.col("times") - F.col("certain"), F.lit(0.0)))
    return rows.select("of", "digits", "certain", "p", F.sum(F.col("p") * F.col("held")).over(own).alias("words"))


def _with_copies(rows: DataFrame, sizes: DataFrame, targets: DataFrame, most_repeats: float) -> DataFrame:
    """``rows`` (``source, size, u`` and more) with ``copies``, planned on ``sizes``."""
    held = sizes.where("size > 0").groupBy("source", _digits().alias("digits")).agg(F.sum("size").alias("held"))
    lengths = materialize(expected_copies(targets, held, most_repeats), "mix-lengths")
    same_length = F.col("source").eqNullSafe(F.col("of")) & (_digits() == F.col("digits"))
    ranked = sizes.where("size > 0").join(lengths.where("p > 0"), same_length).select("source", "size", "words", _rank().alias("rank"))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * _BINS))
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("held"), F.first("words").alias("words"))
    upto = F.sum("held").over(Window.partitionBy("source").orderBy("bin"))
    edge = materialize(bins.withColumn("upto", upto).where("upto > words")
                       .groupBy("source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("held")).alias("before"))).alias("e"))
                       .select(F.col("source").alias("of"), F.col("e.bin").alias("edge"), "e.before"), "mix-edges")
    in_edge = ranked.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("edge")))
    run = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "size"))
    last = in_edge.withColumn("run", F.col("before") + run).where("run <= words").groupBy("source") \
        .agg(F.max("rank").alias("last"), F.max("run").alias("taken")).select(F.col("source").alias("of"), "last", "taken")
    cut = materialize(edge.alias("e").join(last.alias("l"), F.col("e.of").eqNullSafe(F.col("l.of")), "left").select(
        F.col("e.of").alias("of"), F.coalesce("last", F.col("edge") / F.lit(float(_BINS))).alias("last"),
        F.coalesce("taken", "before").alias("taken")), "mix-cuts")
    # Of each length no more documents than fit the gap can fill it, so few are looked at, however large the source.
    left = ranked.join(cut, F.col("source").eqNullSafe(F.col("of"))).where("rank > last") \
        .groupBy("source", "rank").agg(F.sum("size").alias("size"), F.first(F.col("words") - F.col("taken")).alias("gap")).where("size < 2 * gap")
    for part in ([F.pmod(F.xxhash64("rank"), F.lit(64))], []):
        place = F.row_number().over(Window.partitionBy("source", "size", *part).orderBy("rank"))
        left = left.withColumn("place", place).where(F.col("place") <= F.floor(F.col("gap") / F.col("size")) + 1).drop("place")
    kind = targets.schema["source"].dataType.simpleString()
    filling = materialize(left.groupBy("source").applyInPandas(_fill, f"fills {kind}, at double"), "mix-filling")
    rows = rows.join(lengths.drop("words"), same_length, "left").drop("of", "digits").withColumn("rank", _rank())
    rows = rows.join(cut.select("of", "last"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    rows = rows.join(filling, F.col("source").eqNullSafe(F.col("fills")) & (F.col("rank") == F.col("at")), "left")
    sampled = (F.col("p") > 0) & ((F.col("rank") <= F.coalesce("last", F.lit(1.0))) | F.col("at").isNotNull())
    copies = F.coalesce(F.col("certain") + sampled.cast("long"), F.lit(0)).cast("long")
    return rows.withColumn("copies", copies).drop("certain", "p", "rank", "last", "fills", "at")


def _fill(left: pd.DataFrame) -> pd.DataFrame:
    """The documents of a source that fill its gap, taken by rank as they fit."""
    left = left.sort_values("rank")
    gap, taken, shortest = left["gap"].iloc[0], [], None
    for rank, size in zip(left["rank"].tolist(), left["size"].tolist()):
        if size <= gap:
            gap -= size
            taken.append(rank)
        elif shortest is None or size < shortest[0]:
            shortest = size, rank
    if shortest and shortest[0] < 2 * gap:
        taken.append(shortest[1])
    return pd.DataFrame({"fills": [left["source"].iloc[0]] * len(taken), "at": taken}).astype({"at": float})


#: Equal rows that one task numbers at a time.
_EQUAL_ROWS = 1 << 16


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("content"))


def mix_plan(docs: DataFrame, seed: int = 17, most_repeats: float = 2.0, **targets) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``
    (``doc_id, text, source``); ``targets`` are further options of ``source_targets``."""
    # Equal rows are counted and then numbered, so none of them has to meet the others.
    equal = _sizes(docs).groupBy("doc_id", "source", "size", "content").agg(F.count(F.lit(1)).alias("rows"))
    blocks = equal.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(_EQUAL_ROWS))))
    numbers = F.sequence("first", F.least(F.col("first") + _EQUAL_ROWS, F.col("rows")) - 1)
    sizes = materialize(blocks.withColumn("copy", F.explode(numbers)).drop("rows", "first"), "mix-sizes").withColumn("u", _draw(seed))
    per_source = materialize(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                            most_repeats=most_repeats, **targets), "mix-targets")
    named = per_source.select(F.col("source").alias("of"), "source_size", "target")
    return _with_copies(sizes, sizes, per_source, most_repeats).join(named, F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc_id", "source", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, seed: int = 17, most_repeats: float = 2.0, **targets) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns as
    they are.  Documents without words are kept once, since they cost nothing."""
    sizes = materialize(_sizes(docs).withColumn("copy", F.lit(0).cast("long")), "mix-sizes").withColumn("u", _draw(seed))
    per_source = materialize(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                            most_repeats=most_repeats, **targets), "mix-targets")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    wrapped = docs.select(row).select("row", "row.doc_id", "row.source", word_count("row.text").alias("size"),
                                      F.xxhash64("row.text").alias("content"), F.lit(0).cast("long").alias("copy")).withColumn("u", _draw(seed))
    times = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("copies")).cast("int")
    return _with_copies(wrapped, sizes, per_source, most_repeats) \
        .select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("again")).select("row.*")
