"""First in, first out: which quantity that came in is the one that goes out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.scans import ranged, run_over

QTY = "decimal(34,8)"


def match_quantities(moves: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str], comes_in: Column,
                     qty: str, value: str) -> DataFrame:
    """``keys, matched, in_value, out_value``: for every move in and move out that meet, the
    quantity matched and the ``value`` of both.

    Lay all that came in end to end, and every move in is an interval of that line.  What
    went out is covered as far as something was there; in total that is all that went out
    less the largest lead it ever had over what had come in.  So every move out is an
    interval of the same line.  Between two neighbouring ends of intervals lies one quantity
    of one move in and one move out.  ``time`` and ``tiebreak`` order the moves of a key.
    """
    none = F.lit(0).cast(QTY)
    order = [F.col(c).asc() for c in (time, *tiebreak)]
    split = moves.select(*keys, time, *tiebreak, value, comes_in.alias("_is_in"), F.when(comes_in, F.col(qty)).otherwise(0).cast(QTY).alias("_in"),
                         F.when(~comes_in, F.col(qty)).otherwise(0).cast(QTY).alias("_out"))
    cut = ranged(split, keys, order).withColumn("_one", F.lit(1).cast("long"))
    summed = run_over(cut, keys, order, {"_all_in": ("sum", "_in"), "_all_out": ("sum", "_out"), "_turn": ("sum", "_one")})
    summed = summed.withColumns({c: F.col(c).cast(QTY) for c in ("_all_in", "_all_out")}) \
        .withColumn("_lead", F.greatest(none, (F.col("_all_out") - F.col("_all_in")).cast(QTY)))
    led = run_over(summed, keys, order, {"_most": ("max", "_lead")})
    covered = (F.col("_all_out") - F.col("_most")).cast(QTY)

    # Ends of intervals: of moves in, and of moves out as far as they are covered.  A move
    # out that nothing covers ends where the one before did, and so has no length.
    ends = ranged(led.select(*keys, F.when(F.col("_is_in"), F.col("_all_in")).otherwise(covered).alias("_end"), "_turn", "_is_in", value),
                  keys, [F.col("_end").asc(), F.col("_turn").asc()])
    pieces = run_over(ends, keys, [F.col("_end").asc(), F.col("_turn").asc()], {"_start": ("max", "_end")}, with_own=False)
    move = F.struct("_end", "_turn", F.col(value).alias("value"))
    pieces = pieces.withColumns({"_in": F.when(F.col("_is_in"), move), "_out": F.when(~F.col("_is_in"), move)})
    # The move that holds a piece is the first of its kind to end with it or later.
    held = run_over(pieces, keys, [F.col("_end").desc(), F.col("_turn").desc()],
                    {"_held_in": ("min", "_in"), "_held_out": ("min", "_out")}, backwards=True)
    matched = (F.col("_end") - F.coalesce("_start", none)).cast(QTY)
    return held.where((matched > 0) & F.col("_held_in").isNotNull() & F.col("_held_out").isNotNull()).select(
        *keys, matched.alias("matched"), F.col("_held_in.value").alias("in_value"), F.col("_held_out.value").alias("out_value"))
