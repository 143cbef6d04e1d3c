"""Joins Spark has no single operator for: as-of (latest earlier row), point-in-interval
and interval-overlap joins.  All avoid Cartesian products and one-task keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_key: Sequence[str],
              left_time: str, right_time: str, right_cols: Sequence[str],
              right_tiebreak: Sequence[str] = (), bucket_seconds: int = 3600) -> DataFrame:
    """For each left row, the right row with the same ``by`` keys and the largest
    (``right_time``, ``right_tiebreak``...) with ``right_time <= left_time``.

    ``left_key`` must identify left rows uniquely.  Left rows are kept once each; the picked right columns are null when nothing
    qualifies (no tolerance limit).  Work is split by (key, time bucket): within a
    bucket a union-and-window finds the latest earlier right row; a left row with
    none in its bucket takes the latest right row of earlier buckets, found on a
    per-(key, bucket) summary whose size is bounded by keys x buckets.  So a key
    holding a third of all rows is still spread over its buckets.
    """
    keys = list(by)
    step = bucket_seconds * 1_000_000
    order_fields = [right_time, *right_tiebreak]
    payload = [c for c in right_cols]
    rstruct = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_fields)],
                       *[F.col(c).alias(f"p_{c}") for c in payload])

    lid = F.struct(*[F.col(c) for c in left_key]).alias("_lid")
    rt = (right.filter(F.col(right_time).isNotNull())
               .select(*keys, F.col(right_time).alias("_t"),
                       F.floor(F.unix_micros(F.col(right_time)) / F.lit(step)).alias("_tb"),
                       rstruct.alias("_r")))
    rtype = rt.schema["_r"].dataType
    lu = (left.filter(F.col(left_time).isNotNull())
               .select(*keys, lid, F.col(left_time).alias("_t"),
                       F.floor(F.unix_micros(F.col(left_time)) / F.lit(step)).alias("_tb"),
                       F.lit(1).alias("_side"), F.lit(None).cast(rtype).alias("_r")))
    ru = rt.select(*keys, F.lit(None).cast(lu.schema["_lid"].dataType).alias("_lid"), "_t", "_tb", F.lit(0).alias("_side"), "_r")
    both = lu.unionByName(ru)
    # Right rows sort before left rows at the same instant, so "<=" holds; the
    # running max of the right struct is the latest (time, tie-breaker) so far.
    w = Window.partitionBy(*keys, "_tb").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    within = (both.withColumn("_best", F.max("_r").over(w))
                  .filter(F.col("_side") == 1).select(*keys, "_lid", "_tb", "_best"))

    # Latest right row of strictly earlier buckets, on the (key, bucket) summary.
    rsum = rt.groupBy(*keys, "_tb").agg(F.max("_r").alias("_r"))
    ldays = within.select(*keys, "_tb").distinct().withColumn("_r", F.lit(None).cast(rtype))
    s = (ldays.withColumn("_side", F.lit(0))
              .unionByName(rsum.withColumn("_side", F.lit(1))))
    ws = Window.partitionBy(*keys).orderBy("_tb", "_side").rowsBetween(Window.unboundedPreceding, 0)
    prev = (s.withColumn("_prev", F.max("_r").over(ws))
             .filter(F.col("_side") == 0).select(*keys, "_tb", "_prev"))
    picked = (within.join(prev, [*keys, "_tb"], "left")
                    .select("_lid", F.coalesce("_best", "_prev").alias("_pick")))
    picked = picked.select(*[F.col(f"_lid.{c}").alias(c) for c in left_key], "_pick")
    out = left.join(picked, list(left_key), "left")
    return out.select(*[c for c in left.columns], *[F.col(f"_pick.p_{c}").alias(c) for c in payload])


def interval_join(points: DataFrame, intervals: DataFrame, by: Sequence[str], point_col: str,
                  start_col: str, end_col: str, bin_seconds: int = 3600,
                  open_end_until=None) -> DataFrame:
    """Pairs (interval, point) with equal ``by`` keys and start <= point < end.

    A null end means no upper bound; ``open_end_until`` (a timestamp literal or
    column not before the last point) caps the bins that intervals are expanded into.  Intervals with
    end < start hold nothing.  Both sides are keyed by (by..., time bin): each
    interval is exploded into the bins it covers and points join on their bin, so
    the join is an equi-join with no Cartesian product; the exact range test
    follows.
    """
    keys = list(by)
    step = bin_seconds * 1_000_000
    end_eff = F.least(F.col(end_col), open_end_until) if open_end_until is not None else F.col(end_col)
    iv = intervals.filter(F.col(end_col).isNull() | (F.col(end_col) >= F.col(start_col)))
    iv = iv.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.unix_micros(F.col(start_col)) / F.lit(step)),
        F.floor(F.unix_micros(F.greatest(end_eff, F.col(start_col))) / F.lit(step)))))
    pt = points.withColumn("_bin", F.floor(F.unix_micros(F.col(point_col)) / F.lit(step)))
    joined = iv.join(pt, [*keys, "_bin"])
    cond = (F.col(start_col) <= F.col(point_col)) & (F.col(end_col).isNull() | (F.col(point_col) < F.col(end_col)))
    return joined.filter(cond).drop("_bin")


def overlapping_pairs(intervals: DataFrame, by: Sequence[str], id_col: str, start_col: str, end_col: str,
                      bin_seconds: int = 3600) -> DataFrame:
    """Pairs of intervals with equal ``by`` keys that share an instant, each pair once.

    Intervals include their start and exclude their end; a null end is open, and empty
    intervals share nothing.  ``id_col`` is unique.  The pair's columns are ``by``, the
    others of the interval that starts first as they are, and those of the one that starts
    second with the prefix ``other_``.

    Two intervals overlap exactly if one starts within the other, so every pair is found in
    the time bin where its second interval starts, and nowhere else: an interval is
    expanded into the bins it covers, up to the last start of all, and met by the starts.
    """
    filled = intervals.where(F.col(start_col).isNotNull() & (F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col))))
    last = filled.agg(F.max(start_col)).first()[0]
    others = filled.select(*by, *[F.col(c).alias(f"other_{c}") for c in intervals.columns if c not in by])
    within = interval_join(others, filled, by, f"other_{start_col}", start_col, end_col, bin_seconds, F.lit(last).cast("timestamp"))
    later = F.col(f"other_{start_col}") > F.col(start_col)
    return within.where(later | ((F.col(f"other_{start_col}") == F.col(start_col)) & (F.col(f"other_{id_col}") > F.col(id_col))))
