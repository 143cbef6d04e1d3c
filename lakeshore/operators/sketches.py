"""Small summaries of large groups that can be stored and merged later.

``distinct_sketch`` keeps the smallest hashes of a group's values, which are the same
whatever order the rows come in.  The sketch of a union is the smallest hashes of both
sketches, so days can be summed up once and counted over any range.  A group of fewer than
``k`` values is counted exactly; beyond that the estimate is off by about 1 / sqrt(k), 0.8%
for the default.

``frequent_items`` finds the values behind a given share of a group's rows.  Every task
keeps a fixed number of counters per group, however many values there are, and what all
tasks kept is added up.  It never misses one, and says how far each count may be off.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.topk import top_k_per_group
from lakeshore.session import materialize, ship_package

SKETCH_VALUES = 16_384
#: Hashes are whole numbers of this many bits, which doubles hold exactly.
HASH_BITS = 53


def merge_sketches(sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_VALUES) -> DataFrame:
    """``keys, hash``: one sketch per ``keys`` from all that ``sketches`` holds for them."""
    return top_k_per_group(sketches.select(*keys, "hash").distinct(), keys, [F.col("hash").asc()], k).select(*keys, "hash")


def distinct_sketch(df: DataFrame, keys: Sequence[str], value: str, k: int = SKETCH_VALUES) -> DataFrame:
    """``keys, hash``: the sketch of the distinct values per ``keys``; nulls don't count."""
    hashed = F.shiftrightunsigned(F.xxhash64(value), 64 - HASH_BITS)
    return merge_sketches(df.where(F.col(value).isNotNull()).select(*keys, hashed.alias("hash")), keys, k)


def estimate(k: int = SKETCH_VALUES) -> Column:
    """The number of distinct values, as an aggregate over one sketch's hashes."""
    held, largest = F.count("hash"), F.max("hash").cast("double") / float(1 << HASH_BITS)
    return F.when(held < k, held).otherwise(F.round((k - 1) / largest)).cast("long")


def frequent_items(df: DataFrame, group: str, value: str, share: float, error: float) -> DataFrame:
    """``group, value, rows, low, high``: every value with more than ``share`` of its group's
    rows, and perhaps some with up to ``error`` less.  ``low`` and ``high`` enclose its exact
    number of rows and lie at most ``error`` of the group's ``rows`` apart.

    A task drops its smallest counters once a group has more than ``1 / error``, and takes
    from the others what the largest dropped one held.  So each drop costs that much in
    more than ``1 / error`` counters at once, which bounds what is lost altogether."""
    ship_package(df.sparkSession)
    most = int(1 / error)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[object, pd.Series] = {}
        rows: dict[object, int] = {}
        lost: dict[object, int] = {}
        for frame in frames:
            for name, counted in frame.groupby(group, dropna=False)[value].value_counts().groupby(level=0, dropna=False):
                counted = counted.droplevel(0)
                rows[name] = rows.get(name, 0) + int(counted.sum())
                held = counters[name].add(counted, fill_value=0) if name in counters else counted
                if len(held) > most:
                    least = held.nlargest(most + 1).iloc[-1]
                    held = held[held > least] - least
                    lost[name] = lost.get(name, 0) + int(least)
                counters[name] = held
        for name, held in counters.items():
            # The row without a value tells the task's total and what it lost.
            yield pd.DataFrame({group: name, value: [None, *held.index], "counted": [rows[name], *held.astype(int)],
                                "lost": [lost.get(name, 0), *[0] * len(held)]}).astype({value: "Int64"})

    kept = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("long"))
    parts = materialize(kept.mapInPandas(count, f"{group} {kept.schema[group].dataType.simpleString()}, {value} long, counted long, lost long"),
                        "frequent-items")
    totals = parts.where(F.col(value).isNull()).groupBy(group).agg(F.sum("counted").alias("rows"), F.sum("lost").alias("_lost"))
    found = parts.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum("counted").alias("low"))
    return found.join(totals, group).withColumn("high", F.col("low") + F.col("_lost")) \
        .where(F.col("high") > F.col("rows") * share).select(group, value, "rows", "low", "high")
