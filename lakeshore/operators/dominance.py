"""Counting, for every row, the rows that are larger in two values at once.

Comparing all pairs takes the square of a group.  Here the rows of a group are numbered by
their first value and, where it is equal, from the largest second value down.  So a row
dominates another exactly if its number and its second value are both larger.

Two numbers are compared by the highest bit in which they differ: there the larger one has a
1, and above it both are equal.  So for every bit, rows that agree above it meet in order of
the second value, where a running count of the 1s tells each row with a 0 what dominates it.
Every pair is counted at one bit only.  Low bits are counted within blocks of neighbouring
numbers, a block in one task; the bits of the blocks' own numbers, which only large groups
have, by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.scans import running
from lakeshore.session import materialize, ship_package

BLOCK_BITS = 16


def larger_before(places: np.ndarray) -> np.ndarray:
    """For every number of a permutation of 0 to n - 1, how many larger ones stand before it."""
    found = np.zeros(len(places), np.int64)
    for bit in reversed(range(max(len(places) - 1, 0).bit_length())):
        # Numbers that agree above this bit stand together, from the first of them on.
        ones = (places >> bit) & 1
        seen = np.concatenate([[0], np.cumsum(ones)])
        start = (places >> (bit + 1)) << (bit + 1)
        found[places] += np.where(ones == 0, seen[:-1] - seen[start], 0)
        places = places[np.argsort((places >> bit).astype(np.uint16), kind="stable")]
    return found


def _count_inside(rows: DataFrame, block: Sequence[str], second: str) -> DataFrame:
    """``rows`` with ``_inside``, what dominates them in their block; ``_place`` numbers its rows from 0."""
    def count(table: pa.Table) -> pa.Table:
        place, turn = table["_place"].to_numpy(), table["_turn"].to_numpy()
        order = np.empty(len(place), np.int64)
        order[turn - 1] = place
        return table.drop_columns(["_turn"]).append_column("_inside", pa.array(larger_before(order)[place]))

    # Of rows with equal second values, earlier ones come first and so don't count the others.
    turn = F.row_number().over(Window.partitionBy(*block).orderBy(F.col(second).desc(), "_place")).cast("long")
    return rows.withColumn("_turn", turn).groupBy(*block).applyInArrow(
        count, T.StructType([*rows.schema.fields, T.StructField("_inside", T.LongType())]))


def count_dominating(rows: DataFrame, groups: Sequence[str], row_key: Sequence[str], first: str, second: str,
                     block_bits: int = BLOCK_BITS) -> DataFrame:
    """``rows`` with ``dominating``, the rows of the same ``groups`` that have both a larger
    ``first`` and a larger ``second`` value, and ``group_rows``, the size of the group.
    ``row_key`` identifies a row; no column used is null.  A block has ``2 ** block_bits``
    rows, 65,536 at most."""
    ship_package(rows.sparkSession)
    rows = materialize(rows, "compared-rows")
    sizes = materialize(rows.groupBy(*groups).agg(F.count("*").alias("group_rows")), "group-sizes")
    sized, is_small = rows.join(sizes, list(groups)), F.col("group_rows") <= 1 << block_bits
    order = [F.col(first).asc(), F.col(second).desc(), *[F.col(c).asc() for c in row_key]]
    result = [*rows.columns, "dominating", "group_rows"]

    place = (F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) - 1).cast("long")
    small = _count_inside(sized.where(is_small).withColumn("_place", place), groups, second)

    numbered = running(sized.where(~is_small).withColumn("_one", F.lit(1).cast("long")), groups, order, {"_number": ("sum", "_one")})
    cut = numbered.withColumns({"_block": F.shiftright(F.col("_number") - 1, block_bits),
                                "_place": (F.col("_number") - 1).bitwiseAND(F.lit((1 << block_bits) - 1))}).drop("_one", "_number")
    large = materialize(_count_inside(cut, [*groups, "_block"], second), "blocks")
    bits = F.length(F.bin(F.shiftright(F.col("group_rows") - 1, block_bits)))
    met = large.select(*groups, *row_key, second, "_block", F.explode(F.sequence(F.lit(0), bits - 1)).alias("_bit"))
    met = met.select(*groups, *row_key, second, "_bit", F.expr("shiftright(_block, _bit + 1)").alias("_above"),
                     F.expr("shiftright(_block, _bit) & 1").alias("_is_larger"))
    # Here, too, rows with a 0 come first among equal second values.
    order = [F.col(second).desc(), F.col("_is_larger").asc(), *[F.col(c).asc() for c in row_key]]
    counted = running(met, [*groups, "_bit", "_above"], order, {"_larger": ("sum", "_is_larger")})
    outside = counted.where("_is_larger = 0").groupBy(*row_key).agg(F.sum("_larger").alias("_outside"))
    both = large.join(outside, list(row_key), "left").withColumn("dominating", F.col("_inside") + F.coalesce("_outside", F.lit(0)))
    return small.withColumnRenamed("_inside", "dominating").select(*result).unionByName(both.select(*result))
