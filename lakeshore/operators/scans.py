"""Running sums, minima and maxima per key, for keys of any size.

Rows are cut by their order into ranges, one for each task, so a busy key fills many.
Every task runs over its own rows, and a small summary carries earlier ranges over.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import materialize

_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def _both(kind: str, one: Column, other: Column, dtype: T.DataType) -> Column:
    if kind != "sum":
        return (F.least if kind == "min" else F.greatest)(one, other)
    if isinstance(dtype, T.DecimalType):  # two decimals of full width would lose a digit
        one, other = [part.cast(f"decimal(37,{dtype.scale})") for part in (one, other)]
    return F.coalesce(one + other, one, other).cast(dtype)


def ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` written once with ``_range``, the number of the range that holds a row."""
    return materialize(df.repartitionByRange(*[F.col(k).asc() for k in keys], *order)
                       .withColumn("_range", F.spark_partition_id()), "ranges")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], results: Mapping[str, tuple[str, str]],
            with_own: bool = True) -> DataFrame:
    """``df`` with, per result ``name -> (kind, column)``, the sum, minimum or maximum of a
    column over all earlier rows of the same keys and, ``with_own``, the row itself.

    ``order`` is total within the keys, which are not null.  Nulls don't count; a result
    over nothing is null."""
    return run_over(ranged(df, keys, order), keys, order, results, with_own).drop("_range")


def run_over(placed: DataFrame, keys: Sequence[str], order: Sequence[Column], results: Mapping[str, tuple[str, str]],
             with_own: bool = True, backwards: bool = False) -> DataFrame:
    """:func:`running` over rows that :func:`ranged` has cut by the same order or, ``backwards``,
    by its reverse.  ``_range`` stays, so several runs can share one cut."""
    own = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    inside = placed.withColumns({name: _FUNCTIONS[kind](column).over(own) for name, (kind, column) in results.items()})
    parts = placed.groupBy(*keys, "_range").agg(*[_FUNCTIONS[kind](column).alias(f"_{name}") for name, (kind, column) in results.items()])
    before = Window.partitionBy(*keys).orderBy(F.col("_range").desc() if backwards else F.col("_range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*keys, "_range", *[_FUNCTIONS[kind](f"_{name}").over(before).alias(f"_{name}") for name, (kind, _) in results.items()])
    return inside.join(carried, [*keys, "_range"]).withColumns(
        {name: _both(kind, F.col(name), F.col(f"_{name}"), inside.schema[name].dataType) for name, (kind, _) in results.items()}
    ).select(*placed.columns, *results)
