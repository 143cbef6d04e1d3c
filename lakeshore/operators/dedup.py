"""Keep one row per key, chosen by an ordering.

Written as a hash aggregate of ``max_by``/``min_by`` over a struct of the row, not
as ``row_number()`` over a window: the aggregate combines map-side before the
shuffle and never sorts a whole key group, so a key repeated many times costs one
small buffer per task instead of a sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 latest: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest (``latest``) or smallest ``order`` tuple.

    Ties on the whole order tuple pick any one of the tied rows; callers include a
    unique column in ``order`` where the choice must be deterministic.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in cols if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols)
    row = F.struct(*[F.col(c) for c in payload])
    pick = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(pick(row, ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*cols)
