"""Top-k rows per group, in two stages so a hot group is ranked by many tasks.

Stage one ranks within (group, salt) and keeps k rows of each salt; the true top k
of a group is always among those, so stage two ranks at most k x salts rows per
group.  Ordering must be total (include a unique tie-breaker) for a unique answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_cols: Sequence[str] | None = None, salts: int = 32,
                    pos_col: str = "pos") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1 in ``pos_col``."""
    g = list(group_cols)
    spread = list(salt_cols) if salt_cols else [c for c in df.columns if c not in g]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*g, "_salt").orderBy(*order)))
    first = first.filter(F.col("_r") <= k).drop("_r", "_salt")
    ranked = first.withColumn(pos_col, F.row_number().over(Window.partitionBy(*g).orderBy(*order)))
    return ranked.filter(F.col(pos_col) <= k)
