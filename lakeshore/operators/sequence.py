"""Row-ordered window functions (lag, lead, moving averages, running sums) that do
not put a whole key into one task.

A window partitioned only by a hot key sorts all of that key's rows in one task.
Instead rows get a global sequence number per key from per-time-bucket row numbers
plus bucket offsets (a small summary), and are then cut into fixed-size blocks of
that sequence.  Each block also receives the few neighbouring rows its frames need
("context" rows), so a window over (key, block) gives exactly the answer of a window
over the key, with every task bounded by the block size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_SECONDS = 300
DEFAULT_BLOCK_ROWS = 200_000


def sequence_rows(df: DataFrame, key_cols: Sequence[str], time_col: str,
                  order_cols: Sequence[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  prefix_sums: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``_seq``: 1-based position of each row within its key, ordered by
    ``time_col`` then ``order_cols``; and inclusive running sums for ``prefix_sums``
    (output name -> summed column).
    """
    keys = list(key_cols)
    sums = dict(prefix_sums or {})
    step = bucket_seconds * 1_000_000
    b = df.withColumn("_tb", F.floor(F.unix_micros(F.col(time_col)) / F.lit(step)))
    in_bucket = Window.partitionBy(*keys, "_tb").orderBy(time_col, *order_cols)
    b = b.withColumn("_rn", F.row_number().over(in_bucket))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    for name, col in sums.items():
        b = b.withColumn(f"_run_{name}", F.sum(col).over(running))
    # Bucket totals are read off the numbered rows (last row number, last running
    # sum), so the summary shares the numbered rows' exchange instead of
    # recomputing the input.
    summary = b.groupBy(*keys, "_tb").agg(F.max("_rn").alias("_cnt"),
                                          *[F.max_by(f"_run_{name}", "_rn").alias(f"_tot_{name}") for name in sums])
    before = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_tb",
                             F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                             *[F.sum(f"_tot_{name}").over(before).alias(f"_off_{name}") for name in sums])
    # Null keys are keys of their own.
    named = summary.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, "_tb"]],
                           *[c for c in summary.columns if c not in (*keys, "_tb")])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_tb"]]
    out = b.join(named, same).drop(*[f"_of_{c}" for c in [*keys, "_tb"]])
    out = out.withColumn("_seq", F.col("_off") + F.col("_rn"))
    for name, col in sums.items():
        off, run = F.coalesce(F.col(f"_off_{name}"), F.lit(0)), F.col(f"_run_{name}")
        dtype = df.schema[col].dataType
        if isinstance(dtype, T.DecimalType):
            # decimal(38,s) + decimal(38,s) would drop a fraction digit; both sums
            # fit decimal(37,s), whose sum is an exact decimal(38,s).
            narrow = f"decimal(37,{dtype.scale})"
            off, run = off.cast(narrow), run.cast(narrow)
        out = out.withColumn(name, off + run)
    drop = ["_tb", "_rn", "_off", *[f"_run_{n}" for n in sums], *[f"_off_{n}" for n in sums]]
    return out.drop(*drop)


def with_context_blocks(seq_df: DataFrame, key_cols: Sequence[str], before: int, after: int,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` consecutive ``_seq`` values per key.

    Adds ``_block`` and ``_own``: each row appears once with ``_own`` true in its
    own block, plus as a context row (``_own`` false) in the next block when it is
    among the last ``before`` rows of its block, and in the previous block when it
    is among the first ``after`` rows.  Frames reaching at most ``before`` rows back
    and ``after`` rows ahead are then complete within (key, _block).
    """
    if before >= block_rows or after >= block_rows:
        raise ValueError("context must be smaller than the block")
    pos = F.col("_seq") - 1
    blk = F.floor(pos / F.lit(block_rows))
    offs = F.pmod(pos, F.lit(block_rows))
    entries = [F.struct(blk.alias("_block"), F.lit(True).alias("_own"))]
    if before:
        entries.append(F.when(offs >= F.lit(block_rows - before),
                              F.struct((blk + 1).alias("_block"), F.lit(False).alias("_own"))))
    if after:
        entries.append(F.when((offs < F.lit(after)) & (blk > 0),
                              F.struct((blk - 1).alias("_block"), F.lit(False).alias("_own"))))
    exploded = seq_df.withColumn("_e", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return exploded.withColumn("_block", F.col("_e._block")).withColumn("_own", F.col("_e._own")).drop("_e")


def block_window(key_cols: Sequence[str]) -> Window:
    """The window spec to use over the output of :func:`with_context_blocks`."""
    return Window.partitionBy(*key_cols, "_block").orderBy("_seq")


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_own")).drop("_own", "_block")


def time_context_buckets(df: DataFrame, key_cols: Sequence[str], time_col: str,
                         span_seconds: int) -> DataFrame:
    """For range frames reaching ``span_seconds`` back: rows get ``_tb`` buckets of
    that width and also appear (``_own`` false) in the following bucket, so a range
    window over (key, _tb) sees every row within the span."""
    step = span_seconds * 1_000_000
    tb = F.floor(F.unix_micros(F.col(time_col)) / F.lit(step))
    entries = F.array(F.struct(tb.alias("_tb"), F.lit(True).alias("_own")),
                      F.struct((tb + 1).alias("_tb"), F.lit(False).alias("_own")))
    return (df.withColumn("_e", F.explode(entries))
              .withColumn("_tb", F.col("_e._tb")).withColumn("_own", F.col("_e._own")).drop("_e"))


def trailing_totals(df: DataFrame, key_cols: Sequence[str], id_cols: Sequence[str], time_col: str,
                    value_col: str, span_seconds: int) -> DataFrame:
    """Per row, ``_total`` of ``value_col`` and ``_rows`` over the rows of the same key whose
    time lies in [time - span, time].  ``id_cols`` identify rows and are kept.

    Each total is the running total at the row's time less the one just before the span
    began, which a second entry per row looks up.  So the cost is linear however many
    rows a span holds, and a task has the rows of two spans of one key.
    """
    at, zero = F.unix_micros(time_col), F.lit(0)
    own = F.struct(at.alias("_at"), F.col("_own").cast("int").alias("_sign"), F.col(value_col).alias("_value"), F.lit(1).alias("_one"))
    start = F.struct((at - F.lit(span_seconds * 1_000_000 + 1)).alias("_at"), F.lit(-1).alias("_sign"),
                     zero.cast(df.schema[value_col].dataType).alias("_value"), zero.alias("_one"))
    entries = F.when(F.col("_own"), F.array(own, start)).otherwise(F.array(own))
    spread = time_context_buckets(df, key_cols, time_col, span_seconds).select(
        *key_cols, *id_cols, time_col, "_tb", F.inline(entries))
    so_far = Window.partitionBy(*key_cols, "_tb").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = spread.withColumn("_total", F.sum("_value").over(so_far)).withColumn("_rows", F.sum("_one").over(so_far))

    def signed(total: str) -> Column:
        return F.sum(F.when(F.col("_sign") > 0, F.col(total)).otherwise(-F.col(total))).alias(total)

    return running.where("_sign <> 0").groupBy(*key_cols, "_tb", *id_cols, time_col).agg(signed("_total"), signed("_rows")).drop("_tb")
