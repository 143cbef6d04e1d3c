"""Physical layout of datasets: compaction of small files and Z-order clustering.

Both rewrite into a new directory and return its path; the old files are only
retired after the new ones are complete, so readers never see half a rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import list_files, materialize
from lakeshore.sources.partitioned import read_partitioned

TARGET_FILE_BYTES = 134217728


def partition_sizes(df: DataFrame, partition_col: str) -> DataFrame:
    """``_p, _bytes``: the bytes of all files per partition value, null included, from the
    scan's own file metadata."""
    files = df.select(F.col(partition_col).alias("_p"), F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_size").alias("_size")).distinct()
    return files.groupBy("_p").agg(F.sum("_size").alias("_bytes"))


def compact(spark: SparkSession, src: str, dest: str, partition_col: str,
            target_bytes: int = TARGET_FILE_BYTES, schema: T.StructType | None = None) -> str:
    """Rewrite a partitioned dataset so each partition has about one file per ``target_bytes``.

    Each row is assigned to (partition, bucket) with ``bucket < ceil(bytes/target)``
    for its partition.  Every such pair is one task, which writes one file and never
    holds more rows than that.  With ``schema``
    given, a dataset without files is read as one without rows.
    """
    df = read_partitioned(spark, src, schema=schema)
    targets = materialize(partition_sizes(df, partition_col).select(
        "_p", F.ceil(F.col("_bytes") / F.lit(target_bytes)).alias("_files"))
        .withColumn("_end", F.sum("_files").over(Window.orderBy("_p"))), "compaction-targets")
    total = max(1, targets.agg(F.sum("_files")).first()[0] or 0)
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c != partition_col]), F.col("_files"))
    planned = (df.join(targets, F.col(partition_col).eqNullSafe(F.col("_p")))
                 .withColumn("_task", (F.col("_end") - 1 - spread).cast("int"))
                 .repartitionById(total, F.col("_task"))
                 .drop("_p", "_files", "_end", "_task"))
    planned.write.partitionBy(partition_col).parquet(dest)
    return dest


def files_per_partition(spark: SparkSession, path: str, partition_col: str) -> dict[str, int]:
    counts: dict[str, int] = {}
    for f in list_files(spark, path, ".parquet"):
        part = next((seg for seg in f.split("/") if seg.startswith(f"{partition_col}=")), None)
        if part:
            counts[part] = counts.get(part, 0) + 1
    return counts


def _scaled(col: Column, lo, hi, bits: int) -> Column:
    """Map a numeric column linearly onto [0, 2^bits - 1] (nulls to 0)."""
    top = (1 << bits) - 1
    if lo is None or hi is None or hi == lo:
        return F.lit(0).cast("long")
    x = (col.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(float(top))
    return F.coalesce(F.least(F.greatest(F.floor(x), F.lit(0)), F.lit(top)), F.lit(0)).cast("long")


def value_ranks(df: DataFrame, col: str) -> DataFrame:
    """``col, _rank``: each distinct value with its place in their order, from 0.

    Tasks number one range of values each and add how many lie in the ranges before."""
    values = materialize(df.select(col).distinct().repartitionByRange(col)
                         .withColumn("_range", F.spark_partition_id()), "distinct-values")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    return values.withColumn("_place", place).join(ranges, "_range").select(col, (F.col("_before") + F.col("_place")).alias("_rank"))


def zorder_value(df: DataFrame, cols: Sequence[str], bits: int = 16) -> DataFrame:
    """Add ``_z``: the bit-interleaved (Morton) code of the columns' scaled values.

    Numeric and time columns are scaled by their min and max (one small aggregate);
    string columns by their rank among distinct values, computed on the distinct
    values alone.
    """
    numeric = []
    out = df
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            ranks = value_ranks(df, c).withColumnRenamed("_rank", f"_r_{c}")
            n = ranks.count()
            out = out.join(ranks, c, "left")
            out = out.withColumn(f"_s_{c}", _scaled(F.col(f"_r_{c}"), 0, max(n - 1, 1), bits)).drop(f"_r_{c}")
        else:
            numeric.append(c)
    if numeric:
        expr = []
        for c in numeric:
            v = F.col(c).cast("long") if not isinstance(df.schema[c].dataType, T.TimestampType) else F.unix_micros(c)
            expr += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
        bounds = df.agg(*expr).first()
        for c in numeric:
            v = F.col(c).cast("long") if not isinstance(df.schema[c].dataType, T.TimestampType) else F.unix_micros(c)
            out = out.withColumn(f"_s_{c}", _scaled(v, bounds[f"lo_{c}"], bounds[f"hi_{c}"], bits))
    z = F.lit(0).cast("long")
    k = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(F.col(f"_s_{c}"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * k + i))
    return out.withColumn("_z", z).select(*df.columns, "_z")


def zorder(df: DataFrame, cols: Sequence[str], dest: str, files: int, bits: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted on the Z-order of ``cols``.

    Neighbouring Z-values land in the same file, so every file covers a narrow
    range of each column and Parquet min/max statistics skip files for selective
    filters on any of them.
    """
    bits = bits or max(1, 62 // len(cols))
    z = zorder_value(df, cols, bits)
    (z.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")
      .write.parquet(dest))
    return dest


def _depth(col: Column, bounds: Sequence) -> Column:
    """How many of the sorted bounds a value reaches, by a binary search written as CASE."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    return F.when(col >= F.lit(bounds[middle]), F.lit(middle + 1) + _depth(col, bounds[middle + 1:])) \
        .otherwise(_depth(col, bounds[:middle]))


def cluster(df: DataFrame, cols: Sequence[str], dest: str, files: int, bits: int = 6, sample_rows: int = 20_000) -> str:
    """Write ``df`` in ``files`` files, each narrow in all of ``cols`` together.

    Every column is cut into up to ``2 ** bits`` ranges with about equally many rows, by a
    sample of bounded size, so that a few very common values don't leave the rest in one
    range.  Rows are dealt to files in the Z-order of their ranges; nulls come first.  The
    sample shapes the files alone, never their rows.
    """
    rows = max(df.count(), 1)
    sample = df.select(*cols).sample(min(1.0, sample_rows / rows), seed=17).collect()
    z, shares = F.lit(0).cast("long"), 1 << bits
    for i, c in enumerate(cols):
        values = sorted(row[c] for row in sample if row[c] is not None)
        # A very common value is several bounds at once and so keeps its share of the ranges.
        bounds = [values[len(values) * share // shares] for share in range(1, shares)] if values else []
        depth = F.coalesce(_depth(F.col(c), bounds), F.lit(0)).cast("long")
        for b in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(depth, b).bitwiseAND(F.lit(1)), b * len(cols) + i))
    df.withColumn("_z", z).repartitionByRange(files, "_z", *cols).sortWithinPartitions(*cols).drop("_z").write.parquet(dest)
    return dest
