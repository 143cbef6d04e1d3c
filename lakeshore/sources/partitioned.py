"""Partitioned datasets: writes that replace only the partitions they carry, and
reads that discover partitions from ``key=value`` directories and prune them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import exists as _exists


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      mode: str = "overwrite", fmt: str = "parquet",
                      dynamic: bool = True, max_records_per_file: int | None = None,
                      files_per_partition: int | None = None, rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    With ``dynamic`` overwrite only the partitions present in ``df`` are replaced;
    every other partition directory is left untouched.  By default rows are
    rebalanced on the partition columns before writing.  ``files_per_partition``
    instead shuffles on the partition columns plus a hash spread of the row, so
    every partition is written by exactly that many tasks.
    """
    if partition_by and files_per_partition:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in partition_by], spread)
    elif partition_by and rebalance:
        # AQE groups rows by partition value and splits a large partition value into
        # tasks of the advisory size, so files are few and large and no value is
        # funnelled through one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    # Dynamic overwrite only matters when partitions already exist; a first write
    # skips its extra staging and renames.
    if dynamic and _exists(df.sparkSession, path):
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_partitioned(spark: SparkSession, path: str, where: Column | None = None,
                     fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a partitioned dataset through partition discovery.

    ``basePath`` keeps partition columns even when a caller points at a single
    partition directory; a ``where`` on partition columns becomes a partition
    filter, so pruned directories are never listed into the scan.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df if where is None else df.filter(where)
