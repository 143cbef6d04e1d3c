"""Table backup with a manifest, and verified restore.

A backup is a new directory holding one Parquet copy per table plus a manifest of
schema, partitioning, row count and checksum.  The checksum is order-insensitive:
the sum, as decimal(38,0) so it cannot overflow, of a 64-bit hash of every row,
where each column's null flag is hashed too (so ('a', NULL) and (NULL, 'a')
differ).  A second, independent 32-bit hash sum is appended for extra strength.

Row count and checksum are those of the source, and copies are read with the source's
types, so a copy that lost anything, be it the leading zeros of a partition value, does
not match its manifest.  The manifest is written last: a backup without one is unfinished.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import exists, list_folders, work_dir

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("schema_text", T.StringType()),
    T.StructField("partition_by", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
    T.StructField("checksum", T.StringType()),
])
# What only restoring needs: exact column types, and when the backup was taken.
_DETAILS = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("columns", T.StringType()), T.StructField("taken_us", T.LongType())])


class BackupExistsError(FileExistsError):
    """The backup directory already exists; backups are never overwritten."""


def row_hash_columns(df: DataFrame) -> list:
    cols = []
    # Columns in name order, so the checksum does not depend on column positions.
    for c in sorted(df.columns):
        cols += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return cols


def table_checksum(df: DataFrame) -> tuple[int, str]:
    """(row count, checksum) in one aggregation pass."""
    cols = row_hash_columns(df)
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
                 F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2")).first()
    h1 = row["h1"] if row["h1"] is not None else 0
    h2 = row["h2"] if row["h2"] is not None else 0
    return int(row["n"]), f"{h1}:{h2}"


def schema_text(df: DataFrame) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def backup(spark: SparkSession, tables: dict[str, DataFrame], dest: str,
           partition_by: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Copy each table to ``dest/<name>`` and write the manifest beside them."""
    if exists(spark, dest):
        raise BackupExistsError(dest)
    parts = partition_by or {}
    rows = []
    for name, df in tables.items():
        cols = list(parts.get(name, []))
        writer = df.write.mode("errorifexists")
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{dest}/{name}")
        n, checksum = table_checksum(df)
        rows.append((name, schema_text(df), cols, n, checksum, df.schema.json(), None))
    manifest = spark.createDataFrame(rows, _DETAILS).withColumn("taken_us", F.unix_micros(F.current_timestamp()))
    manifest.coalesce(1).write.mode("errorifexists").json(f"{dest}/{MANIFEST}")
    return read_manifest(spark, dest)


def read_manifest(spark: SparkSession, src: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{src}/{MANIFEST}")


def _details(spark: SparkSession, src: str) -> list[Row]:
    return spark.read.schema(_DETAILS).json(f"{src}/{MANIFEST}").collect()


def _copy(spark: SparkSession, src: str, table: Row) -> DataFrame:
    """A table of a backup, with the columns and types of its source."""
    schema = T.StructType.fromJson(json.loads(table["columns"]))
    return spark.read.schema(schema).parquet(f"{src}/{table['table_name']}").select(*[f"`{c}`" for c in schema.names])


def is_complete(spark: SparkSession, src: str) -> bool:
    """Whether a backup has a manifest that agrees with all of its data."""
    if not exists(spark, f"{src}/{MANIFEST}/_SUCCESS"):
        return False
    return all(exists(spark, f"{src}/{t['table_name']}") and
               table_checksum(_copy(spark, src, t)) == (t["row_count"], t["checksum"]) for t in _details(spark, src))


def latest_backup(spark: SparkSession, folder: str) -> str | None:
    """The backup in ``folder`` taken last among the complete ones, or None.

    Only backups newer than the one found are read as a whole."""
    found = [b for b in list_folders(spark, folder) if exists(spark, f"{b}/{MANIFEST}/_SUCCESS")]
    taken = {b: max((t["taken_us"] or 0 for t in _details(spark, b)), default=0) for b in found}
    return next((b for b in sorted(found, key=taken.get, reverse=True) if is_complete(spark, b)), None)


def restore_latest(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Restores the newest complete backup of a folder; the result is that of ``restore``,
    without rows if there is no such backup."""
    return restore(spark, latest_backup(spark, folder) or folder, database)


def restore(spark: SparkSession, src: str, database: str) -> DataFrame:
    """Recreate each manifest table in ``database`` and verify count and checksum.

    Tables that already exist are left alone (status ``exists``).  With no backup
    at ``src`` the result is empty and nothing is created.
    """
    out_schema = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("status", T.StringType()),
                               T.StructField("restored_rows", T.LongType()),
                               T.StructField("matches", T.BooleanType())])
    if not exists(spark, f"{src}/{MANIFEST}"):
        return spark.createDataFrame([], out_schema)
    manifest = _details(spark, src)
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{work_dir(spark, database + '.db')}'")
    rows = []
    for m in manifest:
        name = f"`{database}`.`{m['table_name']}`"
        if spark.catalog.tableExists(f"{database}.{m['table_name']}"):
            table = spark.table(name)
            n, checksum = table_checksum(table)
            rows.append((m["table_name"], "exists", n, n == m["row_count"] and checksum == m["checksum"]))
            continue
        data = _copy(spark, src, m)
        writer = data.write.mode("errorifexists")
        if m["partition_by"]:
            writer = writer.partitionBy(*m["partition_by"])
        writer.saveAsTable(name)
        n, checksum = table_checksum(spark.table(name).select(*data.columns))
        rows.append((m["table_name"], "restored", n, n == m["row_count"] and checksum == m["checksum"]))
    return spark.createDataFrame(rows, out_schema)
