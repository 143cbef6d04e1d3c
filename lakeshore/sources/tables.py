"""Loading the lakehouse's source tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Parquet carries its schema, so no inference pass is made; column pruning and
    predicate pushdown reach the scan because callers only add DataFrame operators.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (used by streaming and file round trips)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
