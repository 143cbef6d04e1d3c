"""Partitioned tables whose partitions are replaced one by one and never overwritten.

A write puts the changed partitions into a new folder and then publishes a version: a small
list of every partition and the folder that holds its rows.  So readers see a whole version
or none, untouched partitions stay where they are, a partition can lose its last row, and
what two versions differ in is known from their lists alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshore.session import list_files, list_folders, publish_text, unique_name
from lakeshore.sources.partitioned import write_partitioned


class VersionedPartitions:
    """A table of ``schema`` partitioned by ``column``; versions count from 1.  Several
    readers may use it at a time, and one writer."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: T.StructType):
        self.spark, self.path, self.column, self.schema = spark, path.rstrip("/"), column, schema

    def version(self) -> int:
        """The latest version; 0 before the first write."""
        return max((int(f.rsplit("/", 1)[-1]) for f in list_files(self.spark, f"{self.path}/versions")), default=0)

    def folders(self, version: int | None = None) -> dict[str, str]:
        """``partition -> folder`` of a version, the latest by default.  Partitions are
        named like their directories, ``column=value``."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self.path}/versions/{version:012d}", wholetext=True).first()[0])

    def changed_since(self, version: int) -> list[str]:
        """Partitions that the latest version doesn't share with an earlier one, those that
        it no longer has included."""
        old, new = self.folders(version), self.folders()
        return sorted(name for name in old | new if old.get(name) != new.get(name))

    def read(self, version: int | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, of the partitions in ``only`` if given."""
        wanted = None if only is None else set(only)
        paths = [f"{folder}/{name}" for name, folder in self.folders(version).items() if wanted is None or name in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*[f"{self.path}/data/{p}" for p in paths])
        return rows.select(*self.schema.fieldNames())

    def partition_name(self, value) -> str:
        return f"{self.column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def replace(self, rows: DataFrame, partitions: Iterable[str]) -> int:
        """Publish a version in which ``partitions`` hold ``rows``, and nothing else does.
        ``rows`` belong to these partitions; one without rows is gone.  Returns the version."""
        version, folder = self.version(), f"write={unique_name('w')}"
        write_partitioned(rows.select(*self.schema.fieldNames()), f"{self.path}/data/{folder}", [self.column])
        replaced = set(partitions)
        current = {name: held for name, held in self.folders(version).items() if name not in replaced}
        current |= {written.rsplit("/", 1)[-1]: folder for written in list_folders(self.spark, f"{self.path}/data/{folder}")}
        publish_text(self.spark, f"{self.path}/versions/{version + 1:012d}", json.dumps(current, sort_keys=True))
        return version + 1
