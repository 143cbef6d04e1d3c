"""An index of what each file of a table can hold, and reads that open only those files.

For every file the index keeps the number of rows and, per column, the smallest and largest
value and a Bloom filter of all values.  A lookup compares its value with these few numbers
and then reads the files that are left.  Ranges are decided by the bounds, single values by
both, so a rare value is found in few files even where every file spans it.

A Bloom filter has ten bits for every row of its file and four hashes; it is stored in
words of 64 bits, and a lookup needs at most four of them per file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_ROW, HASHES, PIECE_BITS = 10, 4, 32_768


def _bits(value: Column, pieces: Column) -> Column:
    """The bits that a value sets in a filter of so many pieces."""
    return F.array(*[F.pmod(F.xxhash64(value, F.lit(i)), pieces * PIECE_BITS) for i in range(HASHES)])


class FileIndex:
    """The index of a Parquet table in ``path``, kept in ``index_path``."""

    def __init__(self, spark: SparkSession, path: str, index_path: str):
        self.spark, self.path, self.index_path = spark, path, index_path

    def build(self, columns: Sequence[str]) -> "FileIndex":
        """Index the table's files on ``columns``; call it after writing them."""
        rows = self.spark.read.parquet(self.path).select(*columns, F.col("_metadata.file_path").alias("_file"))
        bounds = [end(c).alias(f"{name}_{c}") for c in columns for name, end in (("low", F.min), ("high", F.max))]
        rows.groupBy("_file").agg(F.count("*").alias("_rows"), *bounds) \
            .withColumn("_pieces", F.ceil(F.col("_rows") * BITS_PER_ROW / PIECE_BITS)).write.parquet(f"{self.index_path}/bounds")
        files = self.spark.read.parquet(f"{self.index_path}/bounds").select("_file", "_pieces")
        for c in columns:
            values = rows.where(F.col(c).isNotNull()).select("_file", c).join(files, "_file")
            bits = values.select("_file", F.explode(_bits(F.col(c), F.col("_pieces"))).alias("_bit"))
            # Tasks join the bits of their rows to words at once and so never hold or sort the rows.
            bits.groupBy("_file", F.expr("shiftright(_bit, 6)").alias("_word")) \
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("_bits")).write.parquet(f"{self.index_path}/values/{c}")
        return self

    def files(self, equal: Mapping[str, Any] | None = None, between: Mapping[str, tuple[Any, Any]] | None = None) -> list[str]:
        """The files that can hold rows with ``equal`` values and with others from a lower
        bound up to, but not including, an upper one."""
        table = self.spark.read.parquet(f"{self.index_path}/bounds")
        for c, (low, high) in (between or {}).items():
            table = table.where((F.col(f"high_{c}") >= F.lit(low)) & (F.col(f"low_{c}") < F.lit(high)))
        for c, value in (equal or {}).items():
            wanted = F.lit(value).cast(table.schema[f"low_{c}"].dataType)
            table = table.where(wanted.between(F.col(f"low_{c}"), F.col(f"high_{c}")))
            bits = table.select("_file", F.explode(_bits(wanted, F.col("_pieces"))).alias("_bit")) \
                .select("_file", F.expr("shiftright(_bit, 6)").alias("_word"), F.expr("cast(_bit & 63 as int)").alias("_bit"))
            is_set = F.expr("shiftright(_bits, _bit) & 1") == 1
            found = bits.join(self.spark.read.parquet(f"{self.index_path}/values/{c}"), ["_file", "_word"]).where(is_set)
            table = table.join(found.groupBy("_file").count().where(F.col("count") == HASHES), "_file", "left_semi")
        return sorted(row[0] for row in table.select("_file").collect())

    def read(self, equal: Mapping[str, Any] | None = None, between: Mapping[str, tuple[Any, Any]] | None = None) -> DataFrame:
        """The rows for which :meth:`files` looks, from those files alone."""
        files = self.files(equal, between)
        table = self.spark.read.parquet(self.path)
        rows = self.spark.read.schema(table.schema).parquet(*files) if files else self.spark.createDataFrame([], table.schema)
        for c, value in (equal or {}).items():
            rows = rows.where(F.col(c) == F.lit(value))
        for c, (low, high) in (between or {}).items():
            rows = rows.where((F.col(c) >= F.lit(low)) & (F.col(c) < F.lit(high)))
        return rows
