"""Per-column profile of a table in one aggregation pass, then unpivoted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def value_text(spark: SparkSession, col: Column, dtype: T.DataType) -> Column:
    """The standard text form of a value: timestamps in UTC to microseconds,
    decimals with every fraction digit of their scale."""
    if isinstance(dtype, T.TimestampType):
        tz = spark.conf.get("spark.sql.session.timeZone")
        wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), col.cast("timestamp_ntz"))
        return F.date_format(wall, TS_TEXT)
    # Decimals cast to plain text keeping every digit of their scale.
    return col.cast("string")


def column_stats(spark: SparkSession, df: DataFrame) -> DataFrame:
    """row_count, nulls, distinct non-null values, min and max (as text) per column.

    All counts come from a single ``agg``; distinct counts are exact.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("row_count"),
                             F.col(f"n{i}").cast("long").alias("nulls"),
                             F.col(f"d{i}").cast("long").alias("distinct_values"),
                             value_text(spark, F.col(f"lo{i}"), f.dataType).alias("min_value"),
                             value_text(spark, F.col(f"hi{i}"), f.dataType).alias("max_value")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
