"""Explicit schemas of the lakehouse tables.

Landing data is always read with one of these instead of schema inference, so a
malformed file cannot change column types and no inference pass scans the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKS_RAW = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("price", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("attrs", T.StringType()),
])

#: Valid trades as the processed zone keeps them.
PROCESSED_TICKS = T.StructType([
    T.StructField("venue", T.StringType()), T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("trade_ts", T.TimestampType()),
    T.StructField("trade_date", T.DateType()), T.StructField("price", T.DecimalType(24, 8)),
    T.StructField("qty", T.DecimalType(24, 8)), T.StructField("side", T.StringType()),
    T.StructField("account_id", T.LongType()), T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType()),
])

MONEY = T.DecimalType(24, 8)

WALLETS = T.StructType([
    T.StructField("wallet_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("asset", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("updated_ts", T.TimestampType()),
])

WALLET_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("wallet_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("asset", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("change_ts", T.TimestampType()),
])

SPARK_LOG_LINES = T.StructType([
    T.StructField("log_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHED_QUEUES = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("capacity_pct", T.DoubleType()),
    T.StructField("max_capacity_pct", T.DoubleType()),
    T.StructField("user_limit_factor", T.DoubleType()),
    T.StructField("state", T.StringType()),
])

TABLE_SCHEMAS = {
    "ticks_raw": TICKS_RAW,
    "wallets": WALLETS,
    "wallet_changes": WALLET_CHANGES,
    "spark_log_lines": SPARK_LOG_LINES,
    "sched_queues": SCHED_QUEUES,
}
