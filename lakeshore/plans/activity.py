"""Who trades: active accounts over any span of days, and accounts that dominate a symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.sketches import distinct_sketch, estimate, frequent_items, merge_sketches
from lakeshore.plans.ingest import clean_ticks_cte, load_clean_ticks
from lakeshore.session import materialize, work_dir

SPANS = (1, 7, 30)
DOMINANT_SHARE, SHARE_ERROR = 0.05, 0.005


def store_daily_accounts(trades: DataFrame, path: str) -> None:
    """Write one summary per trading day under ``path``: the sketch of its accounts."""
    trades = materialize(trades.select("trade_date", "account_id").distinct(), "daily-accounts")
    trades.select("trade_date").distinct().write.parquet(f"{path}/days")
    distinct_sketch(trades, ["trade_date"], "account_id").write.parquet(f"{path}/sketches")


def active_between(spark: SparkSession, path: str, spans: DataFrame) -> DataFrame:
    """``spans`` (``first_day``, ``last_day``, any others) with ``active``: the accounts that
    traded in them, from the stored summaries alone."""
    spans = spans.withColumn("_span", F.xxhash64("first_day", "last_day"))
    sketches = spark.read.parquet(f"{path}/sketches")
    days = spans.select("_span", F.explode(F.sequence("first_day", "last_day")).alias("trade_date")).distinct()
    counts = merge_sketches(days.join(sketches, "trade_date"), ["_span"]).groupBy("_span").agg(estimate().alias("active"))
    return spans.join(counts, "_span", "left").withColumn("active", F.coalesce("active", F.lit(0).cast("long"))).drop("_span")


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, the accounts active in the last day, week and 30 days."""
    path = work_dir(spark, "daily-accounts")
    store_daily_accounts(load_clean_ticks(spark, data_dir), path)
    days = spark.read.parquet(f"{path}/days")
    spans = days.select("trade_date", F.explode(F.array(*map(F.lit, SPANS))).alias("days"))
    counted = active_between(spark, path, spans.withColumn("last_day", F.col("trade_date")).withColumn(
        "first_day", F.date_add("trade_date", 1 - F.col("days"))))
    return counted.groupBy("trade_date").agg(*[F.max(F.when(F.col("days") == n, F.col("active"))).alias(f"active_{n}d") for n in SPANS])


def dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts behind more than 5% of a symbol's trades."""
    found = frequent_items(load_clean_ticks(spark, data_dir).select("symbol", "account_id"), "symbol", "account_id", DOMINANT_SHARE, SHARE_ERROR)
    return found.select("symbol", "account_id", F.col("rows").alias("symbol_trades"), F.col("low").alias("trades_low"),
                        F.col("high").alias("trades_high"))


# --------------------------------------------------------------------------- reference SQL
# Exact counts; the estimates equal them for up to 16,384 accounts.

ACTIVE_ACCOUNTS_SQL = "WITH " + clean_ticks_cte() + """
SELECT d.trade_date, count(DISTINCT account_id) FILTER (WHERE t.trade_date = d.trade_date) AS active_1d,
       count(DISTINCT account_id) FILTER (WHERE t.trade_date > d.trade_date - 7) AS active_7d, count(DISTINCT account_id) AS active_30d
FROM (SELECT DISTINCT trade_date FROM clean) d JOIN clean t ON t.trade_date BETWEEN d.trade_date - 29 AND d.trade_date
GROUP BY d.trade_date
"""
