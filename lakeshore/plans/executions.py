"""What trades earned and how well they were executed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.ticks import notional
from lakeshore.operators.dominance import count_dominating
from lakeshore.operators.matching import match_quantities
from lakeshore.plans.ingest import clean_ticks_cte, load_clean_ticks
from lakeshore.session import materialize

DEC = "decimal(38,8)"


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(DEC)


def realised_profit(trades: DataFrame) -> DataFrame:
    """Per account and symbol, what its sells earned over the buys they are matched with:
    the oldest quantity bought and not yet sold goes first."""
    keys = ["account_id", "symbol"]
    known = materialize(trades.where(F.col("account_id").isNotNull()).select(
        *keys, "trade_ts", "venue", "tick_id", "side", "price", "qty"), "account-trades")
    matched = match_quantities(known, keys, "trade_ts", ["venue", "tick_id"], F.col("side") == "buy", "qty", "price")
    gain = notional(F.col("out_value") - F.col("in_value"), F.col("matched").cast("decimal(24,8)"))
    gains = matched.groupBy(*keys).agg(_total(gain).alias("profit"), _total(F.col("matched")).alias("matched_qty"))
    sides = known.groupBy(*keys).agg(_total(F.when(F.col("side") == "buy", F.col("qty"))).alias("bought"),
                                     _total(F.when(F.col("side") == "sell", F.col("qty"))).alias("sold"))
    none = F.lit(0).cast(DEC)
    both = sides.join(gains, keys, "left").withColumns({c: F.coalesce(c, none) for c in ("profit", "matched_qty")})
    # A difference of two full decimals would lose their last digit.
    bought, sold, matched_qty = [F.col(c).cast("decimal(37,8)") for c in ("bought", "sold", "matched_qty")]
    return both.select(*keys, "profit", "matched_qty", (bought - matched_qty).cast(DEC).alias("open_qty"),
                       (sold - matched_qty).cast(DEC).alias("uncovered_qty"))


def account_realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return realised_profit(load_clean_ticks(spark, data_dir))


def trade_execution_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade, how many others of its symbol, day and side were larger and still got a
    better price, and how many others there were."""
    keys = ["symbol", "trade_date", "side"]
    trades = load_clean_ticks(spark, data_dir).select("venue", "tick_id", *keys, "qty", F.when(
        F.col("side") == "buy", -F.col("price")).otherwise(F.col("price")).alias("gain"))
    ranked = count_dominating(trades, keys, ["venue", "tick_id"], "qty", "gain")
    return ranked.select("venue", "tick_id", *keys, F.col("dominating").alias("better"), (F.col("group_rows") - 1).alias("compared"))


# --------------------------------------------------------------------------- reference SQL

TRADE_EXECUTION_RANK_SQL = "WITH " + clean_ticks_cte() + """
SELECT t.venue, t.tick_id, t.symbol, t.trade_date, t.side,
       (SELECT count(*) FROM clean o WHERE o.symbol = t.symbol AND o.trade_date = t.trade_date AND o.side = t.side AND o.qty > t.qty
           AND CASE t.side WHEN 'buy' THEN o.price < t.price ELSE o.price > t.price END) AS better,
       count(*) OVER (PARTITION BY t.symbol, t.trade_date, t.side) - 1 AS compared
FROM clean t
"""
