"""Reconciliation of traders with wallet owners: set operations, semi/anti joins and
an as-of join of trades against the wallet change feed.

The wallet table is skewed (one account owns wallets everywhere).  Joins on the
account are left to sort-merge with AQE's skew-join splitting rather than hinted
broadcasts, since neither side here has a size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.joins import asof_join
from lakeshore.plans.ingest import CLEAN_TICKS_CTE, load_clean_ticks
from lakeshore.plans.wallets import VALID_CHANGES_CTE, valid_changes
from lakeshore.sources.tables import read_table


def trading_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_ticks(spark, data_dir).select("account_id").filter(F.col("account_id").isNotNull())


def accounts_trading_and_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """INTERSECT of trading accounts and wallet owners (distinct, nulls excluded)."""
    owners = read_table(spark, data_dir, "wallets").select("account_id")
    return trading_accounts(spark, data_dir).intersect(owners)


def accounts_holding_not_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet owners with no trade: an anti join, which unlike NOT IN ignores null traders."""
    owners = read_table(spark, data_dir, "wallets").groupBy("account_id").agg(F.count(F.lit(1)).alias("wallets"))
    return owners.join(trading_accounts(spark, data_dir).distinct(), "account_id", "left_anti")


def trading_wallet_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets whose owner traded: a semi join, each wallet once however many trades match."""
    wallets = read_table(spark, data_dir, "wallets")
    return wallets.join(trading_accounts(spark, data_dir).distinct(), "account_id", "left_semi").select(*wallets.columns)


def tick_asof_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account trade with the account's latest valid wallet change at or before it."""
    trades = (load_clean_ticks(spark, data_dir).filter(F.col("account_id").isNotNull())
              .select("venue", "tick_id", "account_id", "trade_ts"))
    changes = valid_changes(read_table(spark, data_dir, "wallet_changes")).select(
        "account_id", "change_ts", "change_seq", "wallet_id", "balance")
    return asof_join(trades, changes, by=["account_id"], left_key=["venue", "tick_id"],
                     left_time="trade_ts", right_time="change_ts",
                     right_cols=["change_seq", "wallet_id", "balance", "change_ts"],
                     right_tiebreak=["change_seq"])


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

ACCOUNTS_TRADING_AND_HOLDING_SQL = CLEAN_TICKS_CTE + """
SELECT account_id FROM clean WHERE account_id IS NOT NULL
INTERSECT SELECT account_id FROM wallets
"""

ACCOUNTS_HOLDING_NOT_TRADING_SQL = CLEAN_TICKS_CTE + """
SELECT account_id, count(*) AS wallets FROM wallets
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.account_id = wallets.account_id)
GROUP BY account_id
"""

TRADING_WALLET_OWNERS_SQL = CLEAN_TICKS_CTE + """
SELECT * FROM wallets w WHERE EXISTS (SELECT 1 FROM clean c WHERE c.account_id = w.account_id)
"""

TICK_ASOF_BALANCE_SQL = CLEAN_TICKS_CTE + ", " + VALID_CHANGES_CTE + """
, t AS (SELECT venue, tick_id, account_id, trade_ts FROM clean WHERE account_id IS NOT NULL),
m AS (
    SELECT t.venue, t.tick_id, v.change_seq, v.wallet_id, v.balance, v.change_ts,
           row_number() OVER (PARTITION BY t.venue, t.tick_id ORDER BY v.change_ts DESC, v.change_seq DESC) AS rn
    FROM t JOIN valid_changes v ON v.account_id = t.account_id AND v.change_ts <= t.trade_ts
)
SELECT t.venue, t.tick_id, t.account_id, t.trade_ts, m.change_seq, m.wallet_id, m.balance, m.change_ts
FROM t LEFT JOIN m ON m.venue = t.venue AND m.tick_id = t.tick_id AND m.rn = 1
"""
