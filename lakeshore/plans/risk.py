"""Risk views of accounts and symbols: portfolio values at last prices, groups of accounts
that trade alike, and how each symbol moves with the market.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.timeutil import utc_floor
from lakeshore.plans.ingest import CLEAN_TICKS_CTE, load_clean_ticks
from lakeshore.plans.wallets import WALLET_MERGE_SQL, wallet_merge
from lakeshore.session import materialize

SEGMENTS = 5
#: Starts of the segment search; the grouping with the smallest spread is kept.
SEGMENT_SEEDS = (1, 2, 3, 4)


def account_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the USD value of its current wallets at the last traded prices.

    An asset is priced by its own trades against USD only; wallets of other assets are
    counted as unpriced.  Balances are summed per account and asset before prices are
    joined, so an account with very many wallets is combined before it is shuffled.
    """
    latest = F.struct("trade_ts", "venue", "tick_id")
    prices = (load_clean_ticks(spark, data_dir).where(F.col("symbol").endswith("-USD"))
              .groupBy("symbol").agg(F.max_by("price", latest).cast("double").alias("price")))
    held = (wallet_merge(spark, data_dir).groupBy("account_id", "asset")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("balance").cast("double").alias("balance")))
    price = F.when(F.col("asset") == "USD", F.lit(1.0)).otherwise(F.col("price"))
    return (held.join(prices, F.concat("asset", F.lit("-USD")) == F.col("symbol"), "left").withColumn("price", price)
            .groupBy("account_id")
            .agg(F.sum("n").alias("wallets"),
                 F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
                 F.coalesce(F.sum(F.col("balance") * F.col("price")), F.lit(0.0)).alias("value_usd")))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading accounts in up to five segments of similar activity, value and buying share."""
    accounts = (load_clean_ticks(spark, data_dir).where(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("trades"),
                     F.sum(F.col("price").cast("double") * F.col("qty").cast("double")).alias("notional"),
                     F.avg((F.col("side") == "buy").cast("double")).alias("buy_share")))
    return segment(accounts, {"trades": F.log10("trades"), "notional": F.log10("notional"), "buy_share": F.col("buy_share")})


def segment(rows: DataFrame, features: dict[str, Column], segments: int = SEGMENTS) -> DataFrame:
    """Adds ``segment``, numbered from 1: k-means over the standardized ``features``.

    A feature that is equal for all rows counts as 0, and rows with equal features share a
    segment.  With fewer distinct rows than segments, each is a segment of its own."""
    raw = rows.select("*", *[F.round(f.cast("double"), 9).alias(f"_{name}") for name, f in features.items()])
    raw = materialize(raw, "segment-features")
    scale = raw.agg(*[f(f"_{n}").alias(f"{f.__name__}_{n}") for n in features for f in (F.avg, F.stddev_pop)]).first()
    if scale[0] is None:
        return rows.withColumn("segment", F.lit(None).cast("int"))
    scaled = [((F.col(f"_{n}") - scale[f"avg_{n}"]) / scale[f"stddev_pop_{n}"] if scale[f"stddev_pop_{n}"] > 1e-9
               else F.lit(0.0)).alias(f"_{n}") for n in features]
    points = VectorAssembler(inputCols=[f"_{n}" for n in features], outputCol="_point").transform(
        raw.select(*rows.columns, *scaled))
    models = [KMeans(k=segments, seed=seed, maxIter=40, featuresCol="_point", predictionCol="_group").fit(points)
              for seed in SEGMENT_SEEDS]
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    used = [i for i, size in enumerate(best.summary.clusterSizes) if size]
    number = F.array_position(F.array(*[F.lit(i) for i in used]), F.col("_group"))
    return best.transform(points).select(*rows.columns, number.cast("int").alias("segment"))


def symbol_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, volatility of hourly returns and their relation to the mean of all symbols.

    Trades shrink to one price per symbol and hour first; what follows handles only those.
    """
    latest = F.struct("trade_ts", "venue", "tick_id")
    hour = (F.unix_micros(utc_floor(F.col("trade_ts"), 3600)) / 3_600_000_000).cast("long")
    hourly = (load_clean_ticks(spark, data_dir).groupBy("symbol", hour.alias("hour"))
              .agg(F.max_by("price", latest).cast("double").alias("price")))
    before = Window.partitionBy("symbol").orderBy("hour").rangeBetween(-1, -1)
    returns = materialize(hourly.select("symbol", "hour", F.log(F.col("price") / F.max("price").over(before)).alias("own"))
                          .where(F.col("own").isNotNull()), "hourly-returns")
    market = returns.groupBy("hour").agg(F.avg("own").alias("market"))
    enough = F.col("hours") >= 3
    moves = (returns.join(market, "hour").groupBy("symbol")
             .agg(F.count(F.lit(1)).alias("hours"), F.stddev_pop("own").alias("_own"), F.stddev_pop("market").alias("_market"),
                  F.covar_pop("own", "market").alias("_both")))
    return moves.select(
        "symbol", "hours",
        F.when(enough, F.col("_own") * F.sqrt(F.col("hours") / (F.col("hours") - 1))).alias("volatility"),
        F.when(enough & (F.col("_market") > 0), F.col("_both") / F.col("_market") / F.col("_market")).alias("beta"),
        F.when(enough & (F.col("_market") > 0) & (F.col("_own") > 0),
               F.col("_both") / F.col("_market") / F.col("_own")).alias("correlation"))


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

ACCOUNT_PORTFOLIO_VALUE_SQL = CLEAN_TICKS_CTE + ", w AS (" + WALLET_MERGE_SQL + """),
p AS (SELECT symbol, CAST(arg_max(price, (trade_ts, venue, tick_id)) AS DOUBLE) AS price
      FROM clean WHERE symbol LIKE '%-USD' GROUP BY symbol),
v AS (SELECT w.account_id, CAST(w.balance AS DOUBLE) AS balance, CASE WHEN w.asset = 'USD' THEN 1 ELSE p.price END AS price
      FROM w LEFT JOIN p ON p.symbol = w.asset || '-USD')
SELECT account_id, count(*) AS wallets, count(*) FILTER (WHERE price IS NULL) AS unpriced,
       coalesce(sum(balance * price), 0) AS value_usd
FROM v GROUP BY account_id
"""

SYMBOL_MARKET_BETA_SQL = CLEAN_TICKS_CTE + """,
h AS (SELECT symbol, epoch_us(trade_ts) // 3600000000 AS hour, CAST(arg_max(price, (trade_ts, venue, tick_id)) AS DOUBLE) AS price
      FROM clean GROUP BY ALL),
r AS (SELECT b.symbol, b.hour, ln(b.price / a.price) AS own FROM h a JOIN h b ON b.symbol = a.symbol AND b.hour = a.hour + 1),
m AS (SELECT hour, avg(own) AS market FROM r GROUP BY hour),
s AS (SELECT symbol, count(*) AS hours, stddev_samp(own) AS vol, var_samp(market) AS vm, covar_samp(own, market) AS c
      FROM r JOIN m USING (hour) GROUP BY symbol)
SELECT symbol, hours, CASE WHEN hours >= 3 THEN vol END AS volatility,
       CASE WHEN hours >= 3 AND vm > 0 THEN c / vm END AS beta,
       CASE WHEN hours >= 3 AND vm > 0 AND vol > 0 THEN c / sqrt(vm) / vol END AS correlation
FROM s
"""
