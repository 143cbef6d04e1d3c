"""Market reports over the processed (valid, deduplicated) ticks.

Every report starts from :func:`lakeshore.plans.ingest.clean_ticks`, so they all share
one definition of a valid trade.  Money is kept in exact decimals; notional is
price times quantity rounded half-up to 8 places.  Reports that order trades per
symbol are written so that a symbol holding a large share of all trades is still
processed by many tasks (see ``lakeshore.operators.sequence`` and ``topk``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import ticks as tk
from lakeshore.functions.timeutil import seconds_between, utc_floor, utc_hour, utc_iso_weekday
from lakeshore.operators import sequence as seq
from lakeshore.operators.quantiles import exact_quantiles, weighted_median
from lakeshore.operators.topk import top_k_per_group
from lakeshore.plans.ingest import CLEAN_TICKS_CTE as _CLEAN
from lakeshore.plans.ingest import LATEST_ARRIVAL, TICK_KEY, clean_ticks_cte, load_clean_ticks, typed_valid_ticks
from lakeshore.session import work_dir
from lakeshore.sources.tables import read_table

SUM_TYPE = "decimal(38,8)"

# The four trading venues of the feed, as pivot columns.
VENUES = ("northex", "kelvo", "amari", "tessel")


def with_notional(df: DataFrame) -> DataFrame:
    return df.withColumn("notional", tk.notional(F.col("price"), F.col("qty")))


def dec_sum(col: str) -> F.Column:
    return F.sum(col).cast(SUM_TYPE)


# --------------------------------------------------------------------------- bars

def daily_bars(ticks: DataFrame) -> DataFrame:
    """OHLC, volume, count and VWAP per symbol and trade date.

    Open and close are picked with ``min_by``/``max_by`` over (trade_ts, venue,
    tick_id): partial aggregates, no per-symbol sort.
    """
    order = F.struct("trade_ts", "venue", "tick_id")
    t = with_notional(ticks)
    return (t.groupBy("symbol", "trade_date")
            .agg(F.min_by("price", order).alias("open_price"),
                 F.max("price").alias("high_price"),
                 F.min("price").alias("low_price"),
                 F.max_by("price", order).alias("close_price"),
                 dec_sum("qty").alias("volume"),
                 F.count(F.lit(1)).alias("ticks"),
                 F.sum("notional").alias("_n"))
            .withColumn("vwap", F.col("_n").cast("double") / F.col("volume").cast("double"))
            .drop("_n"))


def symbol_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(load_clean_ticks(spark, data_dir))


def hourly_vwap(ticks: DataFrame) -> DataFrame:
    t = with_notional(ticks).withColumn("hour_start", utc_floor(F.col("trade_ts"), 3600))
    return (t.groupBy("symbol", "venue", "hour_start")
            .agg(F.count(F.lit(1)).alias("ticks"), dec_sum("qty").alias("volume"),
                 dec_sum("notional").alias("notional"))
            .withColumn("vwap", F.col("notional").cast("double") / F.col("volume").cast("double")))


def symbol_hourly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_vwap(load_clean_ticks(spark, data_dir))


# --------------------------------------------------------------------------- distinct counts

def account_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, distinct accounts, symbols and (account, symbol) pairs per trade day."""
    t = load_clean_ticks(spark, data_dir)
    return (t.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct("symbol").alias("symbols"),
                 F.count_distinct("account_id", "symbol").alias("pairs"),
                 F.count_if(F.col("account_id").isNull()).alias("anonymous_ticks")))


def approx_accounts_per_symbol(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per symbol and day (fixed memory per group)."""
    t = load_clean_ticks(spark, data_dir)
    return (t.groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.approx_count_distinct("account_id", rsd).alias("approx_accounts")))


# --------------------------------------------------------------------------- restatements

def daily_volume_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's volume per symbol as published at midnight UTC, beside its final value.

    One aggregation finds both versions of every trade: its latest arrival before its own
    trade date ended, and its latest arrival of all.
    """
    ticks = typed_valid_ticks(read_table(spark, data_dir, "ticks_raw"))
    day_end = (F.unix_date("trade_date").cast("long") + 1) * 86_400_000_000
    arrival = F.struct(*LATEST_ARRIVAL)
    version = F.struct("trade_date", "symbol", "price", "qty")
    trades = ticks.groupBy(*TICK_KEY).agg(
        F.max_by(version, F.when(F.unix_micros("ingest_ts") < day_end, arrival)).alias("published"),
        F.max_by(version, arrival).alias("final"))
    repriced = (F.col("published.trade_date") == F.col("final.trade_date")) & \
        F.col("published.symbol").eqNullSafe(F.col("final.symbol")) & (F.col("published.price") != F.col("final.price"))
    sides = F.array(F.struct(F.lit(True).alias("early"), F.col("published").alias("v")),
                    F.struct(F.lit(False).alias("early"), F.col("final").alias("v")))
    rows = trades.select(repriced.alias("repriced"), F.inline(sides)).where("v is not null")
    early, zero = F.col("early"), F.lit(0).cast(SUM_TYPE)
    return (rows.groupBy("v.trade_date", "v.symbol")
            .agg(F.count_if(early).alias("published_trades"), F.count_if(~early).alias("final_trades"),
                 F.coalesce(F.sum(F.when(early, F.col("v.qty"))).cast(SUM_TYPE), zero).alias("published_volume"),
                 F.coalesce(F.sum(F.when(~early, F.col("v.qty"))).cast(SUM_TYPE), zero).alias("final_volume"),
                 F.count_if(early & F.col("repriced")).alias("repriced")))


# --------------------------------------------------------------------------- grouping sets, stats

def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional by (venue, symbol, day) with rollup subtotals and the grand total."""
    t = with_notional(load_clean_ticks(spark, data_dir))
    level = (F.grouping("venue").cast("int") + F.grouping("symbol").cast("int")
             + F.grouping("trade_date").cast("int"))
    return (t.rollup("venue", "symbol", "trade_date")
            .agg(level.alias("grouping_level"), F.count(F.lit(1)).alias("ticks"),
                 dec_sum("notional").alias("notional")))


def price_qty_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean_ticks(spark, data_dir).select(
        "symbol", F.col("price").cast("double").alias("p"), F.col("qty").cast("double").alias("q"))
    agg = t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("_mean"), F.stddev_samp("p").alias("_sd"),
        F.stddev_samp("q").alias("_sdq"), F.covar_samp("p", "q").alias("_cov"), F.corr("p", "q").alias("_corr"))
    enough = F.col("n") >= 2
    return agg.select(
        "symbol", "n",
        F.when(enough, F.col("_mean")).alias("mean_price"),
        F.when(enough, F.col("_sd")).alias("stddev_price"),
        F.when(enough, F.col("_cov")).alias("covar_price_qty"),
        F.when(enough & (F.col("_sd") > 0) & (F.col("_sdq") > 0), F.col("_corr")).alias("corr_price_qty"))


def trade_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated p50/p95/p99 of trade notional per symbol (distributed)."""
    t = load_clean_ticks(spark, data_dir).select(
        "symbol", (F.col("price").cast("double") * F.col("qty").cast("double")).alias("notional"))
    q = exact_quantiles(t, ["symbol"], "notional", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select("symbol", "n", "p50", "p95", "p99", F.col("max").alias("max_notional"))


def weighted_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity-weighted median price per symbol and day."""
    t = load_clean_ticks(spark, data_dir)
    wm = weighted_median(t, ["symbol", "trade_date"], "price", "qty")
    return wm.select("symbol", "trade_date", "wmedian", F.col("total_weight").cast(SUM_TYPE).alias("total_qty"))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per UTC weekday and hour, per-day rate and exact median ingest lag."""
    t = load_clean_ticks(spark, data_dir).select(
        utc_iso_weekday(F.col("trade_ts")).alias("weekday"), utc_hour(F.col("trade_ts")).alias("hour_of_day"),
        "trade_date", seconds_between(F.col("ingest_ts"), F.col("trade_ts")).alias("lag_s"))
    counts = (t.groupBy("weekday", "hour_of_day")
               .agg(F.count(F.lit(1)).alias("trades"), F.count_distinct("trade_date").alias("days")))
    med = exact_quantiles(t, ["weekday", "hour_of_day"], "lag_s", {"median_lag_s": 0.5})
    return (counts.join(med.select("weekday", "hour_of_day", "median_lag_s"), ["weekday", "hour_of_day"], "left")
            .withColumn("per_day", F.col("trades") / F.col("days"))
            .select("weekday", "hour_of_day", "trades", "days", "per_day", "median_lag_s"))


def notional_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and notional per side and base-10 magnitude of notional (-4 to 8).

    The magnitude is counted against exact decimal powers of ten, so a notional of
    exactly 1000 lands in bucket 3 without floating-point logarithms.
    """
    t = with_notional(load_clean_ticks(spark, data_dir))
    bucket = F.lit(-4)
    for k in range(-3, 9):
        bucket = bucket + (F.col("notional") >= F.lit(Decimal(10) ** k).cast(SUM_TYPE)).cast("int")
    t = t.withColumn("bucket", bucket.cast("int"))
    return (t.groupBy("side", "bucket")
            .agg(F.count(F.lit(1)).alias("trades"), dec_sum("notional").alias("notional_sum"))
            .withColumn("lower_bound", F.when(F.col("bucket") > -4, F.pow(F.lit(10.0), F.col("bucket"))))
            .select("side", "bucket", "lower_bound", "trades", "notional_sum"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades more than four sample deviations from their symbol-day mean price.

    Group statistics are an aggregate joined back on (symbol, trade_date), not a
    window over the group, so a busy symbol-day is never one sorted partition.
    """
    t = load_clean_ticks(spark, data_dir).withColumn("_p", F.col("price").cast("double"))
    stats = (t.groupBy("symbol", "trade_date")
              .agg(F.count(F.lit(1)).alias("_n"), F.avg("_p").alias("_mean"), F.stddev_samp("_p").alias("_sd"))
              .filter((F.col("_n") >= 2) & (F.col("_sd") > 0)))
    z = (F.col("_p") - F.col("_mean")) / F.col("_sd")
    return (t.join(stats, ["symbol", "trade_date"])
             .withColumn("z", z).filter(F.abs(F.col("z")) > 4)
             .select("venue", "tick_id", "symbol", "trade_date", "price", "z"))


# --------------------------------------------------------------------------- pivots

def venue_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per symbol, one column per venue, plus the total over venues."""
    t = load_clean_ticks(spark, data_dir)
    wide = t.groupBy("symbol").pivot("venue", list(VENUES)).agg(dec_sum("qty"))
    total = t.groupBy("symbol").agg(dec_sum("qty").alias("total"))
    return wide.join(total, "symbol").select("symbol", *VENUES, "total")


def venue_volume_long(wide: DataFrame) -> DataFrame:
    """The wide table back to (symbol, venue, volume), dropping empty venues."""
    return (wide.unpivot("symbol", list(VENUES), "venue", "volume")
                .filter(F.col("volume").isNotNull()))


# --------------------------------------------------------------------------- ranking, top-k

def daily_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = with_notional(load_clean_ticks(spark, data_dir))
    daily = t.groupBy("trade_date", "symbol").agg(dec_sum("notional").alias("notional"))
    w = Window.partitionBy("trade_date").orderBy(F.col("notional").desc(), F.col("symbol"))
    return daily.select("trade_date", "symbol", "notional",
                        F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("dense"),
                        F.percent_rank().over(w).alias("pct"), F.ntile(4).over(w).alias("quartile"))


def largest_trades(spark: SparkSession, data_dir: str, n: int = 100, skip: int = 0) -> DataFrame:
    """The n largest trades by notional (after skipping ``skip``), numbered from skip+1.

    ``orderBy(...).limit`` is planned as a per-partition top-k plus a final merge,
    so no full sort of the trades happens.
    """
    t = with_notional(load_clean_ticks(spark, data_dir))
    order = [F.col("notional").desc(), F.col("venue"), F.col("tick_id")]
    top = t.orderBy(*order).limit(skip + n)
    if skip:
        top = top.offset(skip)
    # At most n rows remain, so numbering them in one window partition is cheap.
    pos = (F.lit(skip) + F.row_number().over(Window.orderBy(*order))).cast("int")
    return top.select(pos.alias("pos"), "venue", "tick_id", "symbol", "trade_ts", "notional")


def largest_trades_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions 101 to 200 of :func:`largest_trades` (offset form)."""
    return largest_trades(spark, data_dir, n=100, skip=100)


def top_accounts_per_symbol(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = with_notional(load_clean_ticks(spark, data_dir)).filter(F.col("account_id").isNotNull())
    per = (t.groupBy("symbol", "account_id")
            .agg(dec_sum("notional").alias("notional"), F.count(F.lit(1)).alias("trades")))
    top = top_k_per_group(per, ["symbol"], [F.col("notional").desc(), F.col("account_id")], k,
                          salt_cols=["account_id"])
    return top.select("symbol", F.col("pos").cast("int"), "account_id", "notional", "trades")


def account_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: sorted distinct symbols, trade count and the top-notional symbol.

    Aggregated per (account, symbol) first, so each account's list is bounded by
    the number of symbols, never by its trade count.
    """
    t = with_notional(load_clean_ticks(spark, data_dir)).filter(F.col("account_id").isNotNull())
    per = (t.groupBy("account_id", "symbol")
            .agg(F.count(F.lit(1)).alias("_trades"), F.sum("notional").alias("_notional")))
    return (per.groupBy("account_id")
            .agg(F.array_sort(F.collect_list("symbol")).alias("symbols"),
                 F.sum("_trades").alias("trades"),
                 F.min_by("symbol", F.struct((-F.col("_notional")).alias("n"), F.col("symbol"))).alias("top_symbol"))
            .select("account_id", "symbols", F.size("symbols").cast("int").alias("n_symbols"),
                    "trades", "top_symbol"))


# --------------------------------------------------------------------------- ordered windows

TRADE_ORDER = ["venue", "tick_id"]


def trade_gap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since, and price change from, the previous trade of the same symbol."""
    t = load_clean_ticks(spark, data_dir).select("venue", "tick_id", "symbol", "trade_ts", "price")
    s = seq.sequence_rows(t, ["symbol"], "trade_ts", TRADE_ORDER)
    b = seq.with_context_blocks(s, ["symbol"], before=1, after=1)
    w = seq.block_window(["symbol"])
    out = b.select("*", F.lag("price").over(w).alias("prev_price"),
                   F.lag("trade_ts").over(w).alias("_prev_ts"),
                   F.lead("tick_id").over(w).alias("next_tick_id"))
    out = seq.own_rows(out)
    return out.select("venue", "tick_id", "symbol", "trade_ts", "prev_price",
                      seconds_between(F.col("trade_ts"), F.col("_prev_ts")).alias("gap_s"),
                      (F.col("price") - F.col("prev_price")).alias("price_change"), "next_tick_id")


def rolling_trade_average(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Mean price over each symbol's last ``n`` trades and running cumulative volume."""
    t = load_clean_ticks(spark, data_dir).select("venue", "tick_id", "symbol", "trade_ts", "price", "qty")
    s = seq.sequence_rows(t, ["symbol"], "trade_ts", TRADE_ORDER, prefix_sums={"cum_volume": "qty"})
    b = seq.with_context_blocks(s, ["symbol"], before=n - 1, after=0)
    frame = seq.block_window(["symbol"]).rowsBetween(-(n - 1), 0)
    out = b.select("*", F.avg(F.col("price").cast("double")).over(frame).alias("ma20"),
                   F.count(F.lit(1)).over(frame).cast("int").alias("window_n"))
    return seq.own_rows(out).select("venue", "tick_id", "symbol", "trade_ts", "ma20", "window_n",
                                    F.col("cum_volume").cast(SUM_TYPE).alias("cum_volume"))


def rolling_five_minute_volume(spark: SparkSession, data_dir: str, span_s: int = 300) -> DataFrame:
    """Volume and trade count of the symbol over [trade_ts - 5 min, trade_ts]."""
    t = load_clean_ticks(spark, data_dir).select("venue", "tick_id", "symbol", "trade_ts", "qty")
    return seq.trailing_totals(t, ["symbol"], ["venue", "tick_id"], "trade_ts", "qty", span_s).select(
        "venue", "tick_id", "symbol", "trade_ts", F.col("_total").cast(SUM_TYPE).alias("vol_5m"), F.col("_rows").alias("n_5m"))


def ticks_sorted_by_symbol(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Trades range-partitioned on (symbol, trade_ts) and sorted within partitions.

    Range partitioning keeps each symbol in a contiguous run of partitions while
    splitting a busy symbol over several of them by time, unlike hashing on the
    symbol, which would put all of a hot symbol's trades into one partition.
    """
    t = load_clean_ticks(spark, data_dir)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (t.repartitionByRange(n, "symbol", "trade_ts")
             .sortWithinPartitions("symbol", "trade_ts", "venue", "tick_id"))


# --------------------------------------------------------------------------- samples, views, SQL

def ticks_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 2026) -> DataFrame:
    """Each trade kept independently with probability ``fraction`` in every symbol.

    The draw is a hash of (seed, venue, tick_id), so it is repeatable whatever the
    partitioning and survives task retries, unlike a per-partition random stream.
    """
    t = load_clean_ticks(spark, data_dir)
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("venue"), F.col("tick_id")), F.lit(scale))
    return (t.filter(u < F.lit(int(fraction * scale)))
             .select("venue", "tick_id", "symbol", "trade_ts", "price", "qty"))


def daily_symbol_activity(ticks: DataFrame) -> DataFrame:
    t = with_notional(ticks)
    return (t.groupBy("trade_date", "symbol")
            .agg(F.count(F.lit(1)).alias("ticks"), dec_sum("qty").alias("volume"),
                 dec_sum("notional").alias("notional"),
                 (F.count_if(F.col("side") == "buy") / F.count(F.lit(1))).alias("buy_share"),
                 F.count_distinct("account_id").alias("accounts")))


def daily_symbol_view(spark: SparkSession, data_dir: str, view_name: str = "daily_symbol_activity") -> DataFrame:
    """Register a named view of daily activity and return its stored (materialized) copy."""
    daily_symbol_activity(load_clean_ticks(spark, data_dir)).createOrReplaceTempView(view_name)
    path = work_dir(spark, "daily_symbol_view")
    spark.table(view_name).write.parquet(path)
    return spark.read.parquet(path)


SYMBOL_VOLUME_QUERY = """
SELECT trade_date,
       count(*) AS ticks,
       CAST(sum(qty) AS DECIMAL(38,8)) AS volume,
       CAST(coalesce(sum(CASE WHEN side = 'buy' THEN qty END), 0) AS DECIMAL(38,8)) AS buy_volume
FROM {view}
WHERE symbol = :symbol AND trade_date BETWEEN :date_from AND :date_to
GROUP BY trade_date
"""


def symbol_volume_sql(spark: SparkSession, data_dir: str, symbol: str = "QRT-USD",
                      date_from: str = "2026-03-02", date_to: str = "2026-03-08") -> DataFrame:
    """Parameterized SQL report: values are bound as named parameters, never spliced."""
    import datetime as _dt
    view = "clean_ticks"
    load_clean_ticks(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(SYMBOL_VOLUME_QUERY.format(view=view),
                     args={"symbol": symbol, "date_from": _dt.date.fromisoformat(date_from),
                           "date_to": _dt.date.fromisoformat(date_to)})


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

_NOTIONAL = "CAST(round(price * qty, 8) AS DECIMAL(38,8))"

SYMBOL_DAILY_BARS_SQL = _CLEAN + f"""
SELECT symbol, trade_date,
       arg_min(price, (trade_ts, venue, tick_id)) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (trade_ts, venue, tick_id)) AS close_price,
       CAST(sum(qty) AS DECIMAL(38,8)) AS volume, count(*) AS ticks,
       CAST(sum({_NOTIONAL}) / sum(qty) AS DOUBLE) AS vwap
FROM clean GROUP BY symbol, trade_date
"""

SYMBOL_HOURLY_VWAP_SQL = _CLEAN + f"""
SELECT symbol, venue, date_trunc('hour', trade_ts) AS hour_start, count(*) AS ticks,
       CAST(sum(qty) AS DECIMAL(38,8)) AS volume, CAST(sum({_NOTIONAL}) AS DECIMAL(38,8)) AS notional,
       CAST(sum({_NOTIONAL}) / sum(qty) AS DOUBLE) AS vwap
FROM clean GROUP BY ALL
"""

ACCOUNT_SYMBOL_COUNTS_SQL = _CLEAN + """
SELECT trade_date, count(*) AS ticks, count(DISTINCT account_id) AS accounts,
       count(DISTINCT symbol) AS symbols,
       count(DISTINCT (account_id, symbol)) FILTER (WHERE account_id IS NOT NULL) AS pairs,
       count(*) FILTER (WHERE account_id IS NULL) AS anonymous_ticks
FROM clean GROUP BY trade_date
"""

VOLUME_ROLLUP_SQL = _CLEAN + f"""
SELECT venue, symbol, trade_date,
       CAST(grouping(venue) + grouping(symbol) + grouping(trade_date) AS INTEGER) AS grouping_level,
       count(*) AS ticks, CAST(sum({_NOTIONAL}) AS DECIMAL(38,8)) AS notional
FROM clean GROUP BY ROLLUP (venue, symbol, trade_date)
"""

PRICE_QTY_STATISTICS_SQL = _CLEAN + """
SELECT symbol, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN avg(CAST(price AS DOUBLE)) END AS mean_price,
       CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(price AS DOUBLE)) END AS stddev_price,
       CASE WHEN count(*) >= 2 THEN covar_samp(CAST(price AS DOUBLE), CAST(qty AS DOUBLE)) END AS covar_price_qty,
       CASE WHEN count(*) >= 2 AND stddev_samp(CAST(price AS DOUBLE)) > 0 AND stddev_samp(CAST(qty AS DOUBLE)) > 0
            THEN corr(CAST(price AS DOUBLE), CAST(qty AS DOUBLE)) END AS corr_price_qty
FROM clean GROUP BY symbol
"""

TRADE_SIZE_PERCENTILES_SQL = _CLEAN + """
SELECT symbol, count(*) AS n,
       quantile_cont(CAST(price * qty AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price * qty AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(price * qty AS DOUBLE), 0.99) AS p99,
       max(CAST(price * qty AS DOUBLE)) AS max_notional
FROM clean GROUP BY symbol
"""

WEIGHTED_MEDIAN_PRICE_SQL = _CLEAN + """
, c AS (
    SELECT symbol, trade_date, price,
           sum(qty) OVER (PARTITION BY symbol, trade_date ORDER BY price) AS cum,
           sum(qty) OVER (PARTITION BY symbol, trade_date) AS total
    FROM clean
)
SELECT symbol, trade_date, min(price) FILTER (WHERE 2 * cum >= total) AS wmedian,
       CAST(any_value(total) AS DECIMAL(38,8)) AS total_qty
FROM c GROUP BY symbol, trade_date
"""

HOURLY_ACTIVITY_PROFILE_SQL = _CLEAN + """
SELECT CAST(isodow(trade_ts) AS INTEGER) AS weekday, CAST(hour(trade_ts) AS INTEGER) AS hour_of_day,
       count(*) AS trades, count(DISTINCT trade_date) AS days,
       count(*) / count(DISTINCT trade_date) AS per_day,
       quantile_cont((epoch_us(ingest_ts) - epoch_us(trade_ts)) / 1e6, 0.5) AS median_lag_s
FROM clean GROUP BY ALL
"""

NOTIONAL_HISTOGRAM_SQL = _CLEAN + f"""
, n AS (SELECT side, {_NOTIONAL} AS notional FROM clean),
b AS (SELECT side, notional,
             CAST(greatest(-4, least(8, floor(log10(CAST(notional AS DOUBLE))))) AS INTEGER) AS bucket
      FROM n)
SELECT side, bucket, CASE WHEN bucket > -4 THEN pow(10.0, bucket) END AS lower_bound,
       count(*) AS trades, CAST(sum(notional) AS DECIMAL(38,8)) AS notional_sum
FROM b GROUP BY side, bucket
"""

PRICE_OUTLIERS_SQL = _CLEAN + """
, s AS (
    SELECT *, avg(CAST(price AS DOUBLE)) OVER g AS m, stddev_samp(CAST(price AS DOUBLE)) OVER g AS sd,
           count(*) OVER g AS n
    FROM clean WINDOW g AS (PARTITION BY symbol, trade_date)
)
SELECT venue, tick_id, symbol, trade_date, price, (CAST(price AS DOUBLE) - m) / sd AS z
FROM s WHERE n >= 2 AND sd > 0 AND abs((CAST(price AS DOUBLE) - m) / sd) > 4
"""

VENUE_VOLUME_PIVOT_SQL = _CLEAN + """
SELECT symbol,
       CAST(sum(qty) FILTER (WHERE venue = 'northex') AS DECIMAL(38,8)) AS northex,
       CAST(sum(qty) FILTER (WHERE venue = 'kelvo') AS DECIMAL(38,8)) AS kelvo,
       CAST(sum(qty) FILTER (WHERE venue = 'amari') AS DECIMAL(38,8)) AS amari,
       CAST(sum(qty) FILTER (WHERE venue = 'tessel') AS DECIMAL(38,8)) AS tessel,
       CAST(sum(qty) AS DECIMAL(38,8)) AS total
FROM clean GROUP BY symbol
"""

DAILY_VOLUME_RANK_SQL = _CLEAN + f"""
, d AS (SELECT trade_date, symbol, CAST(sum({_NOTIONAL}) AS DECIMAL(38,8)) AS notional FROM clean GROUP BY ALL)
SELECT trade_date, symbol, notional,
       CAST(rank() OVER w AS INTEGER) AS rnk, CAST(dense_rank() OVER w AS INTEGER) AS dense,
       percent_rank() OVER w AS pct, CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM d WINDOW w AS (PARTITION BY trade_date ORDER BY notional DESC, symbol)
"""

LARGEST_TRADES_SQL = _CLEAN + f"""
SELECT CAST(row_number() OVER (ORDER BY {_NOTIONAL} DESC, venue, tick_id) AS INTEGER) AS pos,
       venue, tick_id, symbol, trade_ts, {_NOTIONAL} AS notional
FROM clean ORDER BY pos LIMIT 100
"""

TOP_ACCOUNTS_PER_SYMBOL_SQL = _CLEAN + f"""
, a AS (SELECT symbol, account_id, CAST(sum({_NOTIONAL}) AS DECIMAL(38,8)) AS notional, count(*) AS trades
        FROM clean WHERE account_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY notional DESC, account_id) AS pos FROM a)
SELECT symbol, CAST(pos AS INTEGER) AS pos, account_id, notional, trades FROM r WHERE pos <= 5
"""

ACCOUNT_SYMBOL_LISTS_SQL = _CLEAN + f"""
, a AS (SELECT account_id, symbol, count(*) AS trades, sum({_NOTIONAL}) AS notional
        FROM clean WHERE account_id IS NOT NULL GROUP BY ALL)
SELECT account_id, list_sort(list(symbol)) AS symbols, CAST(count(*) AS INTEGER) AS n_symbols,
       CAST(sum(trades) AS BIGINT) AS trades, arg_min(symbol, (-notional, symbol)) AS top_symbol
FROM a GROUP BY account_id
"""

TRADE_GAP_SECONDS_SQL = _CLEAN + """
SELECT venue, tick_id, symbol, trade_ts,
       lag(price) OVER w AS prev_price,
       (epoch_us(trade_ts) - epoch_us(lag(trade_ts) OVER w)) / 1e6 AS gap_s,
       price - lag(price) OVER w AS price_change,
       lead(tick_id) OVER w AS next_tick_id
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_ts, venue, tick_id)
"""

ROLLING_TRADE_AVERAGE_SQL = _CLEAN + """
SELECT venue, tick_id, symbol, trade_ts,
       avg(CAST(price AS DOUBLE)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
       CAST(count(*) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS INTEGER) AS window_n,
       CAST(sum(qty) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)) AS cum_volume
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_ts, venue, tick_id)
"""

ROLLING_FIVE_MINUTE_VOLUME_SQL = _CLEAN + """
SELECT venue, tick_id, symbol, trade_ts,
       CAST(sum(qty) OVER w AS DECIMAL(38,8)) AS vol_5m, count(*) OVER w AS n_5m
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_ts
                        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND CURRENT ROW)
"""

DAILY_SYMBOL_VIEW_SQL = _CLEAN + f"""
SELECT trade_date, symbol, count(*) AS ticks, CAST(sum(qty) AS DECIMAL(38,8)) AS volume,
       CAST(sum({_NOTIONAL}) AS DECIMAL(38,8)) AS notional,
       count(*) FILTER (WHERE side = 'buy') / count(*) AS buy_share,
       count(DISTINCT account_id) AS accounts
FROM clean GROUP BY ALL
"""

SYMBOL_VOLUME_SQL_SQL = _CLEAN + """
SELECT trade_date, count(*) AS ticks, CAST(sum(qty) AS DECIMAL(38,8)) AS volume,
       CAST(coalesce(sum(qty) FILTER (WHERE side = 'buy'), 0) AS DECIMAL(38,8)) AS buy_volume
FROM clean WHERE symbol = 'QRT-USD' AND trade_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-08'
GROUP BY trade_date
"""

LARGEST_TRADES_NEXT_SQL = _CLEAN + f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY {_NOTIONAL} DESC, venue, tick_id) AS INTEGER) AS pos,
           venue, tick_id, symbol, trade_ts, {_NOTIONAL} AS notional
    FROM clean) WHERE pos BETWEEN 101 AND 200
"""

TICKS_SORTED_BY_SYMBOL_SQL = _CLEAN + "SELECT * FROM clean"

DAILY_VOLUME_RESTATEMENT_SQL = """
WITH early AS (SELECT * FROM ticks_raw WHERE epoch_us(ingest_ts) < (epoch_us(trade_ts) // 86400000000 + 1) * 86400000000),
""" + clean_ticks_cte("early", "pub") + ", " + clean_ticks_cte("ticks_raw", "fin") + """,
p AS (SELECT trade_date, symbol, count(*) AS n, sum(qty) AS v FROM pub GROUP BY ALL),
f AS (SELECT trade_date, symbol, count(*) AS n, sum(qty) AS v FROM fin GROUP BY ALL),
r AS (SELECT pub.trade_date, pub.symbol, count(*) AS n FROM pub JOIN fin USING (venue, tick_id, trade_date, symbol)
      WHERE pub.price <> fin.price GROUP BY ALL)
SELECT trade_date, symbol, coalesce(p.n, 0) AS published_trades, coalesce(f.n, 0) AS final_trades,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,8)) AS published_volume, CAST(coalesce(f.v, 0) AS DECIMAL(38,8)) AS final_volume,
       coalesce(r.n, 0) AS repriced
FROM p FULL JOIN f USING (trade_date, symbol) LEFT JOIN r USING (trade_date, symbol)
"""
