"""Processed trades and the daily view over them, kept up to date as trades arrive.

Trades are stored by trade date, one row per trade.  Each slice of arrivals replaces the
older copies that it corrects, wherever they are stored, also on another date, and writes
only the dates in which a row changed.  The daily view follows the versions of the stored
trades: it recomputes the dates that differ from those it last saw, so a job that stopped
half-way is made good by the next one, and an unchanged day is neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions import ticks as tk
from lakeshore.operators.dedup import pick_per_key
from lakeshore.operators.versioned import VersionedPartitions
from lakeshore.plans.ingest import LATEST_ARRIVAL, TICK_KEY, clean_ticks
from lakeshore.plans.trading import daily_symbol_activity
from lakeshore.session import materialize
from lakeshore.sources.schemas import PROCESSED_TICKS

DAILY_VIEW = T.StructType([
    T.StructField("trade_date", T.DateType()), T.StructField("symbol", T.StringType()), T.StructField("ticks", T.LongType()),
    T.StructField("volume", T.DecimalType(38, 8)), T.StructField("notional", T.DecimalType(38, 8)),
    T.StructField("buy_share", T.DoubleType()), T.StructField("accounts", T.LongType())])


def trade_store(spark: SparkSession, path: str) -> VersionedPartitions:
    return VersionedPartitions(spark, path, "trade_date", PROCESSED_TICKS)


def fold_trades(store: VersionedPartitions, arrived: DataFrame) -> list[str]:
    """Put typed, valid trades into the store: per trade, the latest arrival stays.
    Returns the partitions written; arrivals that change nothing write none."""
    arrived = materialize(pick_per_key(arrived, TICK_KEY, LATEST_ARRIVAL, columns=tk.PROCESSED_COLUMNS), "arrivals")
    # Older copies may be stored under any date; only keys and order are read to find them.
    rivals = store.read().select(*TICK_KEY, *[F.col(c).alias(f"_{c}") for c in (*LATEST_ARRIVAL, "trade_date")], F.lit(True).alias("_stored"))
    newer = F.struct(*LATEST_ARRIVAL) > F.struct(*[F.col(f"_{c}") for c in LATEST_ARRIVAL])
    winners = materialize(arrived.join(rivals, TICK_KEY, "left").where(F.col("_stored").isNull() | newer), "changed-trades")
    dates = winners.select(F.explode(F.when(F.col("_stored"), F.array("trade_date", "_trade_date"))
                                     .otherwise(F.array("trade_date"))).alias("date")).distinct().collect()
    touched = sorted(store.partition_name(row.date) for row in dates)
    if touched:
        kept = store.read(only=touched).join(winners.select(*TICK_KEY), TICK_KEY, "left_anti")
        store.replace(kept.select(*tk.PROCESSED_COLUMNS).unionByName(winners.select(*tk.PROCESSED_COLUMNS)), touched)
    return touched


class DailyView:
    """The stored daily view of a store of trades."""

    def __init__(self, spark: SparkSession, path: str, store: VersionedPartitions):
        self.store = store
        self.view = VersionedPartitions(spark, f"{path}/view", "trade_date", DAILY_VIEW)
        # The versions of the trades that the versions of the view were made from.
        self.sources = VersionedPartitions(spark, f"{path}/sources", "view", T.StructType(
            [T.StructField("view", T.IntegerType()), T.StructField("trades", T.LongType())]))

    def refresh(self) -> list[str]:
        """Bring the view up to date with the stored trades; returns the partitions written."""
        seen = self.sources.read().agg(F.coalesce(F.max("trades"), F.lit(0))).first()[0]
        changed, latest = self.store.changed_since(seen), self.store.version()
        if changed:
            self.view.replace(daily_symbol_activity(self.store.read(only=changed)), changed)
        if latest != seen:
            self.sources.replace(self.view.spark.createDataFrame([(0, latest)], self.sources.schema), ["view=0"])
        return changed

    def read(self) -> DataFrame:
        return self.view.read()


def take_slice(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """Fold one slice of raw ticks into the trades under ``path`` and return the daily view
    as it then stands.  Taking a slice again changes nothing."""
    store = trade_store(spark, f"{path}/trades")
    fold_trades(store, clean_ticks(raw))
    view = DailyView(spark, f"{path}/daily", store)
    view.refresh()
    return view.read()
