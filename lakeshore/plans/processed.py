"""Processed tick dataset maintenance: partition-pruned scans, partition-only
overwrites, replace-where of one day, compaction and Z-order clustering.

Each job first builds the processed dataset with :func:`ingest.ingest_ticks` in a
fresh work directory, then performs its maintenance step on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import ticks as tk
from lakeshore.operators import changes as ch
from lakeshore.operators.file_index import FileIndex
from lakeshore.operators.layout import TARGET_FILE_BYTES, cluster, compact, zorder
from lakeshore.plans.ingest import clean_ticks, clean_ticks_cte, ingest_ticks
from lakeshore.session import materialize, planned_bytes, work_dir
from lakeshore.sources.partitioned import read_partitioned, write_partitioned
from lakeshore.sources.schemas import PROCESSED_TICKS
from lakeshore.sources.tables import read_table

SCAN_FROM = dt.date(2026, 3, 3)
SCAN_TO = dt.date(2026, 3, 9)
LATE_SLICE_CUTOFF = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
REPLACE_TARGET_CUTOFF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
REPLACE_DAY = dt.date(2026, 3, 4)
DATASET_COLUMNS = ["venue", "tick_id", "symbol", "trade_ts", "trade_date", "price", "qty", "side", "account_id"]


def build_processed(spark: SparkSession, raw: DataFrame, label: str) -> str:
    base = work_dir(spark, label)
    ingest_ticks(spark, raw, f"{base}/processed", f"{base}/quarantine")
    return f"{base}/processed"


def daily_symbol_counts(processed: DataFrame) -> DataFrame:
    return (processed.groupBy("trade_date", "symbol")
            .agg(F.count(F.lit(1)).alias("ticks"), F.sum("qty").cast("decimal(38,8)").alias("volume")))


def processed_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and volume per day and symbol, reading only partitions in the date range."""
    path = build_processed(spark, read_table(spark, data_dir, "ticks_raw"), "partition_scan")
    rng = F.col("trade_date").between(F.lit(SCAN_FROM), F.lit(SCAN_TO))
    return daily_symbol_counts(read_partitioned(spark, path, rng, schema=PROCESSED_TICKS))


def processed_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build from rows that arrived before the cut-off, then overwrite only the
    trade dates touched by later arrivals with a full re-ingest of those dates."""
    raw = read_table(spark, data_dir, "ticks_raw")
    path = build_processed(spark, raw.filter(F.col("ingest_ts") < F.lit(LATE_SLICE_CUTOFF)), "partition_overwrite")
    full = clean_ticks(raw)
    touched = full.filter(F.col("ingest_ts") >= F.lit(LATE_SLICE_CUTOFF)).select("trade_date").distinct()
    late = full.join(F.broadcast(touched), "trade_date", "left_semi")
    write_partitioned(late.select(*tk.PROCESSED_COLUMNS), path, ["trade_date"], mode="overwrite", dynamic=True)
    return read_partitioned(spark, path, schema=PROCESSED_TICKS).select(*DATASET_COLUMNS, "ingest_ts")


def ticks_replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace trade date 2026-03-04 with re-ingested rows; reject rows outside that day."""
    raw = read_table(spark, data_dir, "ticks_raw")
    path = build_processed(spark, raw.filter(F.col("ingest_ts") < F.lit(REPLACE_TARGET_CUTOFF)), "replace_day")
    day = F.col("trade_date") == F.lit(REPLACE_DAY)
    new = clean_ticks(raw).filter(day).select(*tk.PROCESSED_COLUMNS)
    replace_day(spark, path, new, day)
    return read_partitioned(spark, path, schema=PROCESSED_TICKS).select(*DATASET_COLUMNS)


def replace_day(spark: SparkSession, path: str, new: DataFrame, where) -> None:
    """Replace-where on a trade_date-partitioned dataset.

    The check rejects the whole write if any new row lies outside the slice; the
    slice is then rewritten with dynamic partition overwrite, so only its
    partition directories change.
    """
    target = read_partitioned(spark, path, schema=PROCESSED_TICKS)
    ch.replace_where(target.select(*new.columns), new, where, check=True)
    write_partitioned(new, path, ["trade_date"], mode="overwrite", dynamic=True)


def processed_compact(spark: SparkSession, data_dir: str, small_file_rows: int = 1000) -> DataFrame:
    """Build the dataset as many small files per day, then compact to ~128 MiB files."""
    raw = read_table(spark, data_dir, "ticks_raw")
    base = work_dir(spark, "compact")
    write_partitioned(clean_ticks(raw), f"{base}/small", ["trade_date"], max_records_per_file=small_file_rows)
    compact(spark, f"{base}/small", f"{base}/compacted", "trade_date", schema=PROCESSED_TICKS)
    return read_partitioned(spark, f"{base}/compacted", schema=PROCESSED_TICKS).select(*DATASET_COLUMNS)


def processed_zorder(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Cluster the processed ticks on (symbol, account_id, trade_ts) by Z-order, by
    default into about as many files as the raw ticks would fill."""
    raw = read_table(spark, data_dir, "ticks_raw")
    files = files or -(-planned_bytes(raw) // TARGET_FILE_BYTES)
    ticks = clean_ticks(raw).select(*DATASET_COLUMNS)
    dest = zorder(ticks, ["symbol", "account_id", "trade_ts"], work_dir(spark, "zorder"), files)
    return spark.read.parquet(dest)


def clustered_trades(spark: SparkSession, data_dir: str, files: int | None = None) -> FileIndex:
    """The processed ticks clustered on symbol, account and time, with an index of their
    files; by default in files of the usual size, yet enough of them to skip most."""
    raw = read_table(spark, data_dir, "ticks_raw")
    files = files or max(64, -(-planned_bytes(raw) // TARGET_FILE_BYTES))
    columns, path = ["symbol", "account_id", "trade_ts"], work_dir(spark, "clustered")
    ticks = materialize(clean_ticks(raw).select(*DATASET_COLUMNS), "clean-ticks")
    return FileIndex(spark, cluster(ticks, columns, path, files), f"{path}-index").build(columns)


#: The lookups of the report: a symbol, an account, and an hour.
TRADE_LOOKUPS = {
    "symbol": {"equal": {"symbol": "LOR-QRT"}},
    "account": {"equal": {"account_id": 1000000000000029}},
    "time": {"between": {"trade_ts": (dt.datetime(2026, 3, 8, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 8, 13, tzinfo=dt.timezone.utc))}},
}


def clustered_trade_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades of a symbol, of an account and of an hour, from the files that can hold them."""
    index = clustered_trades(spark, data_dir)
    found = [index.read(**lookup).select(F.lit(name).alias("lookup"), "venue", "tick_id", "symbol", "account_id", "trade_ts",
                                         "side", "price", "qty") for name, lookup in TRADE_LOOKUPS.items()]
    return found[0].union(found[1]).union(found[2])


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

_DATASET = "venue, tick_id, symbol, trade_ts, trade_date, price, qty, side, account_id"

PROCESSED_PARTITION_SCAN_SQL = "WITH " + clean_ticks_cte() + """
SELECT trade_date, symbol, count(*) AS ticks, CAST(sum(qty) AS DECIMAL(38,8)) AS volume
FROM clean WHERE trade_date BETWEEN DATE '2026-03-03' AND DATE '2026-03-09' GROUP BY ALL
"""

PROCESSED_PARTITION_OVERWRITE_SQL = (
    "WITH " + clean_ticks_cte("(SELECT * FROM ticks_raw WHERE ingest_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00')",
                              "early")
    + ", " + clean_ticks_cte("ticks_raw", "full_build") + f"""
, touched AS (SELECT DISTINCT trade_date FROM full_build WHERE ingest_ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00')
SELECT {_DATASET}, ingest_ts FROM full_build WHERE trade_date IN (SELECT trade_date FROM touched)
UNION ALL
SELECT {_DATASET}, ingest_ts FROM early WHERE trade_date NOT IN (SELECT trade_date FROM touched)
""")

TICKS_REPLACE_DAY_SQL = (
    "WITH " + clean_ticks_cte("(SELECT * FROM ticks_raw WHERE ingest_ts < TIMESTAMPTZ '2026-03-05 00:00:00+00')",
                              "target")
    + ", " + clean_ticks_cte("ticks_raw", "full_build") + f"""
SELECT {_DATASET} FROM full_build WHERE trade_date = DATE '2026-03-04'
UNION ALL
SELECT {_DATASET} FROM target WHERE trade_date <> DATE '2026-03-04'
""")

PROCESSED_COMPACT_SQL = "WITH " + clean_ticks_cte() + f"SELECT {_DATASET} FROM clean"

CLUSTERED_TRADE_LOOKUP_SQL = "WITH " + clean_ticks_cte() + """
SELECT lookup, venue, tick_id, symbol, account_id, trade_ts, side, price, qty
FROM clean JOIN (VALUES ('symbol'), ('account'), ('time')) AS l(lookup) ON CASE lookup
    WHEN 'symbol' THEN symbol = 'LOR-QRT'
    WHEN 'account' THEN account_id = 1000000000000029
    ELSE trade_ts >= TIMESTAMPTZ '2026-03-08 12:00:00+00' AND trade_ts < TIMESTAMPTZ '2026-03-08 13:00:00+00' END
"""

PROCESSED_ZORDER_SQL = PROCESSED_COMPACT_SQL
