"""Catalog tables of the lakehouse: managed and external tables, multi-table
inserts, bucketed tables that join without a shuffle, backup and verified restore,
Hive storage formats and Hive functions or external programs over tick rows.

All statements run on the session catalog.  Hive-only features (``STORED AS``,
Hive UDF classes) need a session built with Hive support; the jobs report
``unsupported`` rather than fail on a session without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions import ticks as tk
from lakeshore.operators.backup import backup, restore, table_checksum
from lakeshore.plans.ingest import CLEAN_TICKS_CTE as _CLEAN
from lakeshore.plans.ingest import REJECT_REASON_SQL as _REASON
from lakeshore.plans.processed import build_processed
from lakeshore.session import materialize, planned_bytes, shuffle_partitions_for, unique_name, work_dir
from lakeshore.sources.tables import read_table

DATABASE = "lake"


def ensure_database(spark: SparkSession, name: str = DATABASE) -> None:
    """Create the database if absent, located under the shared work directory."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{work_dir(spark, name + '.db')}'")


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def catalog_managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create lake.wallets if absent, load it with the current rows, and query it by name."""
    ensure_database(spark)
    view = unique_name("wallets_src")
    read_table(spark, data_dir, "wallets").createOrReplaceTempView(view)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {DATABASE}.wallets USING parquet AS SELECT * FROM {view} WHERE false")
    spark.sql(f"INSERT OVERWRITE {DATABASE}.wallets SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(f"{DATABASE}.wallets")


def register_external(spark: SparkSession, name: str, path: str, schema_ddl: str, partition_col: str) -> None:
    """Register existing partitioned files as an external table.

    Partitions are discovered from the directories at query time (not tracked in
    the catalog), so partitions already on disk are visible at once and later ones
    after ``REFRESH TABLE``.  The session setting is restored afterwards.
    """
    key = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet PARTITIONED BY ({partition_col}) "
                  f"LOCATION '{path}'")
    finally:
        spark.conf.set(key, before)


TICKS_CLEAN_DDL = ("venue string, tick_id bigint, symbol string, trade_ts timestamp, price decimal(24,8), "
                   "qty decimal(24,8), side string, account_id bigint, ingest_ts timestamp, src_file string, "
                   "line_no bigint, trade_date date")


def catalog_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_database(spark)
    path = build_processed(spark, read_table(spark, data_dir, "ticks_raw"), "external_ticks")
    register_external(spark, f"{DATABASE}.ticks_clean", path, TICKS_CLEAN_DDL, "trade_date")
    return spark.table(f"{DATABASE}.ticks_clean").select(
        "venue", "tick_id", "symbol", "trade_ts", "price", "qty", "side", "account_id", "trade_date")


MULTI_INSERT = """
FROM {src}
INSERT OVERWRITE TABLE {db}.ticks_ok SELECT tick_id, ingest_ts, src_file, line_no WHERE reason IS NULL
INSERT OVERWRITE TABLE {db}.ticks_rejected SELECT tick_id, ingest_ts, src_file, line_no WHERE reason IS NOT NULL
"""


def catalog_multi_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multi-insert statement splits raw ticks into a clean and a rejected table;
    overwriting runs replace both tables."""
    ensure_database(spark)
    for t in ("ticks_ok", "ticks_rejected"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {DATABASE}.{t} "
                  "(tick_id bigint, ingest_ts timestamp, src_file string, line_no bigint) USING parquet")
    src = unique_name("ticks_flagged")
    # Spark plans each INSERT branch with its own scan of the source; the small
    # flagged projection is written once to the work folder, so the raw table is
    # read once.
    (read_table(spark, data_dir, "ticks_raw")
        .select("tick_id", "ingest_ts", "src_file", "line_no", tk.raw_reject_reason().alias("reason"))
        .transform(lambda df: materialize(df, "ticks_flagged"))
        .createOrReplaceTempView(src))
    spark.sql(MULTI_INSERT.format(src=src, db=DATABASE))
    spark.catalog.dropTempView(src)
    ok = spark.table(f"{DATABASE}.ticks_ok").select(F.lit("ok").alias("target"), "*")
    bad = spark.table(f"{DATABASE}.ticks_rejected").select(F.lit("rejected").alias("target"), "*")
    return ok.unionByName(bad)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def wallets_bucketed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables bucketed and sorted by wallet_id into the same bucket count, so
    the join is a sort-merge join with no exchange on either side.  The count follows
    the larger table."""
    ensure_database(spark)
    wallets, changes = read_table(spark, data_dir, "wallets"), read_table(spark, data_dir, "wallet_changes")
    buckets = shuffle_partitions_for(max(planned_bytes(wallets), planned_bytes(changes)))
    save_bucketed(wallets, f"{DATABASE}.wallets_bucketed", "wallet_id", buckets)
    save_bucketed(changes, f"{DATABASE}.wallet_changes_bucketed", "wallet_id", buckets)
    # The merge hint keeps the sort-merge join even when a side is small enough to
    # broadcast, so the bucketing, not a broadcast, is what avoids the shuffle.
    w = spark.table(f"{DATABASE}.wallets_bucketed").hint("merge")
    c = spark.table(f"{DATABASE}.wallet_changes_bucketed")
    return (w.join(c, w["wallet_id"] == c["wallet_id"])
             .select(w["wallet_id"], c["change_seq"], c["batch_id"], c["op"],
                     w["balance"].alias("old_balance"), c["balance"].alias("new_balance"),
                     w["status"].alias("old_status"), c["status"].alias("new_status")))


BACKUP_TABLES = ("wallets", "wallet_changes", "sched_queues")


def backup_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    dest = work_dir(spark, "backup")
    tables = {t: read_table(spark, data_dir, t) for t in BACKUP_TABLES}
    return backup(spark, tables, dest), dest


def table_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup_tables(spark, data_dir)[0]


def table_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up, then restore into a new database and verify against the manifest."""
    _, dest = backup_tables(spark, data_dir)
    return restore(spark, dest, unique_name("restored"))


HIVE_FORMATS = ("AVRO", "TEXTFILE", "SEQUENCEFILE", "RCFILE")


def hive_format_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets stored as Avro, delimited text, SequenceFile and RCFile catalog tables.

    One row per format: the table, rows read back and whether its checksum equals
    the source's.  Without Hive support the formats are reported ``unsupported``.
    """
    wallets = read_table(spark, data_dir, "wallets")
    rows = []
    if hive_enabled(spark):
        ensure_database(spark)
        src_n, src_sum = table_checksum(wallets)
        view = unique_name("wallets_src")
        wallets.createOrReplaceTempView(view)
        ts_cols = [f.name for f in wallets.schema.fields if isinstance(f.dataType, T.TimestampType)]
        for fmt in HIVE_FORMATS:
            name = f"{DATABASE}.wallets_{fmt.lower()}"
            # Hive's Avro format keeps timestamps to the millisecond only, so Avro
            # tables store them as epoch microseconds and decode them on read.
            micros = fmt == "AVRO"
            cols = ", ".join(f"unix_micros(`{c}`) AS `{c}`" if micros and c in ts_cols else f"`{c}`"
                             for c in wallets.columns)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} STORED AS {fmt} AS SELECT {cols} FROM {view}")
            back = spark.table(name).select(*[F.timestamp_micros(c).alias(c) if micros and c in ts_cols else c
                                              for c in wallets.columns])
            n, checksum = table_checksum(back)
            rows.append((fmt.lower(), name, "stored", n, n == src_n and checksum == src_sum))
    else:
        rows = [(fmt.lower(), None, "unsupported", None, None) for fmt in HIVE_FORMATS]
    return spark.createDataFrame(rows, "format string, table_name string, status string, rows bigint, matches boolean")


# A standard text filter used as the external program: upper-case the last field only
# (fields reach the program with the byte 1 between them).
TRANSFORM_PROGRAM = r"sed 's/[^\\x01]*$/\\U&/'"


def hive_udf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe tick rows through an external program with ``TRANSFORM ... USING``, and
    apply a registered Hive function class when the session has Hive support."""
    view = unique_name("ticks_src")
    read_table(spark, data_dir, "ticks_raw").createOrReplaceTempView(view)
    piped = spark.sql(f"SELECT TRANSFORM (venue, tick_id, symbol) USING \"{TRANSFORM_PROGRAM}\" "
                      f"AS (venue string, tick_id bigint, symbol_upper string) FROM {view}")
    if hive_enabled(spark):
        spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION hive_hex AS 'org.apache.hadoop.hive.ql.udf.UDFHex'")
        piped = piped.withColumn("tick_hex", F.expr("hive_hex(tick_id)"))
    else:
        piped = piped.withColumn("tick_hex", F.hex("tick_id"))
    return piped


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

CATALOG_MANAGED_TABLE_SQL = "SELECT * FROM wallets"

CATALOG_EXTERNAL_TABLE_SQL = _CLEAN + """
SELECT venue, tick_id, symbol, trade_ts, price, qty, side, account_id, trade_date FROM clean
"""

CATALOG_MULTI_INSERT_SQL = f"""
SELECT CASE WHEN {_REASON} IS NULL THEN 'ok' ELSE 'rejected' END AS target, tick_id, ingest_ts, src_file, line_no
FROM ticks_raw
"""

WALLETS_BUCKETED_JOIN_SQL = """
SELECT w.wallet_id, c.change_seq, c.batch_id, c.op, w.balance AS old_balance, c.balance AS new_balance,
       w.status AS old_status, c.status AS new_status
FROM wallets w JOIN wallet_changes c ON w.wallet_id = c.wallet_id
"""

TABLE_RESTORE_SQL = """
SELECT 'wallets' AS table_name, 'restored' AS status, count(*) AS restored_rows, true AS matches FROM wallets
UNION ALL SELECT 'wallet_changes', 'restored', count(*), true FROM wallet_changes
UNION ALL SELECT 'sched_queues', 'restored', count(*), true FROM sched_queues
"""
