"""Catalog, partition, layout and backup behaviour that plans and files must show."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import backup as bk
from lakeshore.operators.layout import files_per_partition, partition_sizes
from lakeshore.plans import catalog, ingest, processed, star
from lakeshore.session import list_files, work_dir
from lakeshore.sources.partitioned import read_partitioned, write_partitioned
from lakeshore.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_partition_pruning_reaches_the_scan(spark, small):
    path = work_dir(spark, "prune_test")
    star.write_orders_by_year(read_table(spark, small, "orders"), path)
    df = read_partitioned(spark, path, F.col("order_year").isin(1996, 1997))
    text = plan_text(df)
    assert "PartitionFilters: [order_year" in text and "IN (1996,1997)" in text


def test_new_partition_visible_after_refresh(spark, small):
    path = work_dir(spark, "refresh_test")
    base = spark.range(5).withColumn("d", F.lit("a"))
    write_partitioned(base, path, ["d"])
    catalog.ensure_database(spark)
    catalog.register_external(spark, "lake.refresh_probe", path, "id bigint, d string", "d")
    assert spark.table("lake.refresh_probe").count() == 5
    write_partitioned(spark.range(3).withColumn("d", F.lit("b")), path, ["d"], mode="append", dynamic=False)
    spark.sql("REFRESH TABLE lake.refresh_probe")
    assert spark.table("lake.refresh_probe").count() == 8
    spark.sql("DROP TABLE lake.refresh_probe")
    assert list_files(spark, path, ".parquet"), "dropping an external table keeps its files"


def test_ingest_rerun_replaces_partitions(spark, small):
    base = work_dir(spark, "rerun_test")
    raw = read_table(spark, small, "ticks_raw")
    first = ingest.ingest_ticks(spark, raw, f"{base}/p", f"{base}/q").count()
    again = ingest.ingest_ticks(spark, raw, f"{base}/p", f"{base}/q").count()
    assert first == again > 0


def test_managed_table_rerun_and_drop(spark, small):
    spark.sql("DROP TABLE IF EXISTS lake.wallets")
    n = catalog.catalog_managed_table(spark, small).count()
    assert catalog.catalog_managed_table(spark, small).count() == n
    location = spark.sql("DESCRIBE TABLE EXTENDED lake.wallets").filter("col_name = 'Location'").first()[1]
    spark.sql("DROP TABLE lake.wallets")
    assert not list_files(spark, location, ".parquet"), "dropping a managed table removes its data"


def test_bucketed_join_has_no_exchange(spark, small):
    text = plan_text(catalog.wallets_bucketed_join(spark, small))
    assert "SortMergeJoin" in text and "Exchange" not in text


def test_compaction_bounds_files(spark, small):
    out = processed.processed_compact(spark, small)
    assert out.count() == ingest.load_clean_ticks(spark, small).count()
    path = out.inputFiles()[0].split("/trade_date=")[0]
    sizes = {str(r._p): r._bytes for r in partition_sizes(spark.read.parquet(path), "trade_date").collect()}
    counts = files_per_partition(spark, path, "trade_date")
    for part, n in counts.items():
        key = part.split("=", 1)[1]
        assert n <= max(1, -(-sizes[key] // 134217728)) + 1


def test_replace_where_rejects_foreign_day(spark, small):
    from lakeshore.operators.changes import ReplaceWhereError
    base = processed.build_processed(spark, read_table(spark, small, "ticks_raw"), "replace_reject")
    before = read_partitioned(spark, base).count()
    new = ingest.load_clean_ticks(spark, small).select(*ingest.tk.PROCESSED_COLUMNS)
    with pytest.raises(ReplaceWhereError):
        processed.replace_day(spark, base, new, F.col("trade_date") == F.lit(processed.REPLACE_DAY))
    assert read_partitioned(spark, base).count() == before


def test_zorder_keeps_rows_and_narrows_files(spark, small):
    out = processed.processed_zorder(spark, small, files=4)
    assert out.count() == ingest.load_clean_ticks(spark, small).count()
    width = lambda c: F.max(c) - F.min(c)
    spans = [width(F.unix_micros("trade_ts")).alias("times"), width("account_id").alias("accounts")]
    whole, files = out.agg(*spans).first(), out.groupBy("_metadata.file_path").agg(*spans).collect()
    assert len(files) == 4
    # Files cover less than half of the plane of accounts and times on average; where one
    # ends is drawn from a sample, so single files can be wider.
    assert sum(f.times * f.accounts for f in files) < 0.5 * len(files) * whole.times * whole.accounts


def test_backup_never_overwrites_and_restore_verifies(spark, small):
    manifest, dest = catalog.backup_tables(spark, small)
    assert {r["table_name"] for r in manifest.collect()} == set(catalog.BACKUP_TABLES)
    with pytest.raises(bk.BackupExistsError):
        bk.backup(spark, {"wallets": read_table(spark, small, "wallets")}, dest)
    db = "restore_probe"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    first = {r["table_name"]: (r["status"], r["matches"]) for r in bk.restore(spark, dest, db).collect()}
    assert all(v == ("restored", True) for v in first.values())
    second = {r["table_name"]: r["status"] for r in bk.restore(spark, dest, db).collect()}
    assert set(second.values()) == {"exists"}
    assert bk.restore(spark, dest + "_missing", db + "_none").count() == 0
    assert not spark.catalog.databaseExists(db + "_none")


def test_checksum_tells_null_positions_apart(spark):
    a = spark.createDataFrame([("a", None)], "x string, y string")
    b = spark.createDataFrame([(None, "a")], "x string, y string")
    assert bk.table_checksum(a)[1] != bk.table_checksum(b)[1]
    c = spark.createDataFrame([("p", "q"), ("r", "s")], "x string, y string")
    d = spark.createDataFrame([("r", "s"), ("p", "q")], "x string, y string")
    assert bk.table_checksum(c) == bk.table_checksum(d)
