"""Rows at the edges: large numbers, null keys, odd partition values, files out of order."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import ticks as tk
from lakeshore.operators.layout import compact, files_per_partition
from lakeshore.operators.sequence import sequence_rows
from lakeshore.plans import catalog
from lakeshore.plans.ingest import register_tick_rules
from lakeshore.session import list_files, work_dir
from lakeshore.sources.schemas import TICKS_RAW

START = datetime(2026, 3, 1)


@pytest.mark.parametrize("price,qty", [
    ("1234567890123.12345678", "9876543210987.87654321"), ("0.00000001", "0.5"), ("0.00000001", "0.49999999"),
    ("3.5", "12345678901"), ("9999999999999999.99999999", "0.00000001"), ("1", "100000000.00000001")])
def test_notional_is_exact_for_large_numbers(spark, price, qty):
    row = spark.createDataFrame([(price, qty)], "p string, q string").select(
        tk.notional(F.col("p").cast("decimal(24,8)"), F.col("q").cast("decimal(24,8)")).alias("n")).first()
    from decimal import ROUND_HALF_UP, localcontext
    with localcontext() as exact:
        exact.prec = 60
        assert row.n == (Decimal(price) * Decimal(qty)).quantize(Decimal("1e-8"), ROUND_HALF_UP)


def test_managed_table_follows_its_source(spark, data_root):
    for name in ("sf0.01", "sf0.001"):
        rows = spark.read.parquet(f"{data_root}/{name}/wallets.parquet").count()
        assert catalog.catalog_managed_table(spark, f"{data_root}/{name}").count() == rows


def test_piped_rows_change_only_the_symbol(spark, sf0001):
    piped = catalog.hive_udf_transform(spark, sf0001).select("venue", "tick_id", "symbol_upper")
    source = spark.read.parquet(f"{sf0001}/ticks_raw.parquet").select("venue", "tick_id", F.upper("symbol"))
    assert piped.exceptAll(source).count() == 0 and piped.count() == source.count()


def test_compaction_keeps_null_and_escaped_partitions(spark):
    root = work_dir(spark, "compaction")
    rows = spark.range(4000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("filler"),
                                    F.element_at(F.array(F.lit(None).cast("string"), F.lit("a:b/c"), F.lit("plain")), (F.col("id") % 3 + 1).cast("int")).alias("part"))
    rows.repartition(6).write.partitionBy("part").parquet(f"{root}/small")
    compact(spark, f"{root}/small", f"{root}/large", "part", target_bytes=40_000)
    assert spark.read.parquet(f"{root}/large").exceptAll(rows.select("id", "filler", "part")).count() == 0
    assert spark.read.parquet(f"{root}/large").count() == 4000
    assert all(1 < n <= 10 for n in files_per_partition(spark, f"{root}/large", "part").values())


def test_sequence_keeps_null_keys(spark):
    rows = spark.createDataFrame([(k, START + timedelta(minutes=i), i) for i, k in enumerate([None, "a", None, "a", None])], "k string, t timestamp, i int")
    assert {(r.k, r.i, r._seq) for r in sequence_rows(rows, ["k"], "t", ["i"]).collect()} == \
        {(None, 0, 1), ("a", 1, 1), (None, 2, 2), ("a", 3, 2), (None, 4, 3)}


def landed(spark, folder: str, trades: list[tuple[int, float, float]]) -> None:
    """One landing file of made-up trades: id, minute of the trade, minute of arrival."""
    rows = [("v", i, "AAA-USD", START + timedelta(minutes=t), START + timedelta(minutes=a), "2", "3", "buy", 1, f"/f{i}.csv", 1, None) for i, t, a in trades]
    names = ["venue", "tick_id", "symbol", "trade_ts", "ingest_ts", "price", "qty", "side", "account_id", "src_file", "line_no", "attrs"]
    values = [dict(zip(names, r)) for r in rows]
    spark.createDataFrame([tuple(v[f.name] for f in TICKS_RAW) for v in values], TICKS_RAW).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("number, valid", [("1.5", True), (" 1.5 ", True), ("1.5\n", False), ("\n1.5", False), ("1.5\r\n", False)])
def test_line_breaks_are_no_part_of_a_number(spark, number, valid):
    register_tick_rules(spark)
    row = spark.createDataFrame([(number,)], "n string").select(
        tk.is_plain_positive_decimal(F.col("n")), F.expr("tick_number(n) IS NOT NULL")).first()
    assert tuple(row) == (valid, valid)
    assert not spark.createDataFrame([("QRT-USD\n",)], "s string").where(F.col("s").rlike(tk.KNOWN_SYMBOL_PATTERN)).count()


def test_compaction_writes_every_file_in_a_task_of_its_own(spark):
    root = work_dir(spark, "compact_tasks")
    spark.range(40_000).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{root}/small")
    compact(spark, f"{root}/small", f"{root}/large", "part", target_bytes=10_000)
    tasks = [f.rsplit("/", 1)[-1].split("-")[1] for f in list_files(spark, f"{root}/large", ".parquet")]
    assert len(tasks) > 8 and len(set(tasks)) == len(tasks)
