"""Sketches and frequent items against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.sketches import distinct_sketch, estimate, frequent_items, merge_sketches
from lakeshore.plans.activity import active_between, store_daily_accounts
from lakeshore.session import work_dir


def test_estimates_of_merged_sketches_are_close_and_do_not_depend_on_order(spark):
    rows = spark.range(60_000).select((F.col("id") % 3).alias("part"), F.expr("id - id % 2").alias("v"))
    for k, allowed in ((100_000, 0), (1024, 0.15)):
        parts = distinct_sketch(rows, ["part"], "v", k)
        found = [merge_sketches(parts.repartition(n).withColumn("all", F.lit(1)), ["all"], k).groupBy("all").agg(estimate(k).alias("n")).first().n
                 for n in (1, 7)]
        assert found[0] == found[1] and abs(found[0] - 30_000) <= allowed * 30_000


def test_any_range_of_days_is_counted_from_the_summaries(spark):
    first = dt.date(2026, 3, 1)
    trades = [(first + dt.timedelta(days=i % 9 * 2), None if i % 9 == 4 else i * i % 101) for i in range(700)]
    path = work_dir(spark, "daily")
    store_daily_accounts(spark.createDataFrame(trades, "trade_date date, account_id long"), path)
    spans = [(first + dt.timedelta(days=a), first + dt.timedelta(days=b)) for a in range(-1, 18, 3) for b in range(a, 20, 4)]
    found = active_between(spark, path, spark.createDataFrame(spans, "first_day date, last_day date"))
    assert {(r.first_day, r.last_day): r.active for r in found.collect()} == {
        (a, b): len({account for day, account in trades if a <= day <= b and account is not None}) for a, b in spans}


@pytest.mark.parametrize("partitions", [1, 6])
def test_no_frequent_value_is_missed_at_few_counters(spark, partitions):
    rows = spark.range(40_000).select(F.when(F.col("id") % 5 == 0, "a").otherwise("b").alias("g"), F.expr(
        "CASE WHEN id % 16 < 3 THEN id % 16 WHEN id % 97 = 0 THEN NULL ELSE 1000 + id END").alias("v")).repartition(partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    try:
        found = {(r.g, r.v): r for r in frequent_items(rows, "g", "v", 0.05, 0.01).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    exact = {(r.g, r.v): r["count"] for r in rows.where("v is not null").groupBy("g", "v").count().collect()}
    totals = {g: sum(n for (h, _), n in exact.items() if h == g) for g in "ab"}
    assert {key for key, n in exact.items() if n > 0.05 * totals[key[0]]} <= set(found)
    for (g, v), row in found.items():
        assert row.rows == totals[g] and row.low <= exact[g, v] <= row.high <= row.low + 0.01 * totals[g]
        assert exact[g, v] > 0.04 * totals[g]
