"""Reports whose results are stated as bounds: approximate counts and quantiles,
samples, and path parsing checked against a plain-Python reading of each path."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import catalog, storage, trading
from lakeshore.plans.ingest import load_clean_ticks
from lakeshore.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_accounts_within_stated_error(spark, data):
    got = trading.approx_accounts_per_symbol(spark, data)
    exact = (load_clean_ticks(spark, data).groupBy("symbol", "trade_date")
             .agg(F.count_distinct("account_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = got.join(exact, ["symbol", "trade_date"]).collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert r["ticks"] == r["n"]
        assert abs(r["approx_accounts"] - r["exact"]) <= 0.15 * r["exact"]
    again = sorted(tuple(r) for r in trading.approx_accounts_per_symbol(spark, data).collect())
    assert again == sorted(tuple(r) for r in got.collect())


def test_stratified_sample_size_and_repeatability(spark, data):
    sample = trading.ticks_stratified_sample(spark, data)
    assert sample.groupBy("venue", "tick_id").count().filter("count > 1").count() == 0
    n = {r["symbol"]: r["count"] for r in load_clean_ticks(spark, data).groupBy("symbol").count().collect()}
    k = {r["symbol"]: r["count"] for r in sample.groupBy("symbol").count().collect()}
    for sym, total in n.items():
        bound = 4 * math.sqrt(0.0099 * total) + 1
        assert abs(k.get(sym, 0) - 0.01 * total) <= bound
    assert sorted(tuple(r) for r in trading.ticks_stratified_sample(spark, data).collect()) == \
        sorted(tuple(r) for r in sample.collect())


def _python_path(path):
    segs = path.lstrip("/").split("/")
    name = segs[-1]
    parts = {}
    for s in segs[:-1]:
        if "=" in s:
            k, v = s.split("=", 1)
            parts.setdefault(k, v)
    ext = name.rsplit(".", 1)[1] if "." in name else None
    return segs[0], name, ext, parts, len(segs)


def test_path_partitions_match_plain_split(spark, data):
    got = {r["file_id"]: r for r in storage.path_partitions(spark, data).collect()}
    files = read_table(spark, data, "fs_files").select("file_id", "path").collect()
    for f in files:
        zone, name, ext, parts, depth = _python_path(f["path"])
        r = got[f["file_id"]]
        assert (r["zone"], r["file_name"], r["extension"], dict(r["partitions"]), r["depth"]) == \
            (zone, name, ext, parts, depth)


def test_sorted_ticks_are_range_partitioned(spark, data):
    df = trading.ticks_sorted_by_symbol(spark, data, partitions=8)
    per_part = df.select(F.spark_partition_id().alias("p"), "symbol", "trade_ts").rdd.glom().collect()
    last = None
    for rows in per_part:
        keys = [(r["symbol"], r["trade_ts"]) for r in rows]
        assert keys == sorted(keys)
        if keys:
            if last is not None:
                assert last <= keys[0]
            last = keys[-1]


def test_script_transform_pipes_every_row(spark, data):
    out = catalog.hive_udf_transform(spark, data)
    assert out.count() == read_table(spark, data, "ticks_raw").count()
    assert out.filter(F.col("symbol_upper") != F.upper(F.col("symbol_upper"))).count() == 0


def test_venue_pivot_round_trips_to_long_form(spark, data):
    wide = trading.venue_volume_pivot(spark, data)
    long = trading.venue_volume_long(wide)
    want = (load_clean_ticks(spark, data).groupBy("symbol", "venue")
            .agg(F.sum("qty").cast("decimal(38,8)").alias("volume")))
    assert sorted(tuple(r) for r in long.select("symbol", "venue", "volume").collect()) == \
        sorted(tuple(r) for r in want.select("symbol", "venue", "volume").collect())
