"""Lookups through a file index against filters on the whole table."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.file_index import FileIndex
from lakeshore.operators.layout import cluster
from lakeshore.session import work_dir

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
COLUMNS = ["symbol", "account", "at"]


@pytest.fixture(scope="module")
def index(spark):
    # Made-up trades: one account holds a third of them, one symbol a fifth.
    draw = random.Random(9)
    rows = [(i, "HOT" if draw.random() < 0.2 else f"S{draw.randint(0, 300)}" if i % 50 else None,
             1 if draw.random() < 0.33 else None if i % 40 == 0 else 10**9 + draw.randint(0, 3000),
             START + dt.timedelta(seconds=draw.randint(0, 900_000)) if i % 60 else None) for i in range(30_000)]
    table, path = spark.createDataFrame(rows, "id long, symbol string, account long, at timestamp"), work_dir(spark, "clustered")
    cluster(table, COLUMNS, path, 64)
    return FileIndex(spark, path, f"{path}-index").build(COLUMNS)


# 64 files are four ranges of each column, so one value should lie in about a quarter of
# them, and some more where a file spans two ranges.
@pytest.mark.parametrize("lookup, condition, most", [
    ({"equal": {"symbol": "S7"}}, "symbol = 'S7'", 0.4),
    ({"equal": {"symbol": "HOT"}}, "symbol = 'HOT'", 0.5),
    ({"equal": {"account": 10**9 + 77}}, f"account = {10**9 + 77}", 0.3),
    ({"equal": {"account": 1}}, "account = 1", 0.6),
    ({"equal": {"account": 5}}, "account = 5", 0.1),
    ({"equal": {"symbol": "none"}}, "symbol = 'none'", 0.1),
    ({"between": {"at": (START, START + dt.timedelta(hours=2))}}, "at < timestamp'2026-03-01 02:00:00'", 0.4),
    ({"equal": {"symbol": "HOT"}, "between": {"at": (START, START + dt.timedelta(hours=9))}},
     "symbol = 'HOT' and at < timestamp'2026-03-01 09:00:00'", 0.2)])
def test_lookup_finds_all_rows_in_a_share_of_the_files(spark, index, lookup, condition, most):
    table = spark.read.parquet(index.path)
    found = index.read(**lookup)
    assert sorted(map(str, found.collect())) == sorted(map(str, table.where(condition).collect()))
    files = table.select(F.input_file_name()).distinct().count()
    assert files > 50 and len(index.files(**lookup)) <= most * files


def test_rows_stay_whole(spark, index):
    assert spark.read.parquet(index.path).agg(F.count("*"), F.sum("id")).first() == (30_000, 30_000 * 29_999 // 2)


def test_empty_table(spark):
    path = work_dir(spark, "clustered")
    cluster(spark.createDataFrame([], "symbol string, account long"), ["symbol", "account"], path, 4)
    index = FileIndex(spark, path, f"{path}-index").build(["symbol", "account"])
    assert index.read(equal={"symbol": "x"}).isEmpty()


def test_filters_are_kept_in_words(spark, index):
    words = spark.read.parquet(f"{index.index_path}/values/account")
    assert dict(words.dtypes)["_bits"] == "bigint"
    assert words.groupBy("_file", "_word").count().where("count > 1").isEmpty()
