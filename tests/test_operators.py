"""Generic operators against brute-force computations on small inputs built here.

Sizes are chosen to exercise the split paths: blocks of a few rows, buckets of a
few seconds, so context rows and cross-bucket fallbacks are really used.
"""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.operators import sequence as seq
from lakeshore.operators.dedup import pick_per_key
from lakeshore.operators.joins import asof_join, interval_join
from lakeshore.operators.layout import value_ranks
from lakeshore.operators.topk import top_k_per_group

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def ts(sec: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=sec)


# ---------------------------------------------------------------- quantiles


# ---------------------------------------------------------------- ordered windows

def _trades(spark, n=300, symbols=("X", "Y")):
    rnd = random.Random(3)
    rows = [(f"v{rnd.randint(0, 2)}", i, rnd.choice(symbols), ts(rnd.randint(0, 4000)),
             Decimal(rnd.randint(100, 999)) / 100) for i in range(n)]
    return spark.createDataFrame(rows, "venue string, tick_id long, symbol string, trade_ts timestamp, "
                                       "price decimal(10,2)")


def test_sequence_blocks_equal_plain_windows(spark):
    df = _trades(spark)
    s = seq.sequence_rows(df, ["symbol"], "trade_ts", ["venue", "tick_id"], bucket_seconds=300,
                          prefix_sums={"cum": "price"})
    b = seq.with_context_blocks(s, ["symbol"], before=4, after=1, block_rows=7)
    w = seq.block_window(["symbol"])
    got = seq.own_rows(b.select("*", F.lag("tick_id").over(w).alias("prev"),
                                F.lead("tick_id").over(w).alias("nxt"),
                                F.avg("price").over(w.rowsBetween(-4, 0)).alias("ma")))
    plain = Window.partitionBy("symbol").orderBy("trade_ts", "venue", "tick_id")
    want = df.select("tick_id", F.lag("tick_id").over(plain).alias("prev"), F.lead("tick_id").over(plain).alias("nxt"),
                     F.avg("price").over(plain.rowsBetween(-4, 0)).alias("ma"),
                     F.sum("price").over(plain.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.row_number().over(plain).alias("_seq"))
    a = sorted(got.select("tick_id", "prev", "nxt", "ma", "cum", "_seq").collect())
    e = sorted(want.select("tick_id", "prev", "nxt", "ma", "cum", "_seq").collect())
    assert a == e


def test_time_context_buckets_equal_range_window(spark):
    df = _trades(spark).withColumn("_us", F.unix_micros("trade_ts"))
    b = seq.time_context_buckets(df, ["symbol"], "trade_ts", 60)
    w = Window.partitionBy("symbol", "_tb").orderBy("_us").rangeBetween(-60_000_000, 0)
    got = b.select("tick_id", "_own", F.count(F.lit(1)).over(w).alias("n")).filter("_own").drop("_own")
    plain = Window.partitionBy("symbol").orderBy("_us").rangeBetween(-60_000_000, 0)
    want = df.select("tick_id", F.count(F.lit(1)).over(plain).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_trailing_totals_equal_range_window(spark):
    df = _trades(spark)
    got = seq.trailing_totals(df, ["symbol"], ["venue", "tick_id"], "trade_ts", "price", 60)
    plain = Window.partitionBy("symbol").orderBy(F.unix_micros("trade_ts")).rangeBetween(-60_000_000, 0)
    want = df.select("venue", "tick_id", F.sum("price").over(plain), F.count(F.lit(1)).over(plain))
    assert sorted(got.select("venue", "tick_id", "_total", "_rows").collect()) == sorted(want.collect())


def test_value_ranks_follow_the_order_over_all_tasks(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 7 > 0, F.sha2(F.col("id").cast("string"), 256)).alias("name"))
    ranked = value_ranks(df.union(df), "name").where("name is not null").orderBy("name").collect()
    assert [r["_rank"] for r in ranked] == list(range(1, len(ranked) + 1))  # null comes first


def test_top_k_per_group_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("ab"), i, rnd.randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, id long, score long")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 5, salt_cols=["id"], salts=4)
    got = sorted((r["g"], r["pos"], r["id"]) for r in got.collect())
    want = []
    for g in "ab":
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_pick_per_key_latest_and_earliest(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "c"), ("k", 2, "b"), ("j", 5, None)],
                               "key string, t long, v string")
    latest = {r["key"]: r["v"] for r in pick_per_key(df, ["key"], ["t"], latest=True).collect()}
    earliest = {r["key"]: r["v"] for r in pick_per_key(df, ["key"], ["t"], latest=False).collect()}
    assert latest == {"k": "c", "j": None}
    assert earliest == {"k": "a", "j": None}


# ---------------------------------------------------------------- joins

def test_asof_join_brute_force(spark):
    rnd = random.Random(5)
    left = [(i, rnd.choice([1, 2, 3]), ts(rnd.randint(0, 3000))) for i in range(150)]
    right = [(100 + j, rnd.choice([1, 2]), ts(rnd.randint(0, 3000))) for j in range(60)]
    right += [(999, 1, right[0][2])]  # same instant as another change: larger sequence wins
    ldf = spark.createDataFrame(left, "id long, acct long, t timestamp")
    rdf = spark.createDataFrame(right, "seq long, acct long, ct timestamp")
    got = asof_join(ldf, rdf, ["acct"], ["id"], "t", "ct", ["seq"], ["seq"], bucket_seconds=120)
    got = {r["id"]: r["seq"] for r in got.collect()}
    for i, a, t in left:
        cands = [(ct, s) for s, acct, ct in right if acct == a and ct <= t]
        assert got[i] == (max(cands)[1] if cands else None)


def test_interval_join_brute_force(spark):
    rnd = random.Random(9)
    points = [(rnd.choice([1, 2]), ts(rnd.randint(0, 5000))) for _ in range(120)]
    iv = []
    for c in range(30):
        s = rnd.randint(0, 4000)
        e = None if c % 7 == 0 else s + rnd.randint(-100, 2000)  # some open, some with end before start
        iv.append((c, rnd.choice([1, 2]), ts(s), ts(e) if e is not None else None))
    pdf = spark.createDataFrame(points, "host long, bt timestamp").distinct()
    idf = spark.createDataFrame(iv, "cid long, host long, st timestamp, et timestamp")
    got = interval_join(pdf, idf, ["host"], "bt", "st", "et", bin_seconds=600,
                        open_end_until=F.lit(ts(5000)))
    got = sorted((r["cid"], r["bt"]) for r in got.collect())
    want = sorted({(c, p) for c, h, s, e in iv for hh, p in points
                   if hh == h and s <= p and (e is None or p < e)})
    got_utc = sorted((c, b.replace(tzinfo=dt.timezone.utc)) for c, b in got)
    assert got_utc == want


# ---------------------------------------------------------------- merge and row-level changes

def _target(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", None)], "k long, v string, n long")


def test_merge_clauses_in_order(spark):
    src = spark.createDataFrame([(1, "A", 11, "U"), (2, None, None, "D"), (4, "d", 40, "I"), (None, "z", 0, "I")],
                                "k long, v string, n long, op string")
    sets = {"k": ch.scol("k"), "v": ch.scol("v"), "n": ch.scol("n")}
    out = ch.merge(_target(spark), src, ["k"], [
        ch.when_matched_delete(ch.scol("op") == "D"),
        ch.when_matched_update(sets),
        ch.when_not_matched_insert(sets, ch.scol("op") == "I"),
    ])
    rows = sorted(out.collect(), key=lambda r: (r["k"] is None, r["k"]))
    assert [tuple(r) for r in rows] == [(1, "A", 11), (3, "c", None), (4, "d", 40), (None, "z", 0)]


def test_merge_rejects_ambiguous_source(spark):
    src = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "k long, v string, n long")
    with pytest.raises(ch.MergeConflictError):
        ch.merge(_target(spark), src, ["k"], [ch.when_matched_update({"v": ch.scol("v")})])


def test_merge_with_empty_source_keeps_target(spark):
    src = spark.createDataFrame([], "k long, v string, n long")
    out = ch.merge(_target(spark), src, ["k"], [ch.when_matched_delete()])
    assert sorted(out.collect()) == sorted(_target(spark).collect())


def test_update_and_delete_null_predicates(spark):
    t = _target(spark)
    up = ch.update(t, F.col("n") > 15, {"v": F.concat(F.col("v"), F.lit("!")), "n": F.col("n") + 1})
    assert sorted(tuple(r) for r in up.collect()) == [(1, "a", 10), (2, "b!", 21), (3, "c", None)]
    kept = ch.delete(t, F.col("n") > 15)
    assert sorted(r["k"] for r in kept.collect()) == [1, 3]  # the null predicate keeps row 3


def test_replace_where_rejects_rows_outside(spark):
    t = _target(spark)
    new = spark.createDataFrame([(5, "e", 50)], "k long, v string, n long")
    with pytest.raises(ch.ReplaceWhereError):
        ch.replace_where(t, new, F.col("k") < 3)
    ok = ch.replace_where(t, spark.createDataFrame([(2, "B", 2)], "k long, v string, n long"), F.col("k") < 3)
    assert sorted(tuple(r) for r in ok.collect()) == [(2, "B", 2), (3, "c", None)]


def test_append_schema_rules(spark):
    t = _target(spark)
    extra = spark.createDataFrame([(9, "x", 1, 7)], "k long, v string, n long, src long")
    with pytest.raises(ch.SchemaMismatchError):
        ch.append(t, extra, merge_schema=False)
    out = ch.append(t, extra, merge_schema=True)
    assert out.columns == ["k", "v", "n", "src"]
    assert out.filter(F.col("src").isNull()).count() == 3
    wrong = spark.createDataFrame([(9, 1, 1)], "k long, v long, n long")
    with pytest.raises(ch.SchemaMismatchError):
        ch.append(t, wrong, merge_schema=True)


def test_constraint_report_counts_null_as_violation(spark):
    t = _target(spark)
    rep = {r["rule"]: (r["violations"], r["passes"])
           for r in ch.constraint_report(t, {"n_pos": F.col("n") > 0, "k_set": F.col("k").isNotNull()}).collect()}
    assert rep == {"n_pos": (1, False), "k_set": (0, True)}
