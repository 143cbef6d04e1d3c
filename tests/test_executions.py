"""Matched quantities and dominance counts against plain loops over made-up trades."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.dominance import count_dominating
from lakeshore.operators.scans import ranged, run_over, running
from lakeshore.plans.executions import realised_profit

EXACT = Context(prec=60)
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TRADES = "account_id long, symbol string, trade_ts timestamp, venue string, tick_id long, side string, price decimal(24,8), qty decimal(24,8)"


def plain_profit(trades):
    queues, rows = defaultdict(deque), defaultdict(lambda: [Decimal(0)] * 4)
    for account, symbol, *_, side, price, qty in sorted((t for t in trades if t[0] is not None), key=lambda t: t[2:5]):
        row, queue = rows[account, symbol], queues[account, symbol]
        if side == "buy":
            queue.append([qty, price])
            row[2] += qty
            continue
        while qty and queue:
            taken = min(qty, queue[0][0])
            gain = EXACT.multiply(taken, price - queue[0][1]).quantize(Decimal("1e-8"), ROUND_HALF_UP, EXACT)
            row[0] = EXACT.add(row[0], gain)
            row[1] += taken
            row[2] -= taken
            qty -= taken
            queue[0][0] -= taken
            if not queue[0][0]:
                queue.popleft()
        row[3] += qty
    return sorted((*key, *row) for key, row in rows.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_profit_equals_a_queue(spark, seed):
    draw = random.Random(seed)
    amounts = [Decimal("1"), Decimal("2"), Decimal("0.5"), Decimal("3.00000001"), Decimal("123456789012.12345678")]
    trades = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice(["A", "B"]), START + dt.timedelta(seconds=draw.randint(0, 99)), draw.choice("xy"), i,
               draw.choice(["buy", "sell"]), draw.choice(amounts), draw.choice(amounts)) for i in range(500)]
    trades += [(9, "C", START, "x", 900, "sell", amounts[0], amounts[1]), (10, "C", START, "x", 901, "buy", amounts[0], amounts[1])]
    found = realised_profit(spark.createDataFrame(trades, TRADES))
    assert sorted(map(tuple, found.collect())) == plain_profit(trades)


def test_dominance_equals_comparing_all_pairs(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice("aaab"), draw.randint(0, 40), draw.randint(0, 40)) for i in range(600)] + [(900, "z", 1, 1)]
    found = count_dominating(spark.createDataFrame(rows, "id long, g string, x int, y int"), ["g"], ["id"], "x", "y")
    expected = {(i, g, x, y, sum(h == g and u > x and v > y for _, h, u, v in rows), sum(h == g for _, h, _, _ in rows)) for i, g, x, y in rows}
    assert set(map(tuple, found.collect())) == expected


def test_dominance_across_blocks_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice("aab"), draw.randint(0, 40), draw.randint(0, 40)) for i in range(300)] + [(900, "z", 1, 1)]
    found = count_dominating(spark.createDataFrame(rows, "id long, g string, x int, y int"), ["g"], ["id"], "x", "y", block_bits=4)
    expected = {(i, g, x, y, sum(h == g and u > x and v > y for _, h, u, v in rows), sum(h == g for _, h, _, _ in rows)) for i, g, x, y in rows}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_one_busy_key_fills_many_ranges(spark):
    rows = spark.range(100_000).select(F.lit(1).alias("k"), "id", (F.col("id") % 7).alias("v"))
    found = running(rows, ["k"], [F.col("id").asc()], {"total": ("sum", "v"), "most": ("max", "v")}).where("id in (0, 50000, 99999)")
    assert sorted((r.id, r.total, r.most) for r in found.collect()) == [(i, sum(j % 7 for j in range(i + 1)), min(i, 6)) for i in (0, 50000, 99999)]


def test_runs_in_both_directions_share_one_cut(spark):
    rows = spark.range(1000).select(F.lit(1).alias("k"), "id", (F.col("id") % 7).alias("v"))
    so_far = run_over(ranged(rows, ["k"], [F.col("id").asc()]), ["k"], [F.col("id").asc()], {"total": ("sum", "v")})
    found = run_over(so_far, ["k"], [F.col("id").desc()], {"next": ("min", "id")}, with_own=False, backwards=True)
    assert sorted((r.id, r.total, r.next) for r in found.collect()) == [
        (i, sum(j % 7 for j in range(i + 1)), i + 1 if i < 999 else None) for i in range(1000)]
