"""Trades stored slice by slice against all of them at once, with made-up corrections."""

import datetime as dt
import random

import pytest

from lakeshore.plans import arrivals
from lakeshore.plans.ingest import clean_ticks
from lakeshore.plans.trading import daily_symbol_activity
from lakeshore.session import work_dir
from lakeshore.sources.schemas import TICKS_RAW

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_ticks(seed, rows=160):
    """Few trades, sent again and again with another day, symbol, side, account or price."""
    draw = random.Random(seed)
    return [(draw.randint(1, 25), draw.choice(["northex", "kelvo"]), draw.choice(["QRT-USD", "zel/eur"]),
             START + dt.timedelta(days=draw.randint(0, 3), hours=draw.randint(0, 23)) if draw.random() > 0.05 else None,
             START + dt.timedelta(days=5, minutes=i // 3), draw.choice(["1.5", "2", "n/a"]), draw.choice(["1", "3.25"]),
             draw.choice(["buy", "s"]), draw.choice([1, 2, None]), f"/landing/{i % 4}.csv", i, None) for i in range(rows)]


def same(one, other):
    columns = one.columns
    return sorted(map(str, one.collect())) == sorted(map(str, other.select(*columns).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_view_equals_a_rebuild_after_every_slice(spark, seed):
    rows, path = made_up_ticks(seed), work_dir(spark, "view")
    draw, cut = random.Random(seed), 0
    while cut < len(rows):
        start, cut = cut, cut + draw.choice([1, 20, 60])
        view = arrivals.take_slice(spark, path, spark.createDataFrame(rows[start:cut], TICKS_RAW))
        so_far = clean_ticks(spark.createDataFrame(rows[:cut], TICKS_RAW))
        assert same(view, daily_symbol_activity(so_far))
    store = arrivals.trade_store(spark, f"{path}/trades")
    assert same(store.read(), so_far)
    version = store.version()
    arrivals.take_slice(spark, path, spark.createDataFrame(rows[:50], TICKS_RAW))
    assert store.version() == version


def tick(tick_id, day, minute, price="1"):
    return (tick_id, "kelvo", "QRT-USD", START + dt.timedelta(days=day), START + dt.timedelta(days=5, minutes=minute),
            price, "1", "buy", 1, "/landing/a.csv", minute, None)


def test_only_days_with_changed_trades_are_written(spark):
    path = work_dir(spark, "view")
    store = arrivals.trade_store(spark, f"{path}/trades")
    view = arrivals.DailyView(spark, f"{path}/daily", store)
    for rows, dates in [([tick(1, 0, 1), tick(2, 1, 2), tick(3, 2, 3)], [2, 3, 4]), ([tick(1, 0, 1)], []),
                        ([tick(3, 3, 4)], [4, 5]), ([tick(1, 0, 0, "7")], []), ([tick(2, 1, 9, "n/a")], [])]:
        names = [f"trade_date=2026-03-0{date}" for date in dates]
        assert arrivals.fold_trades(store, clean_ticks(spark.createDataFrame(rows, TICKS_RAW))) == names
        assert view.refresh() == names
    assert sorted(row.trade_date.day for row in view.read().collect()) == [2, 3, 5]  # the last trade of the 4th moved away
    # A view that was stopped before its refresh catches up with all it missed.
    arrivals.fold_trades(store, clean_ticks(spark.createDataFrame([tick(4, 0, 10)], TICKS_RAW)))
    arrivals.fold_trades(store, clean_ticks(spark.createDataFrame([tick(5, 1, 11)], TICKS_RAW)))
    assert view.refresh() == ["trade_date=2026-03-02", "trade_date=2026-03-03"]
    assert same(view.read(), daily_symbol_activity(store.read()))
