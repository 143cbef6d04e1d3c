"""Stream jobs on small landing files written here: after stops, restarts and a
re-delivered file, each final result equals its batch counterpart."""

import datetime as dt
import os
from decimal import Decimal
from lakeshore.session import local_path, work_dir
from lakeshore.sources.schemas import SPARK_LOG_LINES, TICKS_RAW
from lakeshore.streaming import eventlog as sev

T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def raw(tick_id, venue, symbol, trade_min, ingest_min, price, qty, side, account, src, line, attrs=None):
    return (tick_id, venue, symbol, at(trade_min) if trade_min is not None else None, at(ingest_min),
            price, qty, side, account, src, line, attrs)


# Landing rows made up for the test: redeliveries, a corrected re-send, junk values.
BATCH_1 = [
    raw(1, "northex", "qrt-usd ", 0, 1, "10.5", "2", "buy", 7, "/landing/a.csv", 1),
    raw(2, "northex", "QRT/USD", 3, 4, "10.7", "1", "s", 7, "/landing/a.csv", 2),
    raw(3, "kelvo", "ZEL-EUR", 5, 6, "n/a", "1", "buy", 8, "/landing/a.csv", 3),
    raw(4, "kelvo", "ZEL-EUR", 20, 21, " 3.25 ", "4", "BUY", None, "/landing/a.csv", 4),
    raw(5, "amari", "ZEL-EUR", None, 22, "3.3", "1", "sell", 8, "/landing/a.csv", 5),
]
BATCH_2 = [
    raw(2, "northex", "QRT-USD", 3, 30, "10.9", "1", "sell", 7, "/landing/b.csv", 1),
    raw(1, "northex", "QRT-USD", 0, 31, "10.5", "2", "buy", 7, "/landing/b.csv", 2),
    raw(6, "northex", "QRT-USD", 40, 41, "11", "3", "buy", 9, "/landing/b.csv", 3),
]


def land(spark, rows, directory, name):
    path = os.path.join(local_path(directory), name)
    spark.createDataFrame(rows, TICKS_RAW).coalesce(1).write.parquet(path)
    return path


def keyed(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _change(seq, batch, wid, op, bal, minute):
    return (seq, batch, wid, op, 1000 + wid, "EUR", Decimal(bal) if bal is not None else None, "active", at(minute))


def test_many_small_logs_share_a_micro_batch(spark):
    landing, work = work_dir(spark, "landing_m"), work_dir(spark, "events_m")
    # Made-up logs of one line each.
    line = '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,"Task Info":{"Task ID":1,"Host":"h"}}'
    lines = [(f"/spark-logs/eventlog_v2_app_{i}/events_1_app_{i}", 1, line) for i in range(12)]
    spark.createDataFrame(lines, SPARK_LOG_LINES).repartition(12, "log_path").write.partitionBy("line_no").parquet(landing)
    assert sev.eventlog_tasks_stream(spark, f"{landing}/*", work).count() == 12
    assert len(os.listdir(local_path(f"{work}/tasks"))) == 1
