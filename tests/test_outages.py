"""Silent hosts from a stream of made-up heartbeats, against gaps between sorted beats."""

import datetime as dt
import random

import pytest

from lakeshore.session import work_dir
from lakeshore.streaming import outages
from lakeshore.streaming.outages import BEATS_SCHEMA, Silences

START = dt.datetime(2026, 3, 14, 22, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def plain_outages(beats, limit=90):
    sent, newest, rows = {}, max(beat for _, beat, _ in beats), set()
    for host, beat, _ in beats:
        sent.setdefault(host, set()).add(beat)
    for host, times in sent.items():
        times = sorted(times)
        rows |= {(host, a, b) for a, b in zip(times, times[1:]) if b - a > limit}
        if newest - times[-1] > limit:
            rows.add((host, times[-1], None))
    return rows


def land(spark, beats, folder):
    rows = [(host, at(beat), at(received), 1, 1, 0) for host, beat, received in beats]
    spark.createDataFrame(rows, BEATS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def found(spark, work):
    return {(r.host_id, (r.silent_from.astimezone(dt.timezone.utc) - START).total_seconds(),
             r.back_ts and (r.back_ts.astimezone(dt.timezone.utc) - START).total_seconds())
            for r in outages.outages(spark, work).collect()}


def made_up_beats():
    draw, beats = random.Random(2), []
    for host in range(1, 7):
        quiet = draw.choices(range(0, 3000, 50), k=4)
        for beat in range(host, 3000, 7):
            if not any(q < beat < q + draw.choice([80, 90, 97, 400]) for q in quiet) and not (host == 3 and beat > 1200):
                beats.append((host, beat, beat + draw.choice([0, 0, 0, 1, 120, 700])))
    beats += [(8, 0, 1), (8, 90, 91), (8, 181, 182), *beats[:40]]
    return sorted(beats, key=lambda row: row[2])


def test_outages_equal_gaps_after_every_stop_and_restart(spark):
    beats, folder, work = made_up_beats(), work_dir(spark, "beats"), work_dir(spark, "outages")
    for cut in range(0, len(beats), 700):
        land(spark, beats[cut:cut + 700], folder)
        outages.follow_outages(spark, folder, work, files_per_trigger=1)
        assert found(spark, work) == plain_outages(beats[:cut + 700])
    alerted = {(r.host_id, (r.silent_from.astimezone(dt.timezone.utc) - START).total_seconds()) for r in outages.alerts(spark, work).collect()}
    last = max(beat for host, beat, _ in beats if host == 3)
    assert (3, last) in alerted  # it sent nothing more, and yet was noticed


def test_forgotten_hosts_leave_the_state_and_may_come_back(spark):
    folder, work = work_dir(spark, "beats"), work_dir(spark, "outages")
    steps = [[(1, 0, 0), (2, 0, 0), (2, 30, 30)], [(2, s, s) for s in range(60, 3000, 60)], [(2, 3000, 3000), (1, 3010, 3010)], [(2, 3100, 3100)]]
    sizes, so_far = [], []
    for beats in steps:
        land(spark, beats, folder)
        so_far += beats
        query = outages.follow_outages(spark, folder, work, forget_after_s=600)
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        assert found(spark, work) == plain_outages(so_far)
    assert sizes[0] == 2 and sizes[1] == 1


@pytest.mark.parametrize("seed", range(20))
def test_silences_do_not_depend_on_the_order_of_beats(seed):
    draw = random.Random(seed)
    beats = draw.choices(range(400), k=25)
    known = Silences(None, None, [], 20)
    for beat in beats:
        known.beat(beat)
    times = sorted(set(beats))
    assert known.gaps == [(a, b) for a, b in zip(times, times[1:]) if b - a > 20]
    assert (known.first, known.last) == (times[0], times[-1])
