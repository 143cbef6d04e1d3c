"""Hosts that fall silent, followed live from their heartbeats.

Each host has a state of its own: its first and last beat and the silences between them,
however many beats it sent.  A beat that arrives late counts at the time it was sent, so it
may shorten, split or end a silence that was reported before.  What changes goes to a keyed
table, which :func:`outages` reads.

Timers run on the time of receipt.  One fires when nothing has been heard from a host for
longer than it may be silent, and raises an alert, though the host itself sends nothing
more.  A much later one forgets the host.  Should it come back after all, its state starts
anew, and the open silence in the table ends with the first beat of the new state.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeshore.functions.timeutil import seconds_between
from lakeshore.session import exists, ship_package
from lakeshore.streaming.sinks import KeyedTable, run_available_now

SILENT_AFTER_S = 90
FORGET_AFTER_S = 30 * 86_400
#: How far receipt times may fall behind the latest one and still be read.
RECEIPT_DELAY = "1 minute"

BEATS_SCHEMA = T.StructType([
    T.StructField("host_id", T.LongType()), T.StructField("beat_ts", T.TimestampType()),
    T.StructField("recv_ts", T.TimestampType()), T.StructField("used_bytes", T.LongType()),
    T.StructField("xceivers", T.IntegerType()), T.StructField("failed_volumes", T.IntegerType())])

# The row whose back_ts is null holds a host's last beat; up_since is the first one that
# the same state knew.
SILENCES_SCHEMA = T.StructType([
    T.StructField("host_id", T.LongType()), T.StructField("silent_from", T.TimestampType()),
    T.StructField("back_ts", T.TimestampType()), T.StructField("up_since", T.TimestampType())])

_STATE = "first long, last long, heard long, starts array<long>, ends array<long>"
_CHANGES = "host_id long, silent_from long, back_ts long, up_since long, gone boolean, alert boolean"


class Silences:
    """A host's first and last beat and every longer gap between two beats, in microseconds."""

    def __init__(self, first: int | None, last: int | None, gaps: list[tuple[int, int]], limit: int):
        self.first, self.last, self.gaps, self.limit = first, last, gaps, limit

    def beat(self, at: int) -> None:
        if self.first is None:
            self.first = self.last = at
        elif at > self.last:
            self._gap(self.last, at)
            self.last = at
        elif at < self.first:
            self._gap(at, self.first)
            self.first = at
        else:
            i = bisect_right(self.gaps, (at,)) - 1
            if i >= 0 and self.gaps[i][0] < at < self.gaps[i][1]:
                start, end = self.gaps.pop(i)
                self._gap(start, at)
                self._gap(at, end)

    def _gap(self, start: int, end: int) -> None:
        if end - start > self.limit:
            insort(self.gaps, (start, end))

    def rows(self) -> dict[int, tuple[int | None, int | None]]:
        """``silent_from -> (back, up_since)``, the last beat included."""
        if self.first is None:
            return {}
        return {start: (end, None) for start, end in self.gaps} | {self.last: (None, self.first)}


def follow_hosts(silent_after_s: float, forget_after_s: float):
    """The state function of one host; see the module's description."""
    limit, forget = int(silent_after_s * 1_000_000), int(forget_after_s * 1000)

    def changes(host: int, rows: list[tuple]) -> pd.DataFrame:
        columns = ["silent_from", "back_ts", "up_since", "gone", "alert"]
        out = pd.DataFrame(rows, columns=columns, dtype=object)
        out = out.astype({"silent_from": "Int64", "back_ts": "Int64", "up_since": "Int64", "gone": bool, "alert": bool})
        out.insert(0, "host_id", host)
        return out

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last, heard, starts, ends = state.get if state.exists else (None, None, 0, [], [])
        known = Silences(first, last, list(zip(starts, ends)), limit)
        now = state.getCurrentWatermarkMs()
        if state.hasTimedOut:
            if now >= heard + forget:
                state.remove()
                return
            yield changes(key[0], [(last, None, first, False, True)])
            state.setTimeoutTimestamp(max(heard + forget, now + 1))
            return
        before = known.rows()
        for frame in frames:
            heard = max(heard, int(frame["heard"].max()))
            for at in frame["beat"].unique().tolist():
                known.beat(at)
        after = known.rows()
        changed = [(start, *row, False, False) for start, row in after.items() if before.get(start) != row]
        changed += [(start, None, None, True, False) for start in before if start not in after]
        state.update((known.first, known.last, heard, [start for start, _ in known.gaps], [end for _, end in known.gaps]))
        state.setTimeoutTimestamp(max(heard + limit // 1000, now + 1))
        if changed:
            yield changes(key[0], changed)

    return follow


def silence_changes(beats: DataFrame, silent_after_s: float = SILENT_AFTER_S, forget_after_s: float = FORGET_AFTER_S) -> DataFrame:
    """What a stream of ``beats`` changes in the table of silences, and its alerts."""
    heard = F.coalesce("recv_ts", "beat_ts")
    known = beats.where("host_id is not null and beat_ts is not null").withColumn("heard_ts", heard).withWatermark("heard_ts", RECEIPT_DELAY)
    return known.select("host_id", "heard_ts", F.unix_micros("beat_ts").alias("beat"), F.unix_millis("heard_ts").alias("heard")) \
        .groupBy("host_id").applyInPandasWithState(follow_hosts(silent_after_s, forget_after_s), _CHANGES, _STATE, "update",
                                                   GroupStateTimeout.EventTimeTimeout)


def follow_outages(spark: SparkSession, beats_dir: str, work: str, files_per_trigger: int = 4,
                   silent_after_s: float = SILENT_AFTER_S, forget_after_s: float = FORGET_AFTER_S):
    """Read the heartbeats that have landed since the last run into the table of silences
    under ``work``; returns the finished stream query."""
    ship_package(spark)
    table = KeyedTable(spark, f"{work}/silences", ["host_id", "silent_from"], SILENCES_SCHEMA)
    beats = spark.readStream.schema(BEATS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(beats_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the state function runs once for its three readers
        rows = batch.select("host_id", *[F.timestamp_micros(c).alias(c) for c in ("silent_from", "back_ts", "up_since")], "gone", "alert")
        (rows.where("alert").select("host_id", "silent_from", F.current_timestamp().alias("raised_ts"))
         .write.mode("overwrite").parquet(f"{work}/alerts/b{batch_id:012d}"))
        table.upsert(rows.where("not gone"), batch_id, deletes=rows.where("gone"))
        batch.unpersist()

    return run_available_now(silence_changes(beats, silent_after_s, forget_after_s).writeStream.outputMode("update")
                             .foreachBatch(apply).option("checkpointLocation", f"{work}/ckpt_outages"))


def alerts(spark: SparkSession, work: str) -> DataFrame:
    """Every alert raised so far: ``host_id, silent_from, raised_ts``."""
    schema = "host_id long, silent_from timestamp, raised_ts timestamp"
    return spark.read.schema(schema).parquet(f"{work}/alerts/b*") if exists(spark, f"{work}/alerts") else spark.createDataFrame([], schema)


def outages(spark: SparkSession, work: str, silent_after_s: float = SILENT_AFTER_S) -> DataFrame:
    """``host_id, silent_from, back_ts, silent_s``: all silences known so far.  One that
    lasts has no ``back_ts``; it counts once another host has beaten so much later."""
    rows = KeyedTable(spark, f"{work}/silences", ["host_id", "silent_from"], SILENCES_SCHEMA).read()
    newest = rows.agg(F.max("silent_from")).first()[0]  # the last beats are among them
    later = Window.partitionBy("host_id").orderBy("silent_from")
    last = rows.where("back_ts is null").withColumn("back_ts", F.lead("up_since").over(later))
    closed = rows.where("back_ts is not null").unionByName(last)
    length = seconds_between(F.coalesce("back_ts", F.lit(newest).cast("timestamp")), F.col("silent_from"))
    return closed.where(length > silent_after_s).select("host_id", "silent_from", "back_ts",
                                                        seconds_between(F.col("back_ts"), F.col("silent_from")).alias("silent_s"))


def stream_datanode_outages(spark: SparkSession, beats_dir: str, work: str) -> DataFrame:
    """All silences of the datanodes whose heartbeats land in ``beats_dir``."""
    follow_outages(spark, beats_dir, work)
    return outages(spark, work)
