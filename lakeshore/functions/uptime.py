"""Unbroken times up and down, as a table function over one host's beats in order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.functions import udtf

SPAN_SCHEMA = "host_id long, span_start timestamp, span_end timestamp, state string"


class UptimeSpans:
    """Reads ``host_id, beat_ts, first_ts, last_ts, silent_after_s`` sorted by ``beat_ts``;
    the last three are the same in all rows, and ``beat_ts`` is null for a host that never
    beat.  It holds the open span alone, however many beats there are."""

    def __init__(self) -> None:
        self.host = self.up_from = self.up_until = None

    def eval(self, beat: Row) -> Iterator[tuple]:
        self.host, self.first, self.last = beat.host_id, beat.first_ts, beat.last_ts
        if beat.beat_ts is None:
            return
        if self.up_from is None:
            self.up_from = beat.beat_ts
            if beat.beat_ts > self.first:
                yield self.host, self.first, beat.beat_ts, "down"
        elif beat.beat_ts > self.up_until:
            yield self.host, self.up_from, self.up_until, "up"
            yield self.host, self.up_until, beat.beat_ts, "down"
            self.up_from = beat.beat_ts
        self.up_until = beat.beat_ts + dt.timedelta(seconds=beat.silent_after_s)

    def terminate(self) -> Iterator[tuple]:
        if self.host is None:
            return
        down_from = self.first
        if self.up_from is not None:
            down_from = min(self.up_until, self.last)
            if self.up_from < down_from:
                yield self.host, self.up_from, down_from, "up"
        if down_from < self.last:
            yield self.host, down_from, self.last, "down"


uptime_spans = udtf(UptimeSpans, returnType=SPAN_SCHEMA)
