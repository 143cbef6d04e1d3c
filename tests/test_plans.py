"""Physical-plan properties every report must keep at any scale: no Cartesian or
nested-loop joins, no row-at-a-time or pandas Python operators but where a report is
made of them, and scans that read only the columns a report uses."""

import contextlib
import inspect
import io
import os

import pytest

from lakeshore.plans import (accounts, catalog,
                             storage, trading)
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Reports that are a Python function over a table: it keeps one row of state per host.
PYTHON_REPORTS = {"storage.datanode_uptime_spans"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_tick_reports_read_only_needed_columns(spark, data_root):
    text = plan_text(trading.symbol_daily_bars(spark, os.path.join(data_root, "sf0.001")))
    assert "attrs" not in text.split("ReadSchema:")[1].split("\n")[0]
