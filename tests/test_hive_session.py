"""Hive storage formats and Hive function classes on a Hive-enabled session."""

import json
import os
import subprocess
import sys
import tempfile

import pytest


def test_hive_formats_round_trip(data_root):
    work = tempfile.mkdtemp(prefix="lakeshore-hive-")
    data = os.path.join(data_root, "sf0.001")
    script = os.path.join(os.path.dirname(__file__), "hive_session_job.py")
    proc = subprocess.run([sys.executable, script, data, work], capture_output=True, text=True, timeout=900)
    lines = [ln for ln in proc.stdout.splitlines() if ln.startswith("{")]
    if not lines:
        pytest.fail(proc.stderr[-3000:])
    out = json.loads(lines[-1])
    stored = {f["format"]: f for f in out["formats"]}
    assert set(stored) == {"avro", "textfile", "sequencefile", "rcfile"}
    for fmt, row in stored.items():
        assert row["status"] == "stored" and row["matches"], (fmt, row)
    assert out["transform_rows"] > 0 and out["hex_ok"]
