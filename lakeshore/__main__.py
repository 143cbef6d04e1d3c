"""Run one report from the command line (or through spark-submit).

    python -m lakeshore trading.symbol_daily_bars /data/lake /data/reports/daily_bars

The report is ``<module>.<function>`` of ``lakeshore.plans``; its result is written
as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect


def resolve(name: str):
    module, _, func = name.partition(".")
    fn = getattr(importlib.import_module(f"lakeshore.plans.{module}"), func, None)
    if fn is None or list(inspect.signature(fn).parameters)[:2] != ["spark", "data_dir"]:
        raise SystemExit(f"unknown report {name}; expected <module>.<function> of lakeshore.plans")
    return fn


def main(argv: list[str] | None = None, spark=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report as <module>.<function>, e.g. trading.symbol_daily_bars")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="new folder for the report's Parquet output")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    fn = resolve(args.report)
    if spark is None:
        from lakeshore.session import build_session
        spark = build_session(args.master, f"lakeshore {args.report}")
    fn(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
