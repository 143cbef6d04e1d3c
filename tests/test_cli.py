"""The command-line entry writes a report's rows as Parquet."""

import os

import pytest

from lakeshore.__main__ import main, resolve
from lakeshore.plans import storage
from lakeshore.session import work_dir


def test_cli_writes_report(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    out = work_dir(spark, "cli_report")
    main(["storage.storage_usage", data, out], spark=spark)
    written = spark.read.parquet(out)
    assert sorted(tuple(r) for r in written.collect()) == \
        sorted(tuple(r) for r in storage.storage_usage(spark, data).collect())


def test_cli_rejects_unknown_report():
    with pytest.raises(SystemExit):
        resolve("storage.no_such_report")


def test_sql_report_binds_parameters(spark, data_root):
    from lakeshore.plans import trading
    data = os.path.join(data_root, "sf0.001")
    assert trading.symbol_volume_sql(spark, data, symbol="QRT'USD").count() == 0
    assert trading.symbol_volume_sql(spark, data).count() > 0
