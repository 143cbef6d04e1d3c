"""Recovery from backups, ingest of landing files, and account segments."""

import numpy as np
from pyspark.sql import functions as F

from lakeshore.functions import ticks as tk
from lakeshore.operators import backup as bk
from lakeshore.plans import ingest, risk
from lakeshore.session import unique_name, work_dir
from lakeshore.sources.tables import read_table


def test_newest_complete_backup_is_restored_and_tables_are_never_overwritten(spark):
    folder, db = work_dir(spark, "backups"), unique_name("recovered")
    assert bk.restore_latest(spark, folder, db).isEmpty() and not spark.catalog.databaseExists(db)
    for name, n in (("b", 1), ("a", 2), ("c", 3)):
        bk.backup(spark, {"t": spark.range(n)}, f"{folder}/{name}")
    spark.range(9).write.parquet(f"{folder}/unfinished/t")
    spark.range(1).write.mode("append").parquet(f"{folder}/c/t")  # no longer what its manifest says
    assert bk.latest_backup(spark, folder).endswith("/a")
    assert [r["status"] for r in bk.restore_latest(spark, folder, db).collect()] == ["restored"]
    assert spark.table(f"{db}.t").count() == 2
    assert [r["status"] for r in bk.restore_latest(spark, folder, db).collect()] == ["exists"]


def test_backup_of_partitioned_table_keeps_types(spark):
    table = spark.createDataFrame([("01", 1), ("1", 2), (None, 3)], "code string, n int")
    folder, db = work_dir(spark, "partitioned"), unique_name("recovered")
    bk.backup(spark, {"t": table}, folder, {"t": ["code"]})
    assert bk.is_complete(spark, folder)
    assert [(r["status"], r["matches"]) for r in bk.restore(spark, folder, db).collect()] == [("restored", True)]
    assert {tuple(r) for r in spark.table(f"{db}.t").select("code", "n").collect()} == {("01", 1), ("1", 2), (None, 3)}


def _spread(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def test_account_segments_are_close_to_the_best_grouping(spark, sf0001):
    rows = risk.account_segments(spark, sf0001).toPandas()
    points = np.column_stack([np.log10(rows["trades"]), np.log10(rows["notional"]), rows["buy_share"]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    groups, best = rows["segment"].to_numpy(), np.inf
    assert set(groups) == {1, 2, 3, 4, 5}
    draw = np.random.default_rng(0)
    for _ in range(100):
        centres = points[draw.choice(len(points), 5, replace=False)]
        for _ in range(50):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == g].mean(axis=0) if (near == g).any() else centres[g] for g in range(5)])
        best = min(best, _spread(points, near))
    assert _spread(points, groups) <= 1.2 * best


def test_few_distinct_rows_are_segments_of_their_own(spark):
    rows = spark.createDataFrame([(1, 1.0, 5.0), (2, 1.0, 5.0), (3, 2.0, 5.0)], "id int, a double, b double")
    got = {r["id"]: r["segment"] for r in risk.segment(rows, {"a": F.col("a"), "b": F.col("b")}).collect()}
    assert got[1] == got[2] != got[3] and set(got.values()) == {1, 2}
    same = risk.segment(rows.where("id < 3"), {"a": F.col("a")}).collect()
    assert [r["segment"] for r in same] == [1, 1]
    assert risk.segment(rows.where("id > 9"), {"a": F.col("a")}).count() == 0
