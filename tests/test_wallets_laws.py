"""Laws of the wallet change feed, history and versions, on the odd-rows copy."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import wallets as W
from lakeshore.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def tables(spark, odd):
    return read_table(spark, odd, "wallets"), read_table(spark, odd, "wallet_changes")


def rows(df):
    return sorted(tuple(r) for r in df.select(*W.WALLET_COLS).collect())


def test_merge_in_two_parts_equals_whole(spark, tables):
    wallets, changes = tables
    whole = W.merged_wallets(wallets, changes)
    k = changes.agg(F.max("batch_id")).first()[0] // 2
    first = W.merged_wallets(wallets, changes.filter(F.col("batch_id") <= k))
    second = W.merged_wallets(first, changes.filter(F.col("batch_id") > k))
    assert rows(second) == rows(whole)


def test_history_has_one_row_per_key_and_version(spark, tables):
    hist = W.build_history(*tables)
    assert hist.groupBy("wallet_id", "_version").count().filter("count > 1").count() == 0
    assert hist.filter((F.col("_op") == "D") & F.col("balance").isNotNull()).count() == 0


def test_as_of_each_version_equals_merge_of_prefix(spark, tables):
    wallets, changes = tables
    hist = W.build_history(wallets, changes).cache()
    for v in range(0, changes.agg(F.max("batch_id")).first()[0] + 1):
        want = W.merged_wallets(wallets, changes.filter(F.col("batch_id") <= v))
        assert rows(W.as_of(hist, v)) == rows(want), v


def test_changes_between_versions_turn_a_into_b(spark, tables):
    hist = W.build_history(*tables).cache()
    a, b = W.as_of(hist, 1), W.as_of(hist, 3)
    diff = W.changes_between(a, b)
    removed = diff.filter(F.col("change_type").isin("delete", "update_preimage")).select("wallet_id")
    added = diff.filter(F.col("change_type").isin("insert", "update_postimage")).select(*W.WALLET_COLS)
    rebuilt = a.join(removed, "wallet_id", "left_anti").unionByName(added)
    assert rows(rebuilt) == rows(b)


def test_rollback_restores_target_state(spark, tables):
    hist = W.build_history(*tables).cache()
    last = hist.agg(F.max("_version")).first()[0]
    new_rows = W.rollback_rows(hist, last // 2, last + 1)
    extended = hist.unionByName(new_rows.select(*hist.columns))
    assert rows(W.as_of(extended, last + 1)) == rows(W.as_of(hist, last // 2))


def test_expire_keeps_every_retained_state(spark, tables):
    hist = W.build_history(*tables).cache()
    last = hist.agg(F.max("_version")).first()[0]
    k = last // 2
    kept = W.expire(hist, k).cache()
    for v in range(k, last + 1):
        assert rows(W.as_of(kept, v)) == rows(W.as_of(hist, v)), v


def test_time_travel_before_first_version_is_an_error(spark, tables):
    import datetime as dt
    hist = W.build_history(*tables)
    with pytest.raises(W.VersionNotFoundError):
        W.version_at(hist, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    assert W.version_at(hist, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)) == \
        hist.agg(F.max("_version")).first()[0]


def test_schema_append_rejected_without_evolution(spark, odd):
    from lakeshore.operators.changes import SchemaMismatchError
    with pytest.raises(SchemaMismatchError):
        W.wallet_schema_append(spark, odd, merge_schema=False)
