"""The keyed wallets table and its change feed: merge, versioned history, time
travel, change data, rollback, expiry, row-level updates and schema evolution.

A *history* is an ordinary table keyed by (wallet_id, _version) with ``_commit_ts``
and ``_op`` (I, U or D); version 0 is the snapshot and version b the state after
change batch b.  Every step is a DataFrame plan; the merged table and the history
are written to fresh directories, so readers never see partial results.  All
per-key work is keyed on wallet_id, which is unique, so the skewed owner account
never concentrates work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import changes as ch
from lakeshore.operators.dedup import pick_per_key
from lakeshore.session import work_dir
from lakeshore.sources.schemas import WALLETS
from lakeshore.sources.tables import read_table

KEY = "wallet_id"
VALUE_COLS = ["account_id", "asset", "balance", "status", "updated_ts"]
WALLET_COLS = [KEY, *VALUE_COLS]
CHANGE_ORDER = ["batch_id", "change_seq"]
SNAPSHOT_TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Account and instant of the freeze job.
FREEZE_ACCOUNT = 1000000000000007
FREEZE_TS = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


# --------------------------------------------------------------------------- change feed

def normalized_op() -> F.Column:
    return F.upper(F.trim(F.col("op")))


def change_reject_reason() -> F.Column:
    op = normalized_op()
    return (F.when(op.isNull() | ~op.isin("I", "U", "D"), F.lit("bad_op"))
             .when(F.col(KEY).isNull(), F.lit("null_wallet_id"))
             .when((op != "D") & F.col("balance").isNull(), F.lit("null_balance")))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Usable changes, exact copies counted once, with the op normalized."""
    return (changes.distinct()
                   .filter(change_reject_reason().isNull())
                   .withColumn("op", normalized_op()))


def rejected_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("reason", change_reject_reason()).filter(F.col("reason").isNotNull())


def last_change_per_key(valid: DataFrame, keys=(KEY,)) -> DataFrame:
    """The deciding change per key: the last in (batch_id, change_seq) order."""
    return pick_per_key(valid, list(keys), CHANGE_ORDER, latest=True)


def apply_changes(wallets: DataFrame, last: DataFrame) -> DataFrame:
    """MERGE the deciding change of each key into the table.

    D deletes (nothing if absent); I and U upsert, an I on an existing key acting
    as an update.  Written with the generic ordered-clause merge.
    """
    set_values = {"account_id": ch.scol("account_id"), "asset": ch.scol("asset"),
                  "balance": ch.scol("balance"), "status": ch.scol("status"),
                  "updated_ts": ch.scol("change_ts"), KEY: ch.scol(KEY)}
    source = last.select(KEY, "op", "account_id", "asset", "balance", "status", "change_ts")
    clauses = [
        ch.when_matched_delete(ch.scol("op") == "D"),
        ch.when_matched_update(set_values),
        ch.when_not_matched_insert(set_values, ch.scol("op") != "D"),
    ]
    return ch.merge(wallets.select(*WALLET_COLS), source, [KEY], clauses, check_unique_source=False)


def merged_wallets(wallets: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_changes(wallets, last_change_per_key(valid_changes(changes)))


def wallet_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole change feed; quarantine unusable changes; publish a new table version."""
    base = work_dir(spark, "wallet_merge")
    wallets = read_table(spark, data_dir, "wallets")
    changes = read_table(spark, data_dir, "wallet_changes")
    rejected_changes(changes).write.parquet(f"{base}/quarantine")
    merged_wallets(wallets, changes).write.parquet(f"{base}/version=1")
    return spark.read.parquet(f"{base}/version=1")


# --------------------------------------------------------------------------- history

def build_history(wallets: DataFrame, changes: DataFrame, snapshot_ts: dt.datetime = SNAPSHOT_TS) -> DataFrame:
    """Version 0 is the snapshot; version b holds the keys batch b changed, with their
    state after b and _op from presence before and after.  A key's rows are ordered
    by a window over wallet_id, bounded by the number of batches."""
    valid = valid_changes(changes)
    per_batch = last_change_per_key(valid, keys=(KEY, "batch_id"))
    commit = valid.groupBy("batch_id").agg(F.max("change_ts").alias("_commit_ts"))
    snap = wallets.select(*WALLET_COLS, F.lit(0).cast("long").alias("_version"),
                          F.lit(True).alias("_present"),
                          F.lit(snapshot_ts).cast("timestamp").alias("_commit_ts"))
    batches = (per_batch.join(commit, "batch_id")
               .select(KEY, "account_id", "asset", "balance", "status",
                       F.col("change_ts").alias("updated_ts"),
                       F.col("batch_id").alias("_version"),
                       (F.col("op") != "D").alias("_present"), "_commit_ts"))
    both = snap.unionByName(batches)
    w = Window.partitionBy(KEY).orderBy("_version")
    both = both.withColumn("_before", F.coalesce(F.lag("_present").over(w), F.lit(False)))
    op = (F.when(F.col("_version") == 0, F.lit("I"))
           .when(~F.col("_before") & F.col("_present"), F.lit("I"))
           .when(F.col("_before") & F.col("_present"), F.lit("U"))
           .when(F.col("_before") & ~F.col("_present"), F.lit("D")))
    out = both.withColumn("_op", op).filter(F.col("_op").isNotNull())
    gone = F.col("_op") == "D"
    return out.select(KEY, *[F.when(~gone, F.col(c)).alias(c) for c in VALUE_COLS],
                      "_version", "_commit_ts", "_op")


#: The history as stored; ``_version`` names its directories.
HISTORY = T.StructType([*WALLETS.fields, T.StructField("_version", T.LongType()), T.StructField("_commit_ts", T.TimestampType()),
                        T.StructField("_op", T.StringType())])


def write_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    history.write.partitionBy("_version").parquet(path)
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(path).select(*WALLET_COLS, F.col("_version").cast("long"), "_commit_ts", "_op")


def history_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    path = work_dir(spark, "wallet_history")
    hist = build_history(read_table(spark, data_dir, "wallets"), read_table(spark, data_dir, "wallet_changes"))
    return write_history(spark, hist, path), path


def wallet_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_table(spark, data_dir)[0]


def as_of(history: DataFrame, version: int) -> DataFrame:
    """Table state at ``version``: each key's latest row at or before it, unless a delete."""
    latest = pick_per_key(history.filter(F.col("_version") <= version), [KEY], ["_version"], latest=True)
    return latest.filter(F.col("_op") != "D").select(*WALLET_COLS)


class VersionNotFoundError(ValueError):
    """The requested instant precedes the first version."""


def version_at(history: DataFrame, ts: dt.datetime) -> int:
    """The largest version committed at or before ``ts`` (one scalar to the driver)."""
    row = history.agg(F.max(F.when(F.col("_commit_ts") <= F.lit(ts), F.col("_version"))).alias("v")).first()
    if row is None or row["v"] is None:
        raise VersionNotFoundError(f"no version committed at or before {ts}")
    return int(row["v"])


def max_batch(spark: SparkSession, data_dir: str) -> int:
    return int(read_table(spark, data_dir, "wallet_changes").agg(F.max("batch_id")).first()[0] or 0)


def wallet_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    hist, _ = history_table(spark, data_dir)
    return as_of(hist, max_batch(spark, data_dir) // 2)


def describe_history(history: DataFrame) -> DataFrame:
    """Per version: commit time, rows inserted, updated, deleted and live keys after it."""
    per = (history.groupBy("_version")
           .agg(F.max("_commit_ts").alias("commit_ts"),
                F.count_if(F.col("_op") == "I").alias("inserted"),
                F.count_if(F.col("_op") == "U").alias("updated"),
                F.count_if(F.col("_op") == "D").alias("deleted")))
    # One row per version: the running window is over a table bounded by the version count.
    w = Window.orderBy("_version").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("live_rows", F.sum(F.col("inserted") - F.col("deleted")).over(w).cast("long"))


def wallet_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_history(history_table(spark, data_dir)[0])


def changes_between(old: DataFrame, new: DataFrame, key: str = KEY, cols=VALUE_COLS) -> DataFrame:
    """Inserts, deletes and update pre/post images turning ``old`` into ``new``.

    One full outer join on the key with presence flags; values compare null-safely.
    """
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    j = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    has_o = F.col("_o").isNotNull()
    has_n = F.col("_n").isNotNull()

    def image(kind: str, prefix: str) -> F.Column:
        return F.struct(F.lit(kind).alias("change_type"), *[F.col(f"{prefix}{c}").alias(c) for c in cols])

    entries = F.array(
        F.when(has_n & ~has_o, image("insert", "n_")),
        F.when(has_o & ~has_n, image("delete", "o_")),
        F.when(has_o & has_n & ~same, image("update_preimage", "o_")),
        F.when(has_o & has_n & ~same, image("update_postimage", "n_")))
    return (j.select(key, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
             .select(key, "_e.*"))


def wallet_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    hist, _ = history_table(spark, data_dir)
    m = max_batch(spark, data_dir)
    return changes_between(as_of(hist, m // 4), as_of(hist, m // 2))


def balance_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per asset, the balance change from ``old`` to ``new`` split into inserted
    keys, deleted keys and updated keys (an updated key's old balance leaves its
    old asset and its new balance joins its new asset).  Exact decimal sums."""
    diff = changes_between(old, new)
    sign = (F.when(F.col("change_type").isin("insert", "update_postimage"), F.lit(1)).otherwise(F.lit(-1)))
    part = (F.when(F.col("change_type") == "insert", F.lit("inserted"))
             .when(F.col("change_type") == "delete", F.lit("deleted")).otherwise(F.lit("updated")))
    moves = diff.select("asset", part.alias("part"), (F.col("balance") * sign).alias("amount"))
    dec = "decimal(38,8)"

    # Each part and the net change are separate sums of the signed amounts:
    # adding wide decimal columns afterwards would cost fraction digits.
    def total(cond=None):
        x = F.col("amount") if cond is None else F.when(F.col("part") == cond, F.col("amount"))
        return F.coalesce(F.sum(x), F.lit(0)).cast(dec)

    return moves.groupBy("asset").agg(total("inserted").alias("inserted"), total("deleted").alias("deleted"),
                                      total("updated").alias("updated"), total().alias("net_change"))


def wallet_balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance drift per asset between the states at floor(M/4) and floor(M/2)."""
    hist, _ = history_table(spark, data_dir)
    m = max_batch(spark, data_dir)
    return balance_drift(as_of(hist, m // 4), as_of(hist, m // 2))


def rollback_rows(history: DataFrame, target_version: int, new_version: int) -> DataFrame:
    """Rows of a new version whose state equals ``target_version``'s."""
    current = as_of(history, new_version - 1)
    target = as_of(history, target_version)
    diff = changes_between(current, target).filter(F.col("change_type") != "update_preimage")
    op = (F.when(F.col("change_type") == "insert", F.lit("I"))
           .when(F.col("change_type") == "delete", F.lit("D")).otherwise(F.lit("U")))
    gone = F.col("change_type") == "delete"
    return diff.select(KEY, *[F.when(~gone, F.col(c)).alias(c) for c in VALUE_COLS],
                       F.lit(new_version).cast("long").alias("_version"),
                       F.current_timestamp().alias("_commit_ts"), op.alias("_op"))


def wallet_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append version L+1 equal to the state at floor(L/2); return its rows."""
    hist, path = history_table(spark, data_dir)
    last = int(hist.agg(F.max("_version")).first()[0] or 0)
    rows = rollback_rows(hist, last // 2, last + 1)
    rows.write.mode("append").partitionBy("_version").parquet(path)
    appended = read_history(spark, path).filter(F.col("_version") == last + 1)
    return appended.select(*WALLET_COLS, "_version", "_op")


def expire(history: DataFrame, keep_from: int) -> DataFrame:
    """Keep versions >= keep_from plus each key's latest earlier row unless it is a delete."""
    recent = history.filter(F.col("_version") >= keep_from)
    base = pick_per_key(history.filter(F.col("_version") < keep_from), [KEY], ["_version"], latest=True)
    return recent.unionByName(base.filter(F.col("_op") != "D").select(*history.columns))


def wallet_history_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    hist, _ = history_table(spark, data_dir)
    return expire(hist, max_batch(spark, data_dir) // 2)


# --------------------------------------------------------------------------- row-level changes

def wallet_freeze_update(spark: SparkSession, data_dir: str) -> DataFrame:
    wallets = read_table(spark, data_dir, "wallets")
    where = (F.col("account_id") == F.lit(FREEZE_ACCOUNT)) & (F.col("status") == "active")
    return ch.update(wallets, where, {"status": F.lit("frozen"), "updated_ts": F.lit(FREEZE_TS)})


def wallet_purge_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    wallets = read_table(spark, data_dir, "wallets")
    return ch.delete(wallets, (F.col("status") == "closed") & (F.col("balance") == 0))


def insert_rows_with_batch(changes: DataFrame) -> DataFrame:
    """Valid inserts as wallet rows carrying their source batch, one per wallet_id."""
    ins = valid_changes(changes).filter(F.col("op") == "I")
    last = pick_per_key(ins, [KEY], ["change_seq"], latest=True)
    return last.select(KEY, "account_id", "asset", "balance", "status",
                       F.col("change_ts").alias("updated_ts"), F.col("batch_id").alias("source_batch"))


def wallet_schema_append(spark: SparkSession, data_dir: str, merge_schema: bool = True) -> DataFrame:
    """Append change-derived rows with a new ``source_batch`` column (schema evolution)."""
    wallets = read_table(spark, data_dir, "wallets")
    new = insert_rows_with_batch(read_table(spark, data_dir, "wallet_changes"))
    return ch.append(wallets, new, merge_schema=merge_schema)


def wallet_asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: wallets and balances before and after the merge, keys added and removed."""
    before = read_table(spark, data_dir, "wallets").select(*WALLET_COLS)
    after = merged_wallets(before, read_table(spark, data_dir, "wallet_changes"))
    b = before.select(KEY, F.col("asset").alias("b_asset"), F.col("balance").alias("b_bal"), F.lit(True).alias("_b"))
    a = after.select(KEY, F.col("asset").alias("a_asset"), F.col("balance").alias("a_bal"), F.lit(True).alias("_a"))
    j = b.join(a, KEY, "full_outer")
    side = F.array(
        F.when(F.col("_b").isNotNull(), F.struct(F.col("b_asset").alias("asset"), F.lit(1).alias("wb"), F.lit(0).alias("wa"),
                                                 F.col("b_bal").alias("bb"), F.lit(None).cast("decimal(24,8)").alias("ba"),
                                                 F.col("_a").isNull().cast("int").alias("removed"), F.lit(0).alias("added"))),
        F.when(F.col("_a").isNotNull(), F.struct(F.col("a_asset").alias("asset"), F.lit(0).alias("wb"), F.lit(1).alias("wa"),
                                                 F.lit(None).cast("decimal(24,8)").alias("bb"), F.col("a_bal").alias("ba"),
                                                 F.lit(0).alias("removed"), F.col("_b").isNull().cast("int").alias("added"))))
    e = j.select(F.explode(F.filter(side, lambda x: x.isNotNull())).alias("e")).select("e.*")
    return (e.groupBy("asset")
             .agg(F.sum("wb").cast("long").alias("wallets_before"), F.sum("wa").cast("long").alias("wallets_after"),
                  F.coalesce(F.sum("bb"), F.lit(0)).cast("decimal(38,8)").alias("balance_before"),
                  F.coalesce(F.sum("ba"), F.lit(0)).cast("decimal(38,8)").alias("balance_after"),
                  F.sum("added").cast("long").alias("added"), F.sum("removed").cast("long").alias("removed")))


def orphan_wallet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes of wallet ids absent from the table (anti join on the key)."""
    changes = read_table(spark, data_dir, "wallet_changes").distinct().withColumn("op", normalized_op())
    wallets = read_table(spark, data_dir, "wallets").select(KEY)
    cand = changes.filter(F.col("op").isin("U", "D") & F.col(KEY).isNotNull())
    return (cand.join(wallets, KEY, "left_anti")
                .select("change_seq", "batch_id", KEY, "op", "change_ts"))


def wallets_above_asset_average(spark: SparkSession, data_dir: str) -> DataFrame:
    wallets = read_table(spark, data_dir, "wallets")
    avg = wallets.groupBy("asset").agg(F.avg("balance").alias("_avg"), F.sum("balance").alias("_sum"),
                                       F.count("balance").cast("decimal(12,0)").alias("_count"))
    touched = read_table(spark, data_dir, "wallet_changes").select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    return (wallets.join(avg, "asset")
                   .filter(F.col("balance") * F.col("_count") > F.col("_sum"))  # exact, unlike a rounded average
                   .join(touched, KEY, "left_semi")
                   .select(KEY, "asset", "balance", F.col("_avg").cast("double").alias("asset_avg")))


def change_feed_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeshore.operators.stats import column_stats
    return column_stats(spark, read_table(spark, data_dir, "wallet_changes"))


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

VALID_CHANGES_CTE = """
valid_changes AS (
    SELECT change_seq, batch_id, wallet_id, upper(trim(op)) AS op, account_id, asset, balance, status, change_ts
    FROM (SELECT DISTINCT * FROM wallet_changes)
    WHERE upper(trim(op)) IN ('I', 'U', 'D') AND wallet_id IS NOT NULL
      AND (upper(trim(op)) = 'D' OR balance IS NOT NULL)
)
"""

_MERGED_SQL = "WITH " + VALID_CHANGES_CTE + """
, last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY batch_id DESC, change_seq DESC) AS rn
                   FROM valid_changes) WHERE rn = 1
),
merged AS (
    SELECT w.* FROM wallets w WHERE w.wallet_id NOT IN (SELECT wallet_id FROM last)
    UNION ALL
    SELECT wallet_id, account_id, asset, balance, status, change_ts AS updated_ts FROM last WHERE op <> 'D'
)
"""

WALLET_MERGE_SQL = _MERGED_SQL + "SELECT * FROM merged"

WALLET_FREEZE_UPDATE_SQL = """
SELECT wallet_id, account_id, asset, balance,
       CASE WHEN account_id = 1000000000000007 AND status = 'active' THEN 'frozen' ELSE status END AS status,
       CASE WHEN account_id = 1000000000000007 AND status = 'active'
            THEN TIMESTAMPTZ '2026-03-15 00:00:00+00' ELSE updated_ts END AS updated_ts
FROM wallets
"""

WALLET_PURGE_DELETE_SQL = """
SELECT * FROM wallets WHERE NOT coalesce(status = 'closed' AND balance = 0, false)
"""

WALLET_SCHEMA_APPEND_SQL = "WITH " + VALID_CHANGES_CTE + """
, ins AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY change_seq DESC) AS rn
                   FROM valid_changes WHERE op = 'I') WHERE rn = 1
)
SELECT *, CAST(NULL AS BIGINT) AS source_batch FROM wallets
UNION ALL
SELECT wallet_id, account_id, asset, balance, status, change_ts, batch_id FROM ins
"""

WALLET_ASSET_TOTALS_SQL = _MERGED_SQL + """
, b AS (SELECT asset, count(*) AS n, sum(balance) AS s,
               count(*) FILTER (WHERE wallet_id NOT IN (SELECT wallet_id FROM merged)) AS removed
        FROM wallets GROUP BY asset),
a AS (SELECT asset, count(*) AS n, sum(balance) AS s,
             count(*) FILTER (WHERE wallet_id NOT IN (SELECT wallet_id FROM wallets)) AS added
      FROM merged GROUP BY asset)
SELECT coalesce(a.asset, b.asset) AS asset, coalesce(b.n, 0) AS wallets_before, coalesce(a.n, 0) AS wallets_after,
       CAST(coalesce(b.s, 0) AS DECIMAL(38,8)) AS balance_before, CAST(coalesce(a.s, 0) AS DECIMAL(38,8)) AS balance_after,
       coalesce(a.added, 0) AS added, coalesce(b.removed, 0) AS removed
FROM a FULL JOIN b ON a.asset = b.asset
"""

ORPHAN_WALLET_CHANGES_SQL = """
SELECT DISTINCT change_seq, batch_id, wallet_id, upper(trim(op)) AS op, change_ts
FROM (SELECT DISTINCT * FROM wallet_changes) c
WHERE upper(trim(op)) IN ('U', 'D') AND wallet_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wallets w WHERE w.wallet_id = c.wallet_id)
"""

WALLETS_ABOVE_ASSET_AVERAGE_SQL = """
WITH a AS (SELECT asset, avg(balance) AS m FROM wallets GROUP BY asset)
SELECT w.wallet_id, w.asset, w.balance, CAST(a.m AS DOUBLE) AS asset_avg
FROM wallets w JOIN a USING (asset)
WHERE w.balance > a.m AND EXISTS (SELECT 1 FROM wallet_changes c WHERE c.wallet_id = w.wallet_id)
"""

_HISTORY_SQL = "WITH " + VALID_CHANGES_CTE + """
, per_batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wallet_id, batch_id ORDER BY change_seq DESC) AS rn
                   FROM valid_changes) WHERE rn = 1
),
commits AS (SELECT batch_id, max(change_ts) AS commit_ts FROM valid_changes GROUP BY batch_id),
steps AS (
    SELECT wallet_id, account_id, asset, balance, status, updated_ts, 0 AS v, true AS present,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS commit_ts FROM wallets
    UNION ALL
    SELECT p.wallet_id, account_id, asset, balance, status, change_ts, p.batch_id, op <> 'D', c.commit_ts
    FROM per_batch p JOIN commits c USING (batch_id)
),
ops AS (
    SELECT *, coalesce(lag(present) OVER (PARTITION BY wallet_id ORDER BY v), false) AS before FROM steps
),
history AS (
    SELECT wallet_id,
           CASE WHEN present THEN account_id END AS account_id, CASE WHEN present THEN asset END AS asset,
           CASE WHEN present THEN balance END AS balance, CASE WHEN present THEN status END AS status,
           CASE WHEN present THEN updated_ts END AS updated_ts,
           CAST(v AS BIGINT) AS _version, commit_ts AS _commit_ts,
           CASE WHEN v = 0 THEN 'I' WHEN NOT before AND present THEN 'I' WHEN before AND present THEN 'U'
                WHEN before AND NOT present THEN 'D' END AS _op
    FROM ops WHERE v = 0 OR before OR present
)
"""

WALLET_HISTORY_BUILD_SQL = _HISTORY_SQL + "SELECT * FROM history"

WALLET_AS_OF_SQL = _HISTORY_SQL + """
, s AS (SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY _version DESC) AS rn
        FROM history WHERE _version <= (SELECT max(batch_id) // 2 FROM wallet_changes))
SELECT wallet_id, account_id, asset, balance, status, updated_ts FROM s WHERE rn = 1 AND _op <> 'D'
"""

WALLET_VERSION_HISTORY_SQL = _HISTORY_SQL + """
, per AS (SELECT _version, max(_commit_ts) AS commit_ts, count(*) FILTER (WHERE _op = 'I') AS inserted,
                 count(*) FILTER (WHERE _op = 'U') AS updated, count(*) FILTER (WHERE _op = 'D') AS deleted
          FROM history GROUP BY _version)
SELECT *, CAST(sum(inserted - deleted) OVER (ORDER BY _version) AS BIGINT) AS live_rows FROM per
"""

WALLET_HISTORY_EXPIRE_SQL = _HISTORY_SQL + """
, k AS (SELECT max(batch_id) // 2 AS k FROM wallet_changes),
base AS (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY _version DESC) AS rn
            FROM history WHERE _version < (SELECT k FROM k)) WHERE rn = 1 AND _op <> 'D')
SELECT * FROM history WHERE _version >= (SELECT k FROM k)
UNION ALL SELECT * FROM base
"""


_STATE_AT = """
state_{n} AS (
    SELECT wallet_id, account_id, asset, balance, status, updated_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY _version DESC) AS rn
        FROM history WHERE _version <= {v}) WHERE rn = 1 AND _op <> 'D'
)
"""

_DIFF = """
SELECT coalesce(a.wallet_id, b.wallet_id) AS wallet_id,
       CASE WHEN a.wallet_id IS NULL THEN 'insert' WHEN b.wallet_id IS NULL THEN 'delete' END AS kind,
       a.account_id AS a_account_id, a.asset AS a_asset, a.balance AS a_balance, a.status AS a_status,
       a.updated_ts AS a_updated_ts, b.account_id AS b_account_id, b.asset AS b_asset, b.balance AS b_balance,
       b.status AS b_status, b.updated_ts AS b_updated_ts
FROM {a} a FULL JOIN {b} b ON a.wallet_id = b.wallet_id
WHERE a.wallet_id IS NULL OR b.wallet_id IS NULL
   OR a.account_id IS DISTINCT FROM b.account_id OR a.asset IS DISTINCT FROM b.asset
   OR a.balance IS DISTINCT FROM b.balance OR a.status IS DISTINCT FROM b.status
   OR a.updated_ts IS DISTINCT FROM b.updated_ts
"""

WALLET_VERSION_CHANGES_SQL = (_HISTORY_SQL + ", "
    + _STATE_AT.format(n="a", v="(SELECT max(batch_id) // 4 FROM wallet_changes)") + ", "
    + _STATE_AT.format(n="b", v="(SELECT max(batch_id) // 2 FROM wallet_changes)")
    + ", d AS (" + _DIFF.format(a="state_a", b="state_b") + """)
SELECT wallet_id, 'insert' AS change_type, b_account_id AS account_id, b_asset AS asset, b_balance AS balance,
       b_status AS status, b_updated_ts AS updated_ts FROM d WHERE kind = 'insert'
UNION ALL
SELECT wallet_id, 'delete', a_account_id, a_asset, a_balance, a_status, a_updated_ts FROM d WHERE kind = 'delete'
UNION ALL
SELECT wallet_id, 'update_preimage', a_account_id, a_asset, a_balance, a_status, a_updated_ts FROM d WHERE kind IS NULL
UNION ALL
SELECT wallet_id, 'update_postimage', b_account_id, b_asset, b_balance, b_status, b_updated_ts FROM d WHERE kind IS NULL
""")

WALLET_ROLLBACK_SQL = (_HISTORY_SQL + ", last AS (SELECT max(_version) AS l FROM history), "
    + _STATE_AT.format(n="cur", v="(SELECT l FROM last)") + ", "
    + _STATE_AT.format(n="tgt", v="(SELECT l // 2 FROM last)")
    + ", d AS (" + _DIFF.format(a="state_cur", b="state_tgt") + """)
SELECT wallet_id,
       CASE WHEN kind = 'delete' THEN NULL ELSE b_account_id END AS account_id,
       CASE WHEN kind = 'delete' THEN NULL ELSE b_asset END AS asset,
       CASE WHEN kind = 'delete' THEN NULL ELSE b_balance END AS balance,
       CASE WHEN kind = 'delete' THEN NULL ELSE b_status END AS status,
       CASE WHEN kind = 'delete' THEN NULL ELSE b_updated_ts END AS updated_ts,
       (SELECT l FROM last) + 1 AS _version,
       CASE WHEN kind = 'insert' THEN 'I' WHEN kind = 'delete' THEN 'D' ELSE 'U' END AS _op
FROM d
""")

_PROFILE = """
SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls,
       count(DISTINCT {c}) AS distinct_values, {fmt_min} AS min_value, {fmt_max} AS max_value
FROM wallet_changes
"""


def _profile(col: str, kind: str = "plain") -> str:
    if kind == "ts":
        lo = f"strftime(timezone('UTC', min({col})), '%Y-%m-%d %H:%M:%S.%f')"
        hi = f"strftime(timezone('UTC', max({col})), '%Y-%m-%d %H:%M:%S.%f')"
    else:
        lo, hi = f"CAST(min({col}) AS VARCHAR)", f"CAST(max({col}) AS VARCHAR)"
    return _PROFILE.format(c=col, fmt_min=lo, fmt_max=hi)


CHANGE_FEED_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    [_profile(c) for c in ("change_seq", "batch_id", "wallet_id", "op", "account_id", "asset", "balance", "status")]
    + [_profile("change_ts", "ts")])

WALLET_BALANCE_DRIFT_SQL = (_HISTORY_SQL + ", "
    + _STATE_AT.format(n="a", v="(SELECT max(batch_id) // 4 FROM wallet_changes)") + ", "
    + _STATE_AT.format(n="b", v="(SELECT max(batch_id) // 2 FROM wallet_changes)")
    + ", d AS (" + _DIFF.format(a="state_a", b="state_b") + """),
m AS (SELECT b_asset AS asset, 'inserted' AS part, b_balance AS amount FROM d WHERE kind = 'insert'
      UNION ALL SELECT a_asset, 'deleted', -a_balance FROM d WHERE kind = 'delete'
      UNION ALL SELECT a_asset, 'updated', -a_balance FROM d WHERE kind IS NULL
      UNION ALL SELECT b_asset, 'updated', b_balance FROM d WHERE kind IS NULL)
SELECT asset,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'inserted'), 0) AS DECIMAL(38,8)) AS inserted,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'deleted'), 0) AS DECIMAL(38,8)) AS deleted,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'updated'), 0) AS DECIMAL(38,8)) AS updated,
       CAST(sum(amount) AS DECIMAL(38,8)) AS net_change
FROM m GROUP BY asset
""")
