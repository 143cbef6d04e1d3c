"""Promotion of landed trade ticks from the raw zone to the processed zone.

The raw feed is dirty: redeliveries, corrected re-sends, exact copies, junk numbers,
odd symbol and side spellings.  ``clean_ticks`` is the single definition of a valid,
deduplicated tick that every downstream report uses; ``ingest_ticks`` writes it as
a ``trade_date``-partitioned dataset and quarantines the rejected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import ticks as tk
from lakeshore.operators.dedup import pick_per_key
from lakeshore.session import materialize, work_dir
from lakeshore.sources.delimited import CORRUPT, read_csv
from lakeshore.sources.partitioned import read_partitioned, write_partitioned
from lakeshore.sources.schemas import PROCESSED_TICKS, TICKS_RAW
from lakeshore.sources.tables import read_table

TICK_KEY = ["venue", "tick_id"]
# Among repeated keys the latest arrival wins; (src_file, line_no) breaks ties.  Rows
# equal on all three are ordered by their remaining values, so the pick is
# deterministic even for conflicting copies of one landing line.
LATEST_ARRIVAL = ["ingest_ts", "src_file", "line_no", "trade_ts", "price", "qty", "side", "symbol", "account_id"]


def typed_valid_ticks(raw: DataFrame) -> DataFrame:
    """Valid landed rows, typed and normalized, repeats still present."""
    return raw.filter(tk.is_valid_tick()).select(*tk.typed_tick_columns())


def clean_ticks(raw: DataFrame) -> DataFrame:
    """Valid ticks, one per (venue, tick_id): the latest arrival of each trade."""
    return pick_per_key(typed_valid_ticks(raw), TICK_KEY, LATEST_ARRIVAL, latest=True,
                        columns=tk.PROCESSED_COLUMNS)


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Valid ticks, one per (venue, tick_id): the earliest arrival (later corrections dropped)."""
    return pick_per_key(typed_valid_ticks(raw), TICK_KEY, LATEST_ARRIVAL, latest=False,
                        columns=tk.PROCESSED_COLUMNS)


def rejected_ticks(raw: DataFrame) -> DataFrame:
    """Invalid landed rows with the reason of their first failing check."""
    return (raw.withColumn("reason", tk.raw_reject_reason())
               .filter(F.col("reason").isNotNull()))


def ingest_ticks(spark: SparkSession, raw: DataFrame, processed_dir: str,
                 quarantine_dir: str) -> DataFrame:
    """Write valid deduplicated ticks partitioned by trade_date and quarantine the rest.

    Both writes use dynamic partition overwrite, so rerunning on the same input
    replaces the partitions it produced instead of adding a second copy.  The
    quarantine keeps every raw column plus ``reason``, partitioned by the reason.
    """
    write_partitioned(clean_ticks(raw), processed_dir, ["trade_date"])
    write_partitioned(rejected_ticks(raw), quarantine_dir, ["reason"])
    return read_partitioned(spark, processed_dir, schema=PROCESSED_TICKS).select(*tk.PROCESSED_COLUMNS)


def ingest_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote ``ticks_raw`` into a new processed dataset and return it as read back."""
    base = work_dir(spark, "ingest_ticks")
    raw = read_table(spark, data_dir, "ticks_raw")
    return ingest_ticks(spark, raw, f"{base}/processed", f"{base}/quarantine")


def ingest_landing_files(spark: SparkSession, landing_dir: str, target_dir: str) -> DataFrame:
    """Promote a folder of delimited landing files and return the processed ticks.

    Files are parsed once.  Under ``target_dir`` the job writes ``processed`` (partitioned
    by trade date), ``quarantine`` (readable rows that fail a check, with file, line and
    reason) and ``unreadable`` (the text of records that do not fit the schema, with the
    landing file that holds them).  Values may hold line breaks, so one task reads a whole
    file: many files of moderate size load faster than a few huge ones.
    """
    files = read_csv(spark, landing_dir, TICKS_RAW, whole_records=True)
    parsed = materialize(files.select("*", F.col("_metadata.file_path").alias("landing_file")), "landed-records")
    unreadable = F.col(CORRUPT).isNotNull()
    (parsed.where(unreadable).select("landing_file", F.col(CORRUPT).alias("text"))
     .write.mode("overwrite").parquet(f"{target_dir}/unreadable"))
    return ingest_ticks(spark, parsed.where(~unreadable).select(*TICKS_RAW.fieldNames()),
                        f"{target_dir}/processed", f"{target_dir}/quarantine")


def load_clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ticks(read_table(spark, data_dir, "ticks_raw"))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Rejected rows per landing file and reason, with their line range."""
    return (rejected_ticks(raw)
            .groupBy("src_file", "reason")
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.min("line_no").alias("first_line"),
                 F.max("line_no").alias("last_line")))


def ingest_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_report(read_table(spark, data_dir, "ticks_raw"))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, rejects, repeated deliveries, late rows and arrival window.

    A row is a repeat when an earlier arrival of the same (venue, tick_id) exists;
    this is "not the first arrival of its key", found by comparing each row with the
    per-key minimum arrival (an aggregate plus a join on the key, no per-key sort).
    """
    raw = read_table(spark, data_dir, "ticks_raw")
    arrival = F.struct("ingest_ts", "src_file", "line_no")
    firsts = (raw.groupBy(*TICK_KEY).agg(F.min(arrival).alias("_first")))
    flagged = (raw.join(firsts, TICK_KEY, "left")
                  .withColumn("_repeat", arrival > F.col("_first")))
    late = (F.unix_micros("ingest_ts") - F.unix_micros("trade_ts")) > F.lit(600 * 1_000_000)
    return (flagged.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(tk.raw_reject_reason().isNotNull()).alias("rejected"),
                 F.count_if(F.coalesce(F.col("_repeat"), F.lit(False))).alias("repeats"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"),
                 F.max("line_no").alias("max_line")))


# Constraint rules checked on raw ticks before promotion, in report order.
CONSTRAINT_RULES = ("trade_ts_not_null", "price_not_null", "qty_not_null", "price_valid",
                    "qty_valid", "side_valid", "symbol_known", "late_le_1d")


def tick_constraints() -> dict[str, F.Column]:
    """Each rule as a predicate that is true when the row satisfies it (never null)."""
    lag = F.unix_micros("ingest_ts") - F.unix_micros("trade_ts")
    return {
        "trade_ts_not_null": F.col("trade_ts").isNotNull(),
        "price_not_null": F.col("price").isNotNull(),
        "qty_not_null": F.col("qty").isNotNull(),
        "price_valid": tk.is_plain_positive_decimal(F.col("price")),
        "qty_valid": tk.is_plain_positive_decimal(F.col("qty")),
        "side_valid": F.coalesce(tk.normalize_side(F.col("side")).isNotNull(), F.lit(False)),
        "symbol_known": F.coalesce(tk.normalize_symbol(F.col("symbol")).rlike(tk.KNOWN_SYMBOL_PATTERN),
                                   F.lit(False)),
        "late_le_1d": F.col("trade_ts").isNull() | (lag <= F.lit(86_400 * 1_000_000)),
    }


def ticks_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeshore.operators.changes import constraint_report
    raw = read_table(spark, data_dir, "ticks_raw")
    return constraint_report(raw, tick_constraints(), CONSTRAINT_RULES)


#: The tick rules as SQL functions; Spark inlines their bodies into the calling query.
TICK_RULE_FUNCTIONS = {
    "tick_symbol(word STRING) RETURNS STRING": "translate(upper(trim(word)), '/', '-')",
    "tick_side(word STRING) RETURNS STRING":
        "CASE WHEN lower(trim(word)) IN ('buy', 'b') THEN 'buy' WHEN lower(trim(word)) IN ('sell', 's') THEN 'sell' END",
    "tick_number(word STRING) RETURNS DECIMAL(24, 8)":
        "CASE WHEN trim(word) RLIKE '^[0-9]{1,16}([.][0-9]{1,8})?\\\\z' AND try_cast(trim(word) AS DECIMAL(24, 8)) > 0 "
        "THEN try_cast(trim(word) AS DECIMAL(24, 8)) END",
}


def register_tick_rules(spark: SparkSession) -> None:
    """Makes ``tick_symbol``, ``tick_side`` and ``tick_number`` callable in SQL texts."""
    for signature, body in TICK_RULE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def tick_rule_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticks cleaned by a SQL query that calls the tick rules by name."""
    register_tick_rules(spark)
    return spark.sql("""
        SELECT *, trade_ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IS NOT NULL AS valid
        FROM (SELECT tick_id, venue, src_file, line_no, trade_ts, tick_symbol(symbol) AS symbol, tick_side(side) AS side,
                     tick_number(price) AS price, tick_number(qty) AS qty FROM {ticks})""",
                     ticks=read_table(spark, data_dir, "ticks_raw")).drop("trade_ts")



# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

LATEST_ORDER_SQL = ("ingest_ts DESC, src_file DESC, line_no DESC, trade_ts DESC NULLS LAST, price DESC NULLS LAST, "
                    "qty DESC NULLS LAST, side DESC NULLS LAST, symbol DESC NULLS LAST, account_id DESC NULLS LAST")
EARLIEST_ORDER_SQL = ("ingest_ts, src_file, line_no, trade_ts NULLS FIRST, price NULLS FIRST, qty NULLS FIRST, "
                      "side NULLS FIRST, symbol NULLS FIRST, account_id NULLS FIRST")


def clean_ticks_cte(source: str = "ticks_raw", name: str = "clean", earliest: bool = False) -> str:
    """DuckDB CTE pair ``<name>_typed, <name>``: the clean ticks of ``source``
    (latest arrival per key, or the earliest with ``earliest``)."""
    order = EARLIEST_ORDER_SQL if earliest else LATEST_ORDER_SQL
    return rf"""
{name}_typed AS (
    SELECT venue, tick_id,
           replace(upper(trim(symbol)), '/', '-') AS symbol,
           trade_ts,
           CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date,
           TRY_CAST(trim(price) AS DECIMAL(24,8)) AS price,
           TRY_CAST(trim(qty) AS DECIMAL(24,8)) AS qty,
           CASE WHEN lower(trim(side)) IN ('buy', 'b') THEN 'buy' ELSE 'sell' END AS side,
           account_id, ingest_ts, src_file, line_no
    FROM {source}
    WHERE trade_ts IS NOT NULL
      AND coalesce(regexp_full_match(trim(price), '[0-9]{{1,16}}(\.[0-9]{{1,8}})?'), false)
      AND TRY_CAST(trim(price) AS DECIMAL(24,8)) > 0
      AND coalesce(regexp_full_match(trim(qty), '[0-9]{{1,16}}(\.[0-9]{{1,8}})?'), false)
      AND TRY_CAST(trim(qty) AS DECIMAL(24,8)) > 0
      AND lower(trim(side)) IN ('buy', 'b', 'sell', 's')
),
{name} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY venue, tick_id
                                     ORDER BY {order}) AS rn
        FROM {name}_typed) WHERE rn = 1
)
"""


CLEAN_TICKS_CTE = "WITH " + clean_ticks_cte()

INGEST_TICKS_SQL = CLEAN_TICKS_CTE + "SELECT * FROM clean"

REJECT_REASON_SQL = r"""
CASE WHEN trade_ts IS NULL THEN 'null_trade_ts'
     WHEN NOT (coalesce(regexp_full_match(trim(price), '[0-9]{1,16}(\.[0-9]{1,8})?'), false)
               AND TRY_CAST(trim(price) AS DECIMAL(24,8)) > 0) THEN 'bad_price'
     WHEN NOT (coalesce(regexp_full_match(trim(qty), '[0-9]{1,16}(\.[0-9]{1,8})?'), false)
               AND TRY_CAST(trim(qty) AS DECIMAL(24,8)) > 0) THEN 'bad_qty'
     WHEN lower(trim(side)) IN ('buy', 'b', 'sell', 's') THEN NULL
     ELSE 'bad_side' END
"""

INGEST_QUARANTINE_REPORT_SQL = f"""
SELECT src_file, reason, count(*) AS rejected, min(line_no) AS first_line, max(line_no) AS last_line
FROM (SELECT *, {REJECT_REASON_SQL} AS reason FROM ticks_raw)
WHERE reason IS NOT NULL
GROUP BY src_file, reason
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH r AS (
    SELECT *, {REJECT_REASON_SQL} AS reason,
           min((ingest_ts, src_file, line_no)) OVER (PARTITION BY venue, tick_id) AS first_arrival
    FROM ticks_raw
)
SELECT src_file, count(*) AS row_count,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE (ingest_ts, src_file, line_no) > first_arrival) AS repeats,
       count(*) FILTER (WHERE trade_ts IS NOT NULL AND ingest_ts - trade_ts > INTERVAL 10 MINUTE) AS late,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts, max(line_no) AS max_line
FROM r GROUP BY src_file
"""

TICKS_CONSTRAINT_REPORT_SQL = r"""
WITH c AS (
    SELECT
      count(*) FILTER (WHERE trade_ts IS NULL) AS trade_ts_not_null,
      count(*) FILTER (WHERE price IS NULL) AS price_not_null,
      count(*) FILTER (WHERE qty IS NULL) AS qty_not_null,
      count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(price), '[0-9]{1,16}(\.[0-9]{1,8})?')
                                          AND TRY_CAST(trim(price) AS DECIMAL(24,8)) > 0, false)) AS price_valid,
      count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(qty), '[0-9]{1,16}(\.[0-9]{1,8})?')
                                          AND TRY_CAST(trim(qty) AS DECIMAL(24,8)) > 0, false)) AS qty_valid,
      count(*) FILTER (WHERE NOT coalesce(lower(trim(side)) IN ('buy', 'b', 'sell', 's'), false)) AS side_valid,
      count(*) FILTER (WHERE NOT coalesce(regexp_full_match(replace(upper(trim(symbol)), '/', '-'),
                                                            '[A-Z]{3}-[A-Z]{3}'), false)) AS symbol_known,
      count(*) FILTER (WHERE trade_ts IS NOT NULL AND ingest_ts - trade_ts > INTERVAL 1 DAY) AS late_le_1d
    FROM ticks_raw
)
SELECT rule, violations, violations = 0 AS passes
FROM c UNPIVOT (violations FOR rule IN (trade_ts_not_null, price_not_null, qty_not_null, price_valid,
                                        qty_valid, side_valid, symbol_known, late_le_1d))
"""

TICK_RULE_FUNCTIONS_SQL = r"""
WITH t AS (
  SELECT *, replace(upper(trim(symbol)), '/', '-') AS s,
         CASE WHEN lower(trim(side)) IN ('buy', 'b') THEN 'buy' WHEN lower(trim(side)) IN ('sell', 's') THEN 'sell' END AS d,
         CASE WHEN regexp_full_match(trim(price), '[0-9]{1,16}(\.[0-9]{1,8})?') THEN nullif(CAST(trim(price) AS DECIMAL(24,8)), 0) END AS p,
         CASE WHEN regexp_full_match(trim(qty), '[0-9]{1,16}(\.[0-9]{1,8})?') THEN nullif(CAST(trim(qty) AS DECIMAL(24,8)), 0) END AS q
  FROM ticks_raw)
SELECT tick_id, venue, src_file, line_no, s AS symbol, d AS side, p AS price, q AS qty,
       trade_ts IS NOT NULL AND p IS NOT NULL AND q IS NOT NULL AND d IS NOT NULL AS valid FROM t
"""
