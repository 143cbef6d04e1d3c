"""Validation and normalization rules for landed trade ticks.

All rules are plain column expressions, so they run inside whole-stage codegen and
the same definitions serve the batch ingest, the streams and every report built on
the processed ticks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.timeutil import utc_date

# A plain decimal number as the feed should send it: 1 to 16 digits, optionally a
# dot and 1 to 8 fraction digits.
PLAIN_DECIMAL_PATTERN = r"^[0-9]{1,16}(\.[0-9]{1,8})?\z"

# Spellings of the trade side accepted after trimming and lower-casing.
BUY_SPELLINGS = ("buy", "b")
SELL_SPELLINGS = ("sell", "s")

# A normalized symbol is three upper-case letters, a dash and three more.
KNOWN_SYMBOL_PATTERN = r"^[A-Z]{3}-[A-Z]{3}\z"

# Rejection reasons, in the order the checks are applied.
REJECT_REASONS = ("null_trade_ts", "bad_price", "bad_qty", "bad_side")

PRICE_TYPE = "decimal(24,8)"


def normalize_symbol(symbol: Column) -> Column:
    """Trim, upper-case and spell pairs with a dash (``qrt/usd `` becomes ``QRT-USD``)."""
    return F.translate(F.upper(F.trim(symbol)), "/", "-")


def normalize_side(side: Column) -> Column:
    """``buy`` or ``sell``; null for anything else."""
    s = F.lower(F.trim(side))
    return (F.when(s.isin(*BUY_SPELLINGS), F.lit("buy"))
             .when(s.isin(*SELL_SPELLINGS), F.lit("sell")))


def is_plain_positive_decimal(text: Column) -> Column:
    """True when the trimmed text is a plain decimal above zero; false (never null) otherwise."""
    t = F.trim(text)
    shaped = F.coalesce(t.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
    # The cast is guarded by the shape test, so it can neither fail nor overflow.
    positive = F.when(shaped, t.try_cast(PRICE_TYPE) > 0)
    return F.coalesce(positive, F.lit(False))


def to_price(text: Column) -> Column:
    """Exact decimal value of a validated price or quantity."""
    return F.trim(text).try_cast(PRICE_TYPE)


def reject_reason(trade_ts: Column, price: Column, qty: Column, side: Column) -> Column:
    """The first failing check of a landed row, or null when the row is valid."""
    return (F.when(trade_ts.isNull(), F.lit("null_trade_ts"))
             .when(~is_plain_positive_decimal(price), F.lit("bad_price"))
             .when(~is_plain_positive_decimal(qty), F.lit("bad_qty"))
             .when(normalize_side(side).isNull(), F.lit("bad_side")))


def raw_reject_reason() -> Column:
    """``reject_reason`` over the standard raw tick columns."""
    return reject_reason(F.col("trade_ts"), F.col("price"), F.col("qty"), F.col("side"))


def is_valid_tick() -> Column:
    return raw_reject_reason().isNull()


def typed_tick_columns() -> list[Column]:
    """Projection from raw landing columns to the processed, typed tick columns."""
    return [
        F.col("venue"),
        F.col("tick_id"),
        normalize_symbol(F.col("symbol")).alias("symbol"),
        F.col("trade_ts"),
        utc_date(F.col("trade_ts")).alias("trade_date"),
        to_price(F.col("price")).alias("price"),
        to_price(F.col("qty")).alias("qty"),
        normalize_side(F.col("side")).alias("side"),
        F.col("account_id"),
        F.col("ingest_ts"),
        F.col("src_file"),
        F.col("line_no"),
    ]


PROCESSED_COLUMNS = ["venue", "tick_id", "symbol", "trade_ts", "trade_date", "price", "qty",
                     "side", "account_id", "ingest_ts", "src_file", "line_no"]


def notional(price: Column, qty: Column) -> Column:
    """price times qty, rounded half-up to 8 decimals, computed exactly.

    A direct product of two decimal(24,8) would lose digits, so the quantity is taken
    apart: eight high and eight low digits of its whole part, and its fraction.  Only the
    product with the fraction has more than 8 decimals, so only it is rounded."""
    whole = F.floor(qty)
    high = F.floor(whole / F.lit(100_000_000).cast("decimal(9,0)")).cast("decimal(8,0)")
    low = F.pmod(whole, F.lit(100_000_000).cast("decimal(9,0)")).cast("decimal(8,0)")
    price = price.cast("decimal(24,8)")
    parts = [(price * high).cast("decimal(28,8)") * F.lit(100_000_000).cast("decimal(9,0)"), price * low,
             F.round(price * (qty - whole).cast("decimal(8,8)"), 8)]
    total = parts[0].cast("decimal(37,8)") + parts[1].cast("decimal(37,8)")
    return (total.cast("decimal(37,8)") + parts[2].cast("decimal(37,8)")).cast("decimal(38,8)")
