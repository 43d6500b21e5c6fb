"""Landed loads -> canonical raw 5-minute bars.

A landed row is ``(symbol, datetime, open, high, low, close, volume, source_load_ts,
load_batch_id, line_no)``. The raw bar table keeps, per exact ``(symbol, datetime)``,
the first arrival: earliest ``source_load_ts``, then lowest ``line_no`` (the batch id
breaks the tie between two loads stamped with the same time). NaN is stored as NULL and
rows whose five values are all missing claim no key. Applying loads one by one in time
order with "insert if the key is absent" gives exactly this table, so a batch of any
number of loads is deduplicated in one distributed pass.

Layout: the dedupe is a grouping on the exact key, combined map-side, so neither a very
active symbol (a crypto pair trading around the clock) nor a bar landed many times
concentrates in one task. The daily rollup that follows aggregates partially before its
own shuffle, so that second exchange carries one row per (symbol, day, map task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.numeric import nan_to_null
from tickmart.schema import BAR_FIELDS, RAW_COLUMNS

ARRIVAL_ORDER = ["source_load_ts", "load_batch_id", "line_no"]


def all_fields_missing() -> Column:
    """True when open, high, low, close and volume are all NULL (NaN already NULL)."""
    cond = F.lit(True)
    for f in BAR_FIELDS:
        cond = cond & F.col(f).isNull()
    return cond


def clean_landed(landed: DataFrame) -> DataFrame:
    """NaN -> NULL on the five bar fields and drop rows with all five missing."""
    out = landed.select(
        *[nan_to_null(c).alias(c) if c in BAR_FIELDS else F.col(c) for c in landed.columns]
    )
    return out.filter(~all_fields_missing())


def first_arrival_by_day(landed: DataFrame) -> DataFrame:
    """Raw bars with an extra ``trade_date`` column.

    Keeps the first arrival of each exact ``(symbol, datetime)``: the minimum of the
    struct ``(source_load_ts, load_batch_id, line_no, values...)`` per key. As an
    aggregate it is combined map-side before the shuffle, so even a key with a huge
    number of landed copies leaves each map task as one row.
    """
    clean = clean_landed(landed)
    first = F.min(F.struct(*ARRIVAL_ORDER, *BAR_FIELDS)).alias("_first")
    keyed = clean.groupBy("symbol", "datetime").agg(first)
    return keyed.select(
        "symbol",
        "datetime",
        *[F.col(f"_first.{c}").alias(c) for c in BAR_FIELDS],
        F.col("_first.source_load_ts").alias("source_load_ts"),
        F.col("_first.load_batch_id").alias("load_batch_id"),
        F.to_date("datetime").alias("trade_date"),
    )


def raw_bars(landed: DataFrame) -> DataFrame:
    """The raw 5-minute bar table built from any set of landed loads."""
    return first_arrival_by_day(landed).select(*RAW_COLUMNS)


def bar_direction(open_col: str, close_col: str) -> Column:
    """'down' when open > close, else 'up' (also when either side is NULL)."""
    return F.when(F.col(open_col) > F.col(close_col), F.lit("down")).otherwise(F.lit("up"))
