"""Staged 5-minute bars: renamed columns, rounded prices, whole-unit volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.numeric import round_half_away, safe_div, to_bigint_half_even

STG_COLUMNS = [
    "symbol",
    "trade_datetime",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
]


def _staged(raw: DataFrame, keep_date: bool) -> list:
    cols = [
        F.col("symbol"),
        F.col("datetime").alias("trade_datetime"),
        round_half_away("open", 4).alias("open_price"),
        round_half_away("high", 4).alias("high_price"),
        round_half_away("low", 4).alias("low_price"),
        round_half_away("close", 4).alias("close_price"),
        to_bigint_half_even("volume").alias("volume"),
    ]
    if keep_date and "trade_date" in raw.columns:
        cols.append(F.col("trade_date"))
    return cols


def stg_prices_5m(raw: DataFrame, keep_date: bool = False) -> DataFrame:
    """Every raw bar, prices rounded half away from zero to 4 decimals, volume to bigint.

    No row is filtered: bars with NULL prices stay and still count in the daily rollup.
    ``keep_date`` carries an upstream ``trade_date`` column along so the daily rollup
    groups on it instead of deriving it again.
    """
    return raw.select(*_staged(raw, keep_date))


def stg_prices(raw: DataFrame) -> DataFrame:
    """Clean staged bars: symbol, time and close present; bar range and return added.

    ``bar_range`` and ``bar_return_pct`` are computed from the unrounded raw values;
    the return is NULL when the open is 0 or NULL.
    """
    clean = raw.filter(F.col("symbol").isNotNull() & F.col("datetime").isNotNull() & F.col("close").isNotNull())
    return clean.select(
        *_staged(clean, False),
        round_half_away(F.col("high") - F.col("low"), 4).alias("bar_range"),
        round_half_away(safe_div(F.col("close") - F.col("open"), F.col("open")) * 100.0, 4).alias(
            "bar_return_pct"
        ),
    )


def stage_bars_plain(raw: DataFrame) -> DataFrame:
    """Renames only: no rounding, casting or filtering."""
    return raw.select(
        "symbol",
        F.col("datetime").alias("trade_datetime"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
    )
