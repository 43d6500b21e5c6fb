"""Average true range, ATR bands and the recursive SuperTrend line.

True range and ATR are window expressions. SuperTrend's final bands depend on their own
previous values, which no window frame expresses, so only that recursion runs in
``applyInPandas``: one group per symbol holding one row per trading day (its size is
bounded by the calendar, not by the number of bars), with the true range and ATR
already computed on the JVM side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.indicators import exact_mean

SUPERTREND_SCHEMA = (
    "symbol string, trade_date date, final_upper double, final_lower double, direction string, supertrend double"
)


def true_range(prev_close_window: Window) -> F.Column:
    """Largest of high-low, |high-prev close|, |low-prev close|; NULL terms ignored."""
    prev = F.lag("daily_close").over(prev_close_window)
    h, lo = F.col("daily_high"), F.col("daily_low")
    return F.greatest(h - lo, F.abs(h - prev), F.abs(lo - prev))


def atr_bands(daily: DataFrame, n: int = 14, m: float = 2.0) -> DataFrame:
    """ATR over n rows and bands at m ATR around the 20-row mean close."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    tr = daily.select("symbol", "trade_date", "daily_close", true_range(w).alias("true_range"))
    out = tr.select(
        "symbol", "trade_date", "true_range",
        F.avg("true_range").over(w.rowsBetween(-(n - 1), 0)).alias("atr_14"),
        exact_mean(F.col("daily_close"), 20).alias("atr_middle"),
    )
    return out.select(
        "*",
        (F.col("atr_middle") + F.lit(m) * F.col("atr_14")).alias("atr_upper"),
        (F.col("atr_middle") - F.lit(m) * F.col("atr_14")).alias("atr_lower"),
    )


def _supertrend_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date")
    close = pdf["daily_close"].to_numpy(dtype=float)
    bu = pdf["basic_upper"].to_numpy(dtype=float)
    bl = pdf["basic_lower"].to_numpy(dtype=float)
    n = len(pdf)
    fu = np.empty(n)
    fl = np.empty(n)
    up = np.zeros(n, dtype=bool)
    for i in range(n):
        if i == 0:
            fu[i], fl[i], up[i] = bu[i], bl[i], False
            continue
        fu[i] = bu[i] if (bu[i] < fu[i - 1] or close[i - 1] > fu[i - 1]) else fu[i - 1]
        fl[i] = bl[i] if (bl[i] > fl[i - 1] or close[i - 1] < fl[i - 1]) else fl[i - 1]
        if not up[i - 1] and close[i] > fu[i]:
            up[i] = True
        elif up[i - 1] and close[i] < fl[i]:
            up[i] = False
        else:
            up[i] = up[i - 1]
    return pd.DataFrame(
        {
            "symbol": pdf["symbol"].to_numpy(),
            "trade_date": pdf["trade_date"].to_numpy(),
            "final_upper": fu,
            "final_lower": fl,
            "direction": np.where(up, "up", "down"),
            "supertrend": np.where(up, fl, fu),
        }
    )


def supertrend(daily: DataFrame, period: int = 10, multiplier: float = 3.0) -> DataFrame:
    """SuperTrend per symbol over rows with high, low and close all present."""
    rows = daily.filter(
        F.col("daily_high").isNotNull() & F.col("daily_low").isNotNull() & F.col("daily_close").isNotNull()
    )
    w = Window.partitionBy("symbol").orderBy("trade_date")
    tr = rows.select("symbol", "trade_date", "daily_high", "daily_low", "daily_close", true_range(w).alias("_tr"))
    atr = F.avg("_tr").over(w.rowsBetween(-(period - 1), 0))
    hl2 = (F.col("daily_high") + F.col("daily_low")) / 2.0
    basic = tr.select(
        "symbol", "trade_date", "daily_close",
        (hl2 + F.lit(multiplier) * atr).alias("basic_upper"),
        (hl2 - F.lit(multiplier) * atr).alias("basic_lower"),
    )
    return basic.groupBy("symbol").applyInPandas(_supertrend_group, SUPERTREND_SCHEMA)
