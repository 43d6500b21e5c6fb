"""Questions asked of the feature table: signals, snapshots, chart series, top-k rows.

All of them run for every symbol at once; per-symbol variants are a filter on top.
Top-k per symbol uses ``row_number() <= k``, which Catalyst turns into a partial
``WindowGroupLimit`` before the shuffle, so at most k rows per symbol and map task move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import safe_div
from tickmart.functions.text import fixed_text
from tickmart.operators.bars import bar_direction
from tickmart.operators.indicators import RSI_OVERBOUGHT, RSI_OVERSOLD

BB_UPPER_SIGNAL = 1.0
BB_LOWER_SIGNAL = -1.0


def in_range(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "trade_date") -> DataFrame:
    """Inclusive date range; applied after the windows so values keep their full history."""
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(col) <= F.lit(end))
    return df


def rsi_signal() -> Column:
    r = F.col("rsi_14")
    return F.when(r > RSI_OVERBOUGHT, F.lit("overbought")).when(r < RSI_OVERSOLD, F.lit("oversold"))


def bb_signal() -> Column:
    b = F.col("bb_position")
    return F.when(b > BB_UPPER_SIGNAL, F.lit("above_upper")).when(b < BB_LOWER_SIGNAL, F.lit("below_lower"))


def macd_signal() -> Column:
    h = F.col("macd_histogram")
    return F.when(h > 0, F.lit("bullish")).when(h <= 0, F.lit("bearish"))


def with_signals(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {"rsi_signal": rsi_signal(), "bb_signal": bb_signal(), "macd_signal": macd_signal()}
    )


def signal_history(features: DataFrame) -> DataFrame:
    """Every feature row classified; ``signal_count`` = number of non-NULL signals."""
    s = with_signals(features)
    count = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in ["rsi_signal", "bb_signal", "macd_signal"])
    return s.select(
        "symbol", "trade_date", "rsi_signal", "bb_signal", "macd_signal", count.cast("int").alias("signal_count")
    )


def latest_per_symbol(df: DataFrame, k: int = 1, order: str = "trade_date") -> DataFrame:
    """The k rows with the latest ``order`` value per symbol, with ``rank`` 1 = latest."""
    w = Window.partitionBy("symbol").orderBy(F.col(order).desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def technical_snapshot(features: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Latest feature row per symbol in range: formatted metrics and signal list."""
    latest = latest_per_symbol(in_range(features, start, end))
    s = with_signals(latest)
    names = F.array_compact(F.array(F.col("rsi_signal"), F.col("bb_signal"), F.col("macd_signal")))
    return s.select(
        "symbol",
        "trade_date",
        F.col("daily_close").alias("latest_close"),
        "daily_return_pct",
        F.coalesce(fixed_text("rsi_14", 1, null_text=None), F.lit("N/A")).alias("rsi_text"),
        F.coalesce(fixed_text("bb_position", 2, null_text=None), F.lit("N/A")).alias("bb_text"),
        "rsi_signal",
        "bb_signal",
        "macd_signal",
        F.when(F.size(names) == 0, F.array(F.lit("none"))).otherwise(names).alias("signals"),
    )


def candlestick_series(features: DataFrame) -> DataFrame:
    """Daily candles with overlays and colour directions, ordered by symbol and date."""
    return features.select(
        "symbol",
        "trade_date",
        "daily_open",
        "daily_high",
        "daily_low",
        "daily_close",
        "daily_volume",
        "ema_20",
        "ema_50",
        "ema_200",
        "bb_upper",
        "bb_lower",
        "rsi_14",
        "macd_line",
        "signal_line",
        "macd_histogram",
        bar_direction("daily_open", "daily_close").alias("bar_direction"),
        F.when(F.col("macd_histogram") < 0, F.lit("down")).otherwise(F.lit("up")).alias("hist_direction"),
    ).orderBy("symbol", "trade_date")


def intraday_candles(raw: DataFrame, symbol: str | None = None) -> DataFrame:
    """Raw 5-minute candles of one symbol (or all), in time order, with direction."""
    if symbol is not None:
        raw = raw.filter(F.col("symbol") == F.lit(symbol))
    return raw.select(
        "symbol", "datetime", "open", "high", "low", "close", "volume",
        bar_direction("open", "close").alias("bar_direction"),
    ).orderBy("symbol", "datetime")


def recent_feature_rows(features: DataFrame, k: int = 10) -> DataFrame:
    """Per symbol the k latest feature rows, newest first (rank 1 = latest)."""
    top = latest_per_symbol(features, k)
    return top.select(
        "symbol", F.col("rank").cast("int").alias("rank"), "trade_date", "daily_close", "daily_return_pct",
        "ema_20", "ema_50", "rsi_14", "macd_line", "bb_position",
    )


def last_indicator_rows(features: DataFrame, k: int = 10, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Per symbol the k latest rows in range, listed oldest first."""
    top = latest_per_symbol(in_range(features, start, end), k)
    return top.select(
        "symbol", "trade_date", F.col("rank").cast("int").alias("rank"), "daily_close", "ema_20", "ema_50",
        "rsi_14", "macd_line", "bb_position", "stoch_k",
    ).orderBy("symbol", "trade_date")


def indicator_availability(features: DataFrame, start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    """Per symbol in range: row count and whether each charted indicator has a value."""
    cols = ["ema_20", "ema_50", "ema_200", "bb_upper", "rsi_14", "macd_line"]
    return in_range(features, start, end).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        *[(F.count(c) > 0).alias(f"has_{c}") for c in cols],
    )


def indicator_series_range(features: DataFrame, symbol: str, start: dt.date, end: dt.date) -> DataFrame:
    """One symbol's feature rows in an inclusive range, values from the full history."""
    one = features.filter(F.col("symbol") == F.lit(symbol))
    return in_range(one, start, end).orderBy("trade_date")


def period_summary(features: DataFrame, days: int = 30) -> DataFrame:
    """Per symbol, a summary of its last ``days`` calendar days of daily rows.

    The window ``trade_date > L - days`` is taken from each symbol's own latest date L;
    features are already distributed by symbol, so the per-symbol max and the grouping
    reuse that layout without another shuffle.
    """
    last = F.max("trade_date").over(Window.partitionBy("symbol"))
    rows = features.withColumn("_last", last).filter(F.col("trade_date") > F.date_sub("_last", days))
    agg = rows.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.min_by("daily_open", F.when(F.col("daily_open").isNotNull(), F.col("trade_date"))).alias("period_open"),
        F.max_by("daily_close", F.when(F.col("daily_close").isNotNull(), F.col("trade_date"))).alias("period_close"),
        F.max("daily_high").alias("period_high"),
        F.min("daily_low").alias("period_low"),
        F.sum("daily_volume").alias("total_volume"),
        F.avg("rsi_14").alias("avg_rsi_14"),
        F.max_by("rsi_14", "trade_date").alias("last_rsi_14"),
        F.max_by("bb_position", "trade_date").alias("last_bb_position"),
    )
    agg = agg.withColumn(
        "period_return_pct",
        safe_div(F.col("period_close") - F.col("period_open"), F.col("period_open")) * 100.0,
    )
    text = F.concat_ws(
        " ",
        F.concat(F.col("symbol"), F.lit(" over the "), F.col("trading_days").cast("string"),
                 F.lit(" trading days from "), F.col("first_date").cast("string"), F.lit(" to "),
                 F.col("last_date").cast("string"), F.lit(":")),
        F.concat(F.lit("opened at "), fixed_text("period_open", 2), F.lit(", closed at "),
                 fixed_text("period_close", 2), F.lit(" ("), fixed_text("period_return_pct", 2), F.lit("%),")),
        F.concat(F.lit("range "), fixed_text("period_low", 2), F.lit(" to "), fixed_text("period_high", 2), F.lit(",")),
        F.concat(F.lit("volume "), F.coalesce(F.col("total_volume").cast("string"), F.lit("n/a")), F.lit(",")),
        F.concat(F.lit("average RSI "), fixed_text("avg_rsi_14", 1), F.lit(", last RSI "),
                 fixed_text("last_rsi_14", 1), F.lit(", last BB position "), fixed_text("last_bb_position", 2),
                 F.lit(".")),
    )
    return agg.select(
        "symbol", "first_date", "last_date", "trading_days", "period_open", "period_close",
        "period_return_pct", "period_high", "period_low", "total_volume", "avg_rsi_14",
        "last_rsi_14", "last_bb_position", text.alias("summary_text"),
    )


def price_series_with_fallback(daily: DataFrame, raw: DataFrame) -> DataFrame:
    """Daily closes for symbols the daily table has; raw 5-minute closes for the rest."""
    d = daily.select(
        "symbol", F.col("trade_date").cast("timestamp_ntz").alias("x"), F.col("daily_close").alias("y"),
        F.lit("daily").alias("source"),
    )
    have = daily.select("symbol").distinct()
    r = raw.join(have, "symbol", "left_anti").select(
        "symbol", F.col("datetime").alias("x"), F.col("close").alias("y"), F.lit("raw").alias("source")
    )
    raw_symbols = raw.select("symbol").distinct()
    return d.join(raw_symbols, "symbol", "left_semi").unionByName(r)


BAR_SECONDS = 300


def intraday_gaps(raw: DataFrame) -> DataFrame:
    """Per symbol and day: bars present versus 5-minute slots between the day's first and
    last bar, the number of missing slots and the coverage ratio (one partial aggregate)."""
    day = raw.withColumn("trade_date", F.to_date("datetime"))
    agg = day.groupBy("symbol", "trade_date").agg(
        F.min("datetime").alias("first_bar"),
        F.max("datetime").alias("last_bar"),
        F.count(F.lit(1)).alias("bars"),
    )
    span = F.expr("timestampdiff(MICROSECOND, first_bar, last_bar)")  # wall-clock difference, zone-free
    slots = (span / F.lit(BAR_SECONDS * 1_000_000)).cast("bigint") + F.lit(1)
    return agg.select(
        "symbol", "trade_date", "first_bar", "last_bar", "bars", slots.alias("expected_slots"),
        (slots - F.col("bars")).alias("missing_slots"), (F.col("bars") / slots).alias("coverage"),
    )
