"""The per-day feature table: daily bars, indicators and a one-line text context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.text import rounded_text
from tickmart.operators.indicators import indicators
from tickmart.schema import DAILY_COLUMNS, FEATURE_COLUMNS


def context_string() -> Column:
    """'Symbol: S | Close: c | RSI: r | MACD: m | BB Pos: b'; NULL when any part is NULL.

    ``concat`` propagates NULL, so a symbol's first row (no bands yet) has no context.
    """
    return F.concat(
        F.lit("Symbol: "),
        F.col("symbol"),
        F.lit(" | Close: "),
        rounded_text("daily_close", 2),
        F.lit(" | RSI: "),
        rounded_text("rsi_14", 1),
        F.lit(" | MACD: "),
        rounded_text("macd_line", 2),
        F.lit(" | BB Pos: "),
        rounded_text("bb_position", 2),
    )


def equity_features(daily: DataFrame) -> DataFrame:
    """Feature rows from a daily table: every daily row once, with indicators and context.

    The indicators derive from the same daily rows, so instead of joining an indicator
    table back on (symbol, trade_date) they are computed in the same lineage.
    """
    ind = indicators(daily, keep=DAILY_COLUMNS)
    return ind.select(*FEATURE_COLUMNS[:-1], context_string().alias("context_string"))
