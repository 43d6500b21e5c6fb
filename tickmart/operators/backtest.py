"""What prices did after each technical signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import safe_div
from tickmart.operators.analysis import with_signals

SIGNALS = ["overbought", "oversold", "above_upper", "below_lower", "bullish", "bearish"]
ANY = "any"
HORIZONS = [1, 5, 20]


def signal_backtest(features: DataFrame, horizons: list[int] | None = None) -> DataFrame:
    """Occurrences, mean return and share of gains for each signal and horizon (in rows).

    A row's return over h rows compares its close with the close h rows later of the same symbol.
    It counts once for each signal the row shows and once under ``any``. The look ahead shares the
    distribution and order of the indicators, and the counts are combined before their shuffle.
    Every signal and horizon has a row, even without occurrences.
    """
    horizons = horizons or HORIZONS
    series = Window.partitionBy("symbol").orderBy("trade_date")
    close = F.col("daily_close")
    returns = F.array(*(
        F.struct(F.lit(h).alias("horizon"), (safe_div(F.lead(close, h).over(series) - close, close) * 100.0).alias("value"))
        for h in horizons))
    shown = F.array_compact(F.array(F.lit(ANY), "rsi_signal", "bb_signal", "macd_signal"))
    rows = with_signals(features).select(shown.alias("signals"), returns.alias("returns"))
    followed = rows.select("signals", F.inline("returns")).where("value is not null")
    found = followed.select(F.explode("signals").alias("signal"), "horizon", "value").groupBy("signal", "horizon").agg(
        F.count("value").alias("occurrences"), F.avg("value").alias("mean_return_pct"),
        F.avg((F.col("value") > 0).cast("double")).alias("positive_share"))
    names, steps = (F.array(*map(F.lit, x)) for x in ([*SIGNALS, ANY], horizons))
    every = features.sparkSession.range(1).select(F.explode(names).alias("signal"), steps.alias("steps")).select("signal", F.explode("steps").alias("horizon"))
    return every.join(found, ["signal", "horizon"], "left").select(
        "signal", "horizon", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"), "mean_return_pct", "positive_share")
