"""Daily technical indicators per symbol over rows ordered by trade_date.

Every indicator is defined on row frames "this row and the n-1 rows before it" with no
minimum length; rows with NULL prices still take a frame position.

Frame sums are computed from running (prefix) sums instead of re-adding every frame:
closes and returns are rounded to 4 decimals, so running sums as decimals are exact, and
a frame's sum is ``running[i] - running[i-n]`` (``lag``), its count likewise. Each mean is
the correctly rounded quotient of an exact sum; it doesn't depend on summation order, and the
work per row is constant instead of growing with the 200-row frame. Running frames and ``lag``
share one distribution and ordering, so the whole table needs a single exchange and
sort by symbol. Rolling max/min (14 rows), the Bollinger deviation (20) and the short means of
derived doubles (MACD signal over 9, %D over 3) stay sliding frames.

The moving averages keep their historic ``ema_*`` names although they are simple means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import safe_div
from tickmart.schema import INDICATOR_COLUMNS, INDICATOR_TABLE_COLUMNS

#: Rows before a row that its indicators depend on: the longest frame has 200 rows, and a signal
#: line or %D, which are means of means, reach less far back.
HISTORY_ROWS = 199
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
RETURN_DECIMAL = "decimal(18,4)"
#: Closes with 24 digits before the point: wide enough for any number a vendor has sent as a price,
#: and 10^10 of them still add up exactly.
PRICE_DECIMAL = "decimal(28,4)"


def _series() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def over(n: int):
    """The current row and the n-1 rows before it of the same symbol."""
    return _series().rowsBetween(-(n - 1), 0)


def _running():
    return _series().rowsBetween(Window.unboundedPreceding, 0)


def exact_mean(c: Column, n: int) -> Column:
    """Mean of the non-NULL values over ``over(n)``, summed exactly as decimals.

    A self-contained sliding form, for single columns; ``indicators`` gets the same
    values from running sums.
    """
    c = c.try_cast(PRICE_DECIMAL)
    total = F.sum(c).over(over(n)).cast("double")
    return total / F.nullif(F.count(c).over(over(n)).cast("double"), F.lit(0.0))


def gain(ret: Column) -> Column:
    return F.when(ret > 0, ret).otherwise(F.lit(0.0))


def loss(ret: Column) -> Column:
    return F.when(ret < 0, F.abs(ret)).otherwise(F.lit(0.0))


def rsi_from(avg_gain: Column, avg_loss: Column) -> Column:
    """100 when the mean loss is 0 (all gains or flat), else 100 - 100 / (1 + RS)."""
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)
    )


def _stoch_k(close: Column, hh: Column, ll: Column) -> Column:
    return safe_div(F.lit(100.0) * (close - ll), hh - ll)


def _frame_total(running: str, n: int) -> Column:
    """Sum over the last n rows from a running-sum column: running[i] - running[i-n]."""
    return F.col(running) - F.coalesce(F.lag(running, n).over(_series()), F.lit(0))


def _mean(sum_col: str, count_col: str, n: int) -> Column:
    total = _frame_total(sum_col, n).cast("double")
    return total / F.nullif(_frame_total(count_col, n).cast("double"), F.lit(0.0))


def without_noise(difference: Column, price: Column) -> Column:
    """0 where a difference of means is only their rounding error.

    Prices have 4 decimals, so a difference of their means is 0 or far greater than this.
    """
    return F.when(F.abs(difference) < 1e-13 * F.abs(price), F.lit(0.0)).otherwise(difference)


def with_history(daily: DataFrame, since: dt.date) -> DataFrame:
    """The rows from ``since`` on, and for each symbol the older rows that their indicators depend on."""
    back = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    older = daily.where(F.col("trade_date") < F.lit(since)).withColumn("_n", F.row_number().over(back))
    return daily.where(F.col("trade_date") >= F.lit(since)).unionByName(older.where(F.col("_n") <= HISTORY_ROWS).drop("_n"))


def around_changes(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """The daily rows whose indicators ``changed`` days can affect, and the rows those depend on.

    A changed or added day is in the frames of the ``HISTORY_ROWS`` rows after it. ``affected`` tells
    these rows from those that are only needed to compute them. Both are found by carrying the change
    forward, and then the need backward, along each series.
    """
    series = Window.partitionBy("symbol").orderBy("trade_date")
    marks = changed.select("symbol", "trade_date", F.lit(1).alias("_changed"))
    rows = daily.join(marks.select("symbol").distinct(), "symbol", "left_semi").join(marks, ["symbol", "trade_date"], "left")
    rows = rows.withColumn("affected", F.max("_changed").over(series.rowsBetween(-HISTORY_ROWS, 0)).isNotNull())
    needed = F.max("affected").over(series.rowsBetween(0, HISTORY_ROWS))
    return rows.withColumn("_needed", needed).where("_needed").drop("_changed", "_needed")


def indicator_columns(daily: DataFrame, keep: list[str]) -> DataFrame:
    """All indicators plus the intermediate columns (gains/losses, rolling extremes)."""
    close = F.col("daily_close").try_cast(PRICE_DECIMAL)
    ret = F.col("daily_return_pct")
    run = _running()
    prefixed = daily.select(
        *keep,
        F.coalesce(F.sum(close).over(run), F.lit(0).cast(PRICE_DECIMAL)).alias("_cs"),
        F.count(close).over(run).alias("_cn"),
        F.sum(gain(ret).try_cast(RETURN_DECIMAL)).over(run).alias("_gs"),
        F.sum(loss(ret).try_cast(RETURN_DECIMAL)).over(run).alias("_ls"),
        F.count(F.lit(1)).over(run).alias("_rn"),
        F.max("daily_high").over(over(14)).alias("highest_high_14"),
        F.min("daily_low").over(over(14)).alias("lowest_low_14"),
        F.stddev_samp("daily_close").over(over(20)).alias("_sd"),
    )
    first = prefixed.select(
        "*",
        _mean("_cs", "_cn", 20).alias("ema_20"),
        _mean("_cs", "_cn", 50).alias("ema_50"),
        _mean("_cs", "_cn", 200).alias("ema_200"),
        _mean("_gs", "_rn", 14).alias("avg_gain_14"),
        _mean("_ls", "_rn", 14).alias("avg_loss_14"),
        (_mean("_cs", "_cn", 12) - _mean("_cs", "_cn", 26)).alias("macd_line"),
    )
    c = F.col("daily_close")
    first = first.select(
        "*",
        rsi_from(F.col("avg_gain_14"), F.col("avg_loss_14")).alias("rsi_14"),
        _stoch_k(c, F.col("highest_high_14"), F.col("lowest_low_14")).alias("stoch_k"),
    )
    second = first.select(
        "*",
        F.avg("macd_line").over(over(9)).alias("signal_line"),
        F.avg("stoch_k").over(over(3)).alias("stoch_d"),
    )
    upper = F.col("ema_20") + F.lit(2.0) * F.col("_sd")
    lower = F.col("ema_20") - F.lit(2.0) * F.col("_sd")
    return second.select(
        "*",
        without_noise(F.col("macd_line") - F.col("signal_line"), F.col("ema_20")).alias("macd_histogram"),
        F.col("ema_20").alias("bb_middle"),
        upper.alias("bb_upper"),
        lower.alias("bb_lower"),
        safe_div(c - lower, upper - lower).alias("bb_position"),
    )


def indicators(daily: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 13 indicator columns next to the ``keep`` daily columns (default: the
    indicator table's daily columns, i.e. without ``num_bars``)."""
    keep = keep or [c for c in INDICATOR_TABLE_COLUMNS if c not in INDICATOR_COLUMNS]
    return indicator_columns(daily, keep).select(*keep, *INDICATOR_COLUMNS)


def in_parts(daily: DataFrame, rows: int) -> DataFrame:
    """``daily`` with each series cut into parts of ``rows`` rows in time order.

    ``_part`` numbers the parts of a symbol. The last ``HISTORY_ROWS`` rows of a part are carried into
    the next one as well, marked by ``_carried``, so that its frames are whole. A row's place in its
    series is its place in its year plus the rows of earlier years, so no task sees a whole series.
    """
    if rows < HISTORY_ROWS:
        raise ValueError(f"a part needs at least {HISTORY_ROWS} rows")
    dated = daily.withColumn("_year", F.year("trade_date"))
    earlier = Window.partitionBy("symbol").orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    before = dated.groupBy("symbol", "_year").count().select("symbol", "_year", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    in_year = F.row_number().over(Window.partitionBy("symbol", "_year").orderBy("trade_date"))
    placed = dated.join(before, ["symbol", "_year"]).withColumn("_place", F.col("_before") + in_year - 1)
    part = F.floor(F.col("_place") / rows)
    parts = F.when(F.col("_place") % rows >= rows - HISTORY_ROWS, F.array(part, part + 1)).otherwise(F.array(part))
    return placed.select("*", F.posexplode(parts).alias("_copy", "_part")).select(
        *daily.columns, "_part", (F.col("_copy") > 0).alias("_carried"))


def indicators_in_parts(daily: DataFrame, keep: list[str] | None = None, rows: int = 1000) -> DataFrame:
    """The same rows as ``indicators``, for series too long for one task or too few to keep a cluster busy."""
    keep = keep or [c for c in INDICATOR_TABLE_COLUMNS if c not in INDICATOR_COLUMNS]
    series = in_parts(daily, rows).withColumn("symbol", F.struct("symbol", "_part"))
    found = indicators(series, [*keep, "_carried"]).where(~F.col("_carried"))
    return found.withColumn("symbol", F.col("symbol.symbol")).select(*keep, *INDICATOR_COLUMNS)


def indicator_table(daily: DataFrame) -> DataFrame:
    """The daily indicator table: daily columns without num_bars plus 13 indicators."""
    return indicators(daily).select(*INDICATOR_TABLE_COLUMNS)


def _family(daily: DataFrame, cols: list[str]) -> DataFrame:
    return indicator_columns(daily, daily.columns).select(*daily.columns, *cols)


def with_moving_averages(daily: DataFrame) -> DataFrame:
    return _family(daily, ["ema_20", "ema_50", "ema_200"])


def with_rsi(daily: DataFrame) -> DataFrame:
    return _family(daily, ["avg_gain_14", "avg_loss_14", "rsi_14"])


def with_macd(daily: DataFrame) -> DataFrame:
    return _family(daily, ["macd_line", "signal_line", "macd_histogram"])


def with_bollinger(daily: DataFrame) -> DataFrame:
    return _family(daily, ["bb_middle", "bb_upper", "bb_lower", "bb_position"])


def with_stochastic(daily: DataFrame) -> DataFrame:
    return _family(daily, ["highest_high_14", "lowest_low_14", "stoch_k", "stoch_d"])
