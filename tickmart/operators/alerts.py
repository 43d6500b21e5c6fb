"""The signals that each of several hourly runs showed on a symbol's latest day, in one pass.

A run changes the latest row of a symbol only if it takes in bars of that symbol. For each such run
the symbol's last days are put together as they stood then, and the usual indicators are computed on
these short series. So the work grows with what the runs brought, and no loop over runs is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.analysis import with_signals
from tickmart.operators.daily import REFRESH_LOOKBACK_DAYS, open_to_close_return
from tickmart.operators.indicators import indicators
from tickmart.operators.staging import stg_prices_5m

#: Rows that a row's signals depend on, itself included: nine MACD values, each over 26 rows.
SIGNAL_ROWS = 34
#: A later run may add days in between, but none that is older than its refresh looks back.
DAYS_READ = SIGNAL_ROWS + REFRESH_LOOKBACK_DAYS


def day_versions(bars: DataFrame) -> DataFrame:
    """Close and return of each (symbol, trade_date) after every ``_run`` that took in bars of that day."""
    staged = stg_prices_5m(bars.withColumn("symbol", F.struct("symbol", "_run")), keep_date=True)
    time, open_, close = F.col("trade_datetime"), F.col("open_price"), F.col("close_price")
    by_run = staged.groupBy("symbol", "trade_date").agg(
        F.min(F.when(open_.isNotNull(), F.struct(time, open_))).alias("_open"),
        F.max(F.when(close.isNotNull(), F.struct(time, close))).alias("_close"),
    ).select("symbol.*", "trade_date", "_open", "_close")
    so_far = Window.partitionBy("symbol", "trade_date").orderBy("_run").rowsBetween(Window.unboundedPreceding, 0)
    day = by_run.select(
        "symbol", "trade_date", "_run", F.min("_open").over(so_far)["open_price"].alias("_open"),
        F.max("_close").over(so_far)["close_price"].alias("daily_close"),
    )
    return day.select("symbol", "trade_date", "_run", "daily_close",
                      open_to_close_return(F.col("_open"), F.col("daily_close")).alias("daily_return_pct"))


def series_by_run(versions: DataFrame) -> DataFrame:
    """For each symbol and run above 0 that changed it, its last days as that run left them.

    ``symbol`` is a struct of symbol and run, ``_latest`` the latest day of the series.
    """
    runs_so_far = Window.partitionBy("symbol").orderBy("_run").rowsBetween(Window.unboundedPreceding, 0)
    runs = versions.groupBy("symbol", "_run").agg(F.max("trade_date").alias("_latest")).select(
        "symbol", "_run", F.max("_latest").over(runs_so_far).alias("_latest")).filter("_run > 0")
    last_days = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - DAYS_READ, 0)
    days = versions.select("symbol", "trade_date").distinct().select(
        "symbol", F.col("trade_date").alias("_latest"), F.collect_list("trade_date").over(last_days).alias("_days"))
    wanted = runs.join(days, ["symbol", "_latest"]).select("symbol", "_run", "_latest", F.explode("_days").alias("trade_date"))
    known = versions.select("symbol", "trade_date", "_run", F.struct("daily_close", "daily_return_pct").alias("_day"))
    # a version comes before the series that want it, as its _latest is NULL
    then = Window.partitionBy("symbol", "trade_date").orderBy("_run", F.asc_nulls_first("_latest")).rowsBetween(Window.unboundedPreceding, 0)
    as_of = known.unionByName(wanted, allowMissingColumns=True).withColumn("_day", F.last("_day", ignorenulls=True).over(then))
    return as_of.filter(F.col("_latest").isNotNull() & F.col("_day").isNotNull()).select(
        F.struct("symbol", "_run").alias("symbol"), "trade_date", "_latest", "_day.*")


def exploded_signals(rows: DataFrame) -> DataFrame:
    """One row per non-NULL signal of each indicator row, in a column ``signal``."""
    names = F.array_compact(F.array("rsi_signal", "bb_signal", "macd_signal"))
    return with_signals(rows).withColumn("signal", F.explode(names))


def first_shown(versions: DataFrame) -> DataFrame:
    """(symbol, trade_date, signal) of latest days, with the first ``_run`` above 0 that showed it."""
    # no signal depends on the day's high or low
    no_price = F.lit(None).cast("double")
    series = series_by_run(versions).withColumns({"daily_high": no_price, "daily_low": no_price})
    rows = indicators(series, ["symbol", "trade_date", "_latest", "daily_close"]).filter("trade_date = _latest")
    return exploded_signals(rows).groupBy("symbol.symbol", "trade_date", "signal").agg(F.min("symbol._run").alias("_run"))
