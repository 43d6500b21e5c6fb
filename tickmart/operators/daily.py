"""5-minute -> daily OHLCV rollup, full and incremental."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import round_half_away, safe_div
from tickmart.schema import DAILY_COLUMNS

REFRESH_LOOKBACK_DAYS = 5


def _first_by_time(value: str, time: str):
    """Value of the earliest row whose value is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(time)))


def _last_by_time(value: str, time: str):
    """Value of the latest row whose value is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(time)))


def open_to_close_return(open_: Column, close: Column) -> Column:
    """Percent from the day's open to its close, rounded to 4 decimals."""
    return round_half_away(safe_div(close - open_, open_) * 100.0, 4)


def daily_prices(stg: DataFrame) -> DataFrame:
    """Daily bars per (symbol, trade_date) from staged 5-minute bars.

    Open and close are the first and last non-NULL values by time, high/low the extremes,
    volume the sum (NULL when none), ``num_bars`` counts every bar including all-NULL
    ones, ``daily_return_pct`` is the open-to-close return rounded to 4 decimals.
    All aggregates have fixed-width buffers, so Spark runs a partial (map-side) hash
    aggregate before the shuffle.
    """
    if "trade_date" not in stg.columns:
        stg = stg.withColumn("trade_date", F.to_date("trade_datetime"))
    agg = stg.groupBy("symbol", "trade_date").agg(
        _first_by_time("open_price", "trade_datetime").alias("daily_open"),
        F.max("high_price").alias("daily_high"),
        F.min("low_price").alias("daily_low"),
        _last_by_time("close_price", "trade_datetime").alias("daily_close"),
        F.sum("volume").alias("daily_volume"),
        F.count(F.lit(1)).alias("num_bars"),
    )
    return agg.select(
        *DAILY_COLUMNS[:-1],
        open_to_close_return(F.col("daily_open"), F.col("daily_close")).alias("daily_return_pct"),
    )


def daily_prices_plain(plain_stg: DataFrame) -> DataFrame:
    """Daily OHLCV from unrounded staged bars plus a 20-row mean of the close."""
    stg = plain_stg.withColumn("trade_date", F.to_date("trade_datetime"))
    agg = stg.groupBy("symbol", "trade_date").agg(
        _first_by_time("open_price", "trade_datetime").alias("daily_open"),
        F.max("high_price").alias("daily_high"),
        F.min("low_price").alias("daily_low"),
        _last_by_time("close_price", "trade_datetime").alias("daily_close"),
        F.sum("volume").alias("daily_volume"),
    )
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-19, 0)
    return agg.withColumn("ema_20", F.avg("daily_close").over(w))


def latest_trade_date(daily: DataFrame) -> dt.date | None:
    """The global latest trade_date of a daily table (one scalar to the driver)."""
    return daily.agg(F.max("trade_date").alias("h")).first()["h"]


def high_water_mark(daily: DataFrame) -> DataFrame:
    """One row: latest trade_date over all symbols, refresh start date, lagging symbols.

    The high-water date is fetched as one scalar and used as a literal, the same way the
    incremental refresh uses it, so the lagging count is a single partial aggregate.
    """
    spark = daily.sparkSession
    high = latest_trade_date(daily)
    if high is None:
        return spark.createDataFrame(
            [(None, None, 0)], "high_water_date date, refresh_from date, lagging_symbols bigint"
        )
    start = high - dt.timedelta(days=REFRESH_LOOKBACK_DAYS)
    per_symbol = daily.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    return per_symbol.agg(
        F.lit(high).alias("high_water_date"),
        F.lit(start).alias("refresh_from"),
        F.count(F.when(F.col("last_date") < F.lit(start), 1)).cast("bigint").alias("lagging_symbols"),
    )


def refresh_daily(target: DataFrame, stg: DataFrame, high_water: dt.date | None) -> DataFrame:
    """Incremental refresh: recompute days from ``high_water - 5 days`` and replace them.

    ``high_water`` is the target's global latest trade_date (None for an empty target,
    in which case nothing is added). Rows of the target with a recomputed key are
    replaced; all other target rows stay as they are. The cut-off is a literal so the
    scan of staged bars prunes by it. They are rolled up once: recomputed and stored days are
    put side by side to find what is replaced, and only days from the cut-off on can be.
    """
    if high_water is None:
        return target.select(*DAILY_COLUMNS)
    cutoff = high_water - dt.timedelta(days=REFRESH_LOOKBACK_DAYS)
    fresh = daily_prices(stg.filter(F.col("trade_datetime") >= F.lit(cutoff).cast("timestamp_ntz")))
    day, target = F.col("trade_date"), target.select(*DAILY_COLUMNS)
    recent = target.filter(day >= F.lit(cutoff)).withColumn("_fresh", F.lit(False))
    same_key = Window.partitionBy("symbol", "trade_date")
    days = recent.unionByName(fresh.withColumn("_fresh", F.lit(True))).withColumn("_recomputed", F.max("_fresh").over(same_key))
    current = days.filter(F.col("_fresh") | ~F.col("_recomputed") | F.col("symbol").isNull())  # no symbol, no key
    return target.filter((day < F.lit(cutoff)) | day.isNull()).unionByName(current.select(*DAILY_COLUMNS))
