"""Price trends on several timeframes, as known at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = 20
#: Relative difference under which a close equals the mean.
FLAT = 1e-9


def trend(close: Column, mean: Column) -> Column:
    return (F.when(F.abs(close - mean) < FLAT * F.greatest(F.abs(close), F.abs(mean)), "flat")
            .when(close > mean, "up").when(close < mean, "down").otherwise("flat"))


def multi_timeframe_trend(stg: DataFrame) -> DataFrame:
    """Hourly, daily, weekly and monthly trend of each symbol and day, and whether all agree.

    A trend compares the close of the current period with the mean close of the latest ``PERIODS``
    periods that have bars. Only bars up to the end of the day count: the current week and month
    close with the day itself, and the periods before them are over, so later bars change no row.

    Bars are reduced to one row an hour before they are shuffled; all later steps keep that
    distribution by symbol.
    """
    hour = F.hour("trade_datetime").alias("hour")
    hours = stg.where("close_price is not null").groupBy("symbol", F.to_date("trade_datetime").alias("trade_date"), hour).agg(
        F.max_by("close_price", "trade_datetime").alias("close"))
    by_hour = Window.partitionBy("symbol").orderBy("trade_date", "hour").rowsBetween(1 - PERIODS, 0)
    hours = hours.withColumn("hour_mean", F.avg("close").over(by_hour))
    last = F.max_by(F.struct("close", "hour_mean"), "hour").alias("last")
    days = hours.groupBy("symbol", "trade_date").agg(last).select("symbol", "trade_date", "last.close", "last.hour_mean")
    by_day = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - PERIODS, 0)
    days = days.select("*", F.avg("close").over(by_day).alias("day_mean"),
                       F.trunc("trade_date", "week").alias("week"), F.trunc("trade_date", "month").alias("month"))
    for period in ("week", "month"):
        before = Window.partitionBy("symbol").orderBy(period).rowsBetween(1 - PERIODS, -1)
        closes = days.groupBy("symbol", period).agg(F.max_by("close", "trade_date").alias("period_close")).select(
            "symbol", period, F.sum("period_close").over(before).alias(f"{period}_sum"), F.count("period_close").over(before).alias(f"{period}_count"))
        days = days.join(closes, ["symbol", period])
    means = {"hour": F.col("hour_mean"), "day": F.col("day_mean")}
    for period in ("week", "month"):
        means[period] = (F.coalesce(f"{period}_sum", F.lit(0.0)) + F.col("close")) / (F.col(f"{period}_count") + 1)
    trends = days.select("symbol", "trade_date", *(trend(F.col("close"), mean).alias(f"{period}_trend") for period, mean in means.items()))
    together = F.array_distinct(F.array(*(f"{period}_trend" for period in means)))
    agreed = (F.size(together) == 1) & (together[0] != "flat")
    return trends.withColumn("alignment", F.when(agreed, together[0]).otherwise("mixed"))
