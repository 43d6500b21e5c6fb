"""The portfolio's value on every past trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import nan_to_null
from tickmart.operators.portfolio import normalized_changes

#: Money amounts are added as decimals, so that what is bought and sold again leaves exactly nothing.
MONEY = "decimal(38,12)"
START = "0001-01-01"


def holdings_log(user_stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """``symbol, day, quantity, avg_cost``: what is held from the end of that day on.

    ``user_stocks`` is the state before the first edit. The last edit of a day decides the day; a
    removal leaves quantity 0. Each row holds until the symbol's next one.
    """
    first = user_stocks.select("symbol", F.lit(START).cast("date").alias("day"), nan_to_null("quantity").alias("quantity"), nan_to_null("avg_cost").alias("avg_cost"))
    edits = normalized_changes(changes.select(
        "change_id", "changed_at", "action", "symbol", *(nan_to_null(c).alias(c) for c in ("quantity", "avg_cost")), "tags", "note"))
    held = F.struct("changed_at", "change_id", F.when(F.col("is_delete"), 0.0).otherwise(F.col("quantity")).alias("quantity"), "avg_cost")
    days = edits.groupBy("symbol", F.to_date("changed_at").alias("day")).agg(F.max(held).alias("last"))
    return first.unionByName(days.select("symbol", "day", "last.quantity", "last.avg_cost"))


def portfolio_value_history(user_stocks: DataFrame, changes: DataFrame, daily: DataFrame) -> DataFrame:
    """Holdings, market value, cost and unrealised profit at the end of each trading day.

    Edits and closes form one series for each symbol. Along it, the latest quantity and the latest
    close are carried forward, which joins them as of each day. Only days on which a symbol's
    contribution changes give a row: its change. The changes of each day are added up, and a running
    sum over the days, one row each, gives the history. No symbol is repeated for days without news.
    """
    log = holdings_log(user_stocks, changes)
    closes = daily.where("daily_close is not null").join(log.select("symbol").distinct(), "symbol", "left_semi")
    nothing = F.lit(None).cast("double")
    events = log.select("symbol", "day", F.struct("quantity", "avg_cost").alias("held"), nothing.alias("close")).unionByName(
        closes.select("symbol", F.col("trade_date").alias("day"), F.lit(None).cast("struct<quantity:double,avg_cost:double>").alias("held"),
                      F.col("daily_close").alias("close")))
    events = events.groupBy("symbol", "day").agg(F.max("held").alias("held"), F.max("close").alias("close"))
    series = Window.partitionBy("symbol").orderBy("day")
    known = events.select("symbol", "day", F.last("held", True).over(series).alias("held"), F.last("close", True).over(series).alias("close"))
    quantity, cost, price = F.col("held.quantity"), F.col("held.avg_cost"), F.col("close")
    holds = quantity > 0
    priced = holds & price.isNotNull()
    costed = priced & cost.isNotNull()

    def amount(condition: Column, value: Column) -> Column:
        return F.coalesce(F.when(condition, value).try_cast(MONEY), F.lit(0).cast(MONEY))

    parts = {"holdings": F.coalesce(holds, F.lit(False)).cast("bigint"), "priced": F.coalesce(priced, F.lit(False)).cast("bigint"),
             "market_value": amount(priced, quantity * price), "cost_basis": amount(costed, quantity * cost),
             "unrealized_pnl": amount(costed, quantity * (price - cost))}
    parts_now = known.select("symbol", "day", *(c.alias(name) for name, c in parts.items()))
    changed = parts_now.select("day", *((F.col(c) - F.coalesce(F.lag(c).over(series), F.lit(0))).alias(c) for c in parts))
    by_day = changed.where(" or ".join(f"{c} <> 0" for c in parts)).groupBy("day").agg(*(F.sum(c).alias(c) for c in parts))
    trading = daily.select(F.col("trade_date").alias("day")).distinct().withColumn("trading", F.lit(True))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.join(trading, "day", "full_outer").select(
        "day", "trading", *(F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in parts))
    money = ("market_value", "cost_basis", "unrealized_pnl")
    return totals.where("trading").select(F.col("day").alias("trade_date"), "holdings", "priced", *(F.col(c).cast("double").alias(c) for c in money))
