"""Streaming mart maintenance and signal alerts, one hourly run per landed load.

A run appends its load to the raw table, refreshes the daily table by the incremental rule
(days from high-water - 5 days; the first run is a full build), and brings indicator rows
up to date only for the refreshed days. The runs of all loads in a micro-batch are computed
together, with the result of one run after the other, so a backlog of loads takes few
micro-batches. Row-frame windows are not allowed on streams, so that update runs on the stored
daily table inside ``foreachBatch``: for days from the cut-off on, each symbol's 199
previous stored days are enough history (the longest frame is 200 rows; the nested MACD
signal reaches 33 rows, %D 16). Signal alerts classify every symbol's latest indicator
row as each run left it and append each (symbol, day, signal) the first time it appears.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators import daily as daily_ops
from tickmart.operators.alerts import DAYS_READ, day_versions, first_shown
from tickmart.operators.analysis import latest_per_symbol
from tickmart.operators.indicators import indicator_table
from tickmart.operators.loads import bars_in_time, datetime_bounds, load_refreshes, new_bars
from tickmart.operators.staging import stg_prices_5m
from tickmart.plans.store import TableStore, batch_tag
from tickmart.schema import DAILY_COLUMNS, INDICATOR_TABLE_COLUMNS, RAW_COLUMNS, RAW_PRICES_5M
from tickmart.session import scratch_path
from tickmart.streaming.common import FILES_PER_BATCH, landed_stream, start

RAW = "raw_prices_5m"
DAILY = "fct_daily_prices"
INDICATORS = "fct_indicators_1d"
ALERTS = "signal_alerts"
HISTORY_ROWS = 199


def stored_refreshes(store: TableStore, batch: DataFrame, tag: str) -> tuple[DataFrame, dt.date | None]:
    """``load_refreshes`` of the loads of ``batch``, and the latest day stored before.

    They have one row per load and every step of the micro-batch needs them, so they are written once.
    """
    target = store.read(DAILY, before=tag)
    high = None if target is None else daily_ops.latest_trade_date(target)
    refreshes = load_refreshes(batch, target is not None, high)
    path = scratch_path(store.spark, "load-refreshes")
    refreshes.write.parquet(path)
    return store.spark.read.schema(refreshes.schema).parquet(path), high


def recomputed_bars(store: TableStore, refreshes: DataFrame, high: dt.date | None, tag: str) -> DataFrame:
    """The bars of all days that the runs of a micro-batch recompute.

    ``_run`` numbers the run that took a bar in, 0 for earlier micro-batches. A day that was too old
    for one run is too old for all later ones, so stored bars from the first cut-off on all count.
    """
    new = store.read_commit(RAW, tag, RAW_PRICES_5M).withColumn("trade_date", F.to_date("datetime"))
    bars = bars_in_time(new, refreshes).select(*RAW_COLUMNS, "trade_date", "_run")
    if high is not None:
        stored = store.read(RAW, RAW_PRICES_5M, before=tag).filter(F.col("datetime") >= F.lit(refreshed_from(high)).cast("timestamp_ntz"))
        bars = bars.unionByName(stored.select(*RAW_COLUMNS, F.to_date("datetime").alias("trade_date"), F.lit(0).alias("_run")))
    return bars


def refreshed_from(high: dt.date) -> dt.date:
    return high - dt.timedelta(days=daily_ops.REFRESH_LOOKBACK_DAYS)


def refresh_runs(store: TableStore, batch: DataFrame, tag: str) -> tuple[DataFrame, dt.date | None]:
    """The hourly runs of all loads of ``batch``, each output committed once under ``tag``.

    Returns what ``stored_refreshes`` tells of these runs.

    The cut-offs depend only on the loads and on the daily table as it was before, so a
    repeated micro-batch recomputes the same rows.
    """
    refreshes, high = stored_refreshes(store, batch, tag)
    if not store.has_commit(RAW, tag):
        existing = store.read(RAW, RAW_PRICES_5M, before=tag)
        if existing is None:
            existing = store.spark.createDataFrame([], RAW_PRICES_5M)
        store.append(RAW, new_bars(existing, batch, datetime_bounds(refreshes, "_first", "_last")).sortWithinPartitions("symbol", "datetime"),
                     tag=tag)
    target = store.read(DAILY, before=tag)
    if not store.has_commit(DAILY, tag):
        stg = stg_prices_5m(recomputed_bars(store, refreshes, high, tag), keep_date=True)
        store.replace(DAILY, daily_ops.daily_prices(stg) if target is None
                      else daily_ops.refresh_daily(target.select(*DAILY_COLUMNS), stg, high), tag=tag)
    if not store.has_commit(INDICATORS, tag):
        daily = store.read_commit(DAILY, tag).select(*DAILY_COLUMNS)
        old = store.read(INDICATORS, before=tag)
        if target is None or old is None:
            store.replace(INDICATORS, indicator_table(daily), tag=tag)
        elif high is not None:
            store.replace(INDICATORS, update_indicators(old, daily, refreshed_from(high)), tag=tag)
        else:
            store.replace(INDICATORS, old, tag=tag)
    return refreshes, high


def update_indicators(old: DataFrame, daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Indicator rows for days >= cutoff recomputed with 199 stored days of history."""
    start_day = F.lit(cutoff)
    recent = daily.filter(F.col("trade_date") >= start_day)
    back = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    history = (
        daily.filter(F.col("trade_date") < start_day)
        .withColumn("_n", F.row_number().over(back))
        .filter(F.col("_n") <= HISTORY_ROWS)
        .drop("_n")
    )
    fresh = indicator_table(history.unionByName(recent)).filter(F.col("trade_date") >= start_day)
    kept = old.select(*INDICATOR_TABLE_COLUMNS).filter(F.col("trade_date") < start_day)
    return kept.unionByName(fresh.select(*INDICATOR_TABLE_COLUMNS))


def mart_refresh(spark, source: str, store_root: str, checkpoint: str, available_now: bool = True,
                 files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_runs(store, batch, batch_tag(batch_id))

    return start(landed_stream(spark, source, files_per_batch), process, checkpoint, available_now, "mart_refresh")


def append_alerts(store: TableStore, refreshes: DataFrame, high: dt.date | None, tag: str) -> None:
    """Append the signals that the runs of a micro-batch showed first, with the load of that run."""
    versions = day_versions(recomputed_bars(store, refreshes, high, tag))
    if high is not None:
        older = latest_per_symbol(store.read(DAILY, before=tag).filter(F.col("trade_date") < F.lit(refreshed_from(high))), DAYS_READ)
        versions = versions.unionByName(older.select("symbol", "trade_date", F.lit(0).alias("_run"), "daily_close", "daily_return_pct"))
    path = scratch_path(store.spark, "day-versions")  # few rows beside the bars, read several times
    versions.write.parquet(path)
    shown = first_shown(store.spark.read.parquet(path))
    seen = store.read(ALERTS, before=tag)
    if seen is not None:
        shown = shown.join(seen.select("symbol", "trade_date", "signal"), ["symbol", "trade_date", "signal"], "left_anti")
    loads = refreshes.select("_run", "load_batch_id", "source_load_ts")
    store.append(ALERTS, shown.join(F.broadcast(loads), "_run").drop("_run"), tag=tag)


def signal_alerts(spark, source: str, store_root: str, checkpoint: str, available_now: bool = True,
                  files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        refreshes, high = refresh_runs(store, batch, tag)
        if not store.has_commit(ALERTS, tag):
            append_alerts(store, refreshes, high, tag)

    return start(landed_stream(spark, source, files_per_batch), process, checkpoint, available_now, "signal_alerts")
