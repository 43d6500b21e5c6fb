"""Streaming 5-minute -> daily rollup that accepts bars up to five days late.

A bar is too late when an earlier load already held a datetime after the end of the
bar's trade date (next midnight) plus five days: the same rule as an event-time
watermark of five days on daily windows, with the watermark advanced per load. Because
first-arrival dedupe needs every stored key and loads inside one micro-batch must be
ordered, the rollup runs in ``foreachBatch``: the batch's new bars are filtered by the
watermark of their own load, appended to the accepted bars, and only the (symbol, day)
keys they touch are recomputed. Days whose window has closed are emitted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.bars import clean_landed
from tickmart.operators.daily import daily_prices
from tickmart.operators.staging import stg_prices_5m
from tickmart.plans.store import TableStore, batch_tag
from tickmart.schema import DAILY_COLUMNS, RAW_COLUMNS
from tickmart.streaming.bars import ingest_batch
from tickmart.streaming.common import FILES_PER_BATCH, landed_stream, start

ACCEPTED = "rollup_bars"
DAILY = "rollup_daily"
PROGRESS = "rollup_progress"
EMITTED = "rollup_emitted"
LATENESS = dt.timedelta(days=5)


def _day_end(date_col: F.Column) -> F.Column:
    return F.date_add(date_col, 1).cast("timestamp_ntz")


def accept_late_rule(inserted: DataFrame, batch: DataFrame, watermark_before: dt.datetime | None) -> DataFrame:
    """Inserted rows whose load's watermark (latest datetime of earlier loads) is at most
    the end of their trade date plus five days."""
    clean = clean_landed(batch)
    per_load = clean.groupBy("load_batch_id").agg(
        F.max("source_load_ts").alias("_ts"), F.max("datetime").alias("_load_max")
    )
    earlier = Window.orderBy("_ts", "load_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("_load_max").over(earlier)
    if watermark_before is not None:
        seen = F.greatest(seen, F.lit(watermark_before.isoformat(sep=" ")).cast("timestamp_ntz"))
    loads = per_load.select("load_batch_id", seen.alias("_seen"))
    rows = inserted.join(F.broadcast(loads), "load_batch_id", "left")  # one row per load
    limit = _day_end(F.to_date("datetime")) + F.expr("INTERVAL 5 DAYS")
    return rows.filter(F.col("_seen").isNull() | (F.col("_seen") <= limit)).select(*RAW_COLUMNS)


def process_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    tag = batch_tag(batch_id)
    inserted = ingest_batch(store, batch, batch_id)
    prior = store.read(PROGRESS, before=tag)
    before = None if prior is None else prior.agg(F.max("max_datetime")).first()[0]
    if not store.has_commit(ACCEPTED, tag):
        store.append(ACCEPTED, accept_late_rule(inserted, batch, before), tag=tag)
    accepted_now = store.read_commit(ACCEPTED, tag).select(*RAW_COLUMNS)
    if not store.has_commit(DAILY, tag):
        keys = accepted_now.select("symbol", F.to_date("datetime").alias("trade_date")).distinct()
        first_day = keys.agg(F.min("trade_date")).first()[0]
        all_bars = store.read(ACCEPTED).select(*RAW_COLUMNS)
        if first_day is not None:
            # only stored bars from the earliest touched day on are read (statistics pruning)
            all_bars = all_bars.filter(F.col("datetime") >= F.lit(first_day).cast("timestamp_ntz"))
        all_bars = all_bars.withColumn("trade_date", F.to_date("datetime"))
        touched = all_bars.join(keys, ["symbol", "trade_date"], "left_semi")
        fresh = daily_prices(stg_prices_5m(touched, keep_date=True))
        prev = store.read(DAILY, before=tag)
        out = fresh if prev is None else prev.join(keys, ["symbol", "trade_date"], "left_anti").select(
            *DAILY_COLUMNS
        ).unionByName(fresh)
        store.replace(DAILY, out, tag=tag)
    batch_max = clean_landed(batch).agg(F.max("datetime")).first()[0]
    high = max([d for d in (before, batch_max) if d is not None], default=None)
    if not store.has_commit(EMITTED, tag):
        store.append(EMITTED, closed_days(store, tag, high), tag=tag)
    if not store.has_commit(PROGRESS, tag):
        store.append(
            PROGRESS,
            store.spark.createDataFrame([(batch_id, high)], "batch_id long, max_datetime timestamp_ntz"),
            tag=tag,
        )


def closed_days(store: TableStore, tag: str, high: dt.datetime | None) -> DataFrame:
    """Daily rows that can no longer change and were not emitted by an earlier batch."""
    daily = store.read(DAILY).select(*DAILY_COLUMNS)
    if high is None:
        return daily.limit(0)
    final = daily.filter(
        _day_end(F.col("trade_date")) + F.expr("INTERVAL 5 DAYS") < F.lit(high.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    done = store.read(EMITTED, before=tag)
    if done is not None:
        final = final.join(done.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
    return final


def daily_rollup(spark, source: str, store_root: str, checkpoint: str, available_now: bool = True,
                 files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)
    return start(
        landed_stream(spark, source, files_per_batch), lambda b, i: process_batch(store, b, i), checkpoint, available_now,
        "daily_rollup",
    )


def finish(store: TableStore) -> DataFrame:
    """Every day so far: those emitted, and those still open as they stand.

    Open days are not committed as emitted, so a stream that resumes can still revise them.
    """
    daily = store.read(DAILY)
    if daily is None:
        return store.spark.createDataFrame([], "symbol string, trade_date date").limit(0)
    still_open = daily.select(*DAILY_COLUMNS)
    emitted = store.read(EMITTED)
    if emitted is None:
        return still_open
    still_open = still_open.join(emitted.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
    return emitted.select(*DAILY_COLUMNS).unionByName(still_open)


def accepted_daily(landed: DataFrame) -> DataFrame:
    """Batch form of the same rule: the final daily table of a stream of ``landed``,
    one load per micro-batch in load order."""
    from tickmart.operators.bars import first_arrival_by_day

    raw = first_arrival_by_day(landed)
    clean = clean_landed(landed)
    per_load = clean.groupBy("load_batch_id").agg(
        F.max("source_load_ts").alias("_ts"), F.max("datetime").alias("_load_max")
    )
    earlier = Window.orderBy("_ts", "load_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    loads = per_load.select("load_batch_id", F.max("_load_max").over(earlier).alias("_seen"))
    rows = raw.join(loads, "load_batch_id", "left")
    limit = _day_end(F.col("trade_date")) + F.expr("INTERVAL 5 DAYS")
    kept = rows.filter(F.col("_seen").isNull() | (F.col("_seen") <= limit)).select(*RAW_COLUMNS, "trade_date")
    return daily_prices(stg_prices_5m(kept, keep_date=True))
