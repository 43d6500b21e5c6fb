"""Streaming ingest of landed bars and each symbol's latest bar.

``bar_ingest`` keeps the raw table keyed on (symbol, datetime) with first-arrival wins
against every stored key (not only a recent window, which a watermark-bounded
``dropDuplicates`` would forget). ``latest_prices`` also keeps one latest bar per symbol,
merged from the previous state and the rows the micro-batch inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickmart.operators.loads import datetime_bounds, new_bars
from tickmart.operators.portfolio import latest_bars
from tickmart.plans.store import TableStore, batch_tag
from tickmart.schema import RAW_COLUMNS, RAW_PRICES_5M
from tickmart.streaming.common import FILES_PER_BATCH, landed_stream, start

RAW = "raw_prices_5m"
BAR_COLUMNS = ["symbol", "datetime", "open", "high", "low", "close", "volume"]
LATEST = "latest_prices"


def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append the batch's new first arrivals (once per batch id); returns those rows."""
    tag = batch_tag(batch_id)
    if not store.has_commit(RAW, tag):
        existing = store.read(RAW, RAW_PRICES_5M, before=tag)
        if existing is None:
            existing = store.spark.createDataFrame([], RAW_PRICES_5M)
        fresh = new_bars(existing, batch, datetime_bounds(batch))
        store.append(RAW, fresh.sortWithinPartitions("symbol", "datetime"), tag=tag)
    return store.read_commit(RAW, tag, RAW_PRICES_5M).select(*RAW_COLUMNS)


def bar_ingest(spark, source: str, store_root: str, checkpoint: str, available_now: bool = True,
               files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(store, batch, batch_id)

    return start(landed_stream(spark, source, files_per_batch), process, checkpoint, available_now, "bar_ingest")


def latest_prices(spark, source: str, store_root: str, checkpoint: str, available_now: bool = True,
                  files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        inserted = ingest_batch(store, batch, batch_id)
        if store.has_commit(LATEST, tag):
            return
        prev = store.read(LATEST, before=tag)
        candidates = inserted.select(*BAR_COLUMNS)
        if prev is not None:
            candidates = prev.select(*BAR_COLUMNS).unionByName(candidates)
        store.replace(LATEST, latest_bars(candidates).select(*BAR_COLUMNS), tag=tag)

    return start(landed_stream(spark, source, files_per_batch), process, checkpoint, available_now, "latest_prices")


def latest_table(store: TableStore) -> DataFrame:
    return store.read(LATEST).select(*BAR_COLUMNS)
