"""Streaming landing of wide vendor download files as long bar rows.

Each micro-batch reshapes its downloads with ``land_vendor_downloads`` and appends only
downloads not landed before (anti join on the download id), so a file seen again after
a restart is landed once. One landing time is chosen per micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmart.plans.store import TableStore, batch_tag
from tickmart.sources.vendor import land_vendor_downloads
from tickmart.streaming.common import FILES_PER_BATCH, file_stream, start

LANDED = "landed_bars"


def vendor_landing(spark, source: str, schema: T.StructType, registry_symbols: list[str], store_root: str,
                   checkpoint: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        if store.has_commit(LANDED, tag):
            return
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        done = store.read(LANDED, before=tag)
        if done is not None:
            landed = done.select(F.col("load_batch_id").alias("download_id")).distinct()
            batch = batch.join(landed, "download_id", "left_anti")
        store.append(LANDED, land_vendor_downloads(batch, registry_symbols, stamp), tag=tag)

    return start(file_stream(spark, source, schema, files_per_batch), process, checkpoint, available_now, "vendor_landing")
