"""Streaming application of watchlist and holding edits that may arrive late or twice.

The state is, per key, the latest edit seen so far by (changed_at, change_id), deletes
included, so an older edit arriving later never overrides a newer one and a delete
stays a delete. Merging a micro-batch into that state is a max per key, which is the
same whatever the arrival order and harmless to repeat. The tracked-symbol table is the
starting table with the keys of the state replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickmart.operators.portfolio import last_change_per_key, normalized_changes
from tickmart.plans.store import TableStore, batch_tag
from tickmart.schema import USER_STOCK_COLUMNS
from tickmart.streaming.common import FILES_PER_BATCH, file_stream, start

EDITS = "latest_edits"

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("avg_cost", T.DoubleType()),
        T.StructField("tags", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def watchlist_changes(spark, source: str, store_root: str, checkpoint: str, available_now: bool = True,
                      schema: T.StructType = CHANGES_SCHEMA, files_per_batch: int = FILES_PER_BATCH):
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        if store.has_commit(EDITS, tag):
            return
        fresh = normalized_changes(batch)
        prev = store.read(EDITS, before=tag)
        merged = fresh if prev is None else prev.unionByName(fresh)
        store.replace(EDITS, last_change_per_key(merged), tag=tag)

    return start(file_stream(spark, source, schema, files_per_batch), process, checkpoint, available_now, "watchlist_changes")


def current_user_stocks(store: TableStore, initial: DataFrame) -> DataFrame:
    edits = store.read(EDITS)
    if edits is None:
        return initial.select(*USER_STOCK_COLUMNS)
    kept = initial.join(edits.select("symbol"), "symbol", "left_anti").select(*USER_STOCK_COLUMNS)
    return kept.unionByName(edits.filter("NOT is_delete").select(*USER_STOCK_COLUMNS))
