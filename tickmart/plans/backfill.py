"""Filling gaps of the raw table from vendor downloads, and repairing what they affect.

The scheduled refresh recomputes only recent days. A bar that arrives late for an older day, or never
arrives, leaves the daily table short, and through its row frames also up to 199 later days of
indicators. This job fills the gaps and rebuilds exactly the rows that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.daily import daily_prices
from tickmart.operators.features import equity_features
from tickmart.operators.indicators import around_changes
from tickmart.operators.loads import datetime_bounds, new_bars
from tickmart.operators.staging import stg_prices_5m
from tickmart.plans.refresh import DAILY, FEATURES, INDICATORS, RAW
from tickmart.plans.store import TableStore
from tickmart.schema import DAILY_COLUMNS, FEATURE_COLUMNS, INDICATOR_TABLE_COLUMNS, RAW_PRICES_5M
from tickmart.session import scratch_path

KEY = ["symbol", "trade_date"]


def changed_days(raw: DataFrame, daily: DataFrame, touched: DataFrame) -> DataFrame:
    """Daily rows of the ``touched`` symbols and dates, rebuilt from all their bars, that have gained bars.

    ``bars_added`` compares them with the stored row, so days that an earlier run has filled but not
    yet rebuilt are found too.
    """
    days = touched.select("symbol", F.to_date("datetime").alias("trade_date")).distinct()
    bars = raw.withColumn("trade_date", F.to_date("datetime")).join(days, KEY, "left_semi")
    rebuilt = daily_prices(stg_prices_5m(bars, keep_date=True))
    before = daily.select(*KEY, F.col("num_bars").alias("_before"))
    added = (F.col("num_bars") - F.coalesce("_before", F.lit(0))).alias("bars_added")
    return rebuilt.join(before, KEY, "left").select(*KEY, added, *DAILY_COLUMNS[2:]).where("bars_added > 0")


def backfill(store: TableStore, bars: DataFrame) -> DataFrame:
    """Add the ``bars`` (long vendor rows) that the raw table lacks; returns the days that gained any.

    Stored bars never change. Of several downloads with the same bar, the one whose id sorts first
    counts. The daily rows of the returned days are replaced, and so are all indicator and feature
    rows that these days can affect. A second run adds nothing and returns nothing; a run that
    failed half-way is completed by the next one.
    """
    spark = store.spark
    gaps = new_bars(store.read(RAW, RAW_PRICES_5M), bars.withColumn("line_no", F.lit(0)), datetime_bounds(bars))
    path = scratch_path(spark, "gaps")
    gaps.write.parquet(path)
    gaps = spark.read.schema(gaps.schema).parquet(path)
    if not gaps.isEmpty():
        store.append(RAW, gaps.sortWithinPartitions("symbol", "datetime"))
    path = scratch_path(spark, "changed-days")
    found = changed_days(store.read(RAW, RAW_PRICES_5M), store.read(DAILY), bars)
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    if not found.isEmpty():
        # the daily rows come last: until they are written, the next run finds the same days again
        daily = store.read(DAILY).select(*DAILY_COLUMNS).join(found.select(*KEY), KEY, "left_anti").unionByName(found.select(*DAILY_COLUMNS))
        rows = around_changes(daily, found)
        affected = rows.where("affected").select(*KEY)
        path = scratch_path(spark, "affected-features")
        equity_features(rows.drop("affected")).join(affected, KEY, "left_semi").select(*FEATURE_COLUMNS).write.parquet(path)
        features = spark.read.parquet(path)
        store.merge_rows(FEATURES, features, KEY)
        store.merge_rows(INDICATORS, features.select(*INDICATOR_TABLE_COLUMNS), KEY)
        store.merge_rows(DAILY, found.select(*DAILY_COLUMNS), KEY)
    return found
