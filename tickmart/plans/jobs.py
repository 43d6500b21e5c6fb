"""Named jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the input tables as ``{root}/{name}.parquet``. Every job reads the landed
loads (``bar_batches``) or the user tables and derives what it needs with Spark; the
shared chain is

    bar_batches -> raw bars (first arrival) -> staged bars -> daily bars -> features

Parameters of a job are keyword arguments with defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.text import grouped_int_text
from tickmart.operators import (
    analysis,
    assistant,
    backtest,
    bars,
    catalog,
    daily,
    features,
    history,
    indicators,
    loads,
    model,
    neighbours,
    portfolio,
    quality,
    retrieval,
    staging,
    timeframes,
    trend,
    vectors,
)
from tickmart.plans import refresh, user_tables
from tickmart.plans.backfill import backfill
from tickmart.plans.store import TableStore
from tickmart.schema import BAR_FIELDS, DAILY_COLUMNS, INPUT_TABLES, RAW_COLUMNS, RAW_PRICES_5M, USER_STOCK_COLUMNS
from tickmart.session import scratch_path
from tickmart.sources import export, vendor
from tickmart.sources.tables import read_table, register_inputs, table_exists

DEFAULT_SERIES_SYMBOL = "NOVX"
DEFAULT_SERIES_START = dt.date(2024, 1, 1)
DEFAULT_SERIES_END = dt.date(2024, 6, 30)


# ---------------------------------------------------------------- shared chain
def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_batches")


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.raw_bars(landed(spark, root))


def staged_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars that still carry the trade_date computed next to the dedupe."""
    return staging.stg_prices_5m(bars.first_arrival_by_day(landed(spark, root)), keep_date=True)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_prices(staged_by_day(spark, root))


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return features.equity_features(daily_bars(spark, root))


def store_at(spark: SparkSession, store_root: str | None, job: str) -> TableStore:
    """The table store of a deployment, or a new one for a single run."""
    return TableStore(spark, store_root or scratch_path(spark, job))


# ---------------------------------------------------------------- raw bars
def ingest_bar_batches(spark: SparkSession, root: str) -> DataFrame:
    """Final raw bar table after applying every landed load (first arrival wins)."""
    return raw_bars(spark, root)


def raw_bar_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of raw bars: distinct keys of the cleaned loads (no dedupe sort needed)."""
    keys = bars.clean_landed(landed(spark, root)).select("symbol", "datetime").distinct()
    n = keys.agg(F.count(F.lit(1)).alias("rows"))
    return n.select("rows", grouped_int_text("rows").alias("rows_text"))


def bars_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    keys = bars.clean_landed(landed(spark, root)).select("symbol", "datetime").distinct()
    return keys.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))


def latest_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.latest_bars(latest_candidates(spark, root))


def latest_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's raw bar with the latest datetime, from one pass over the loads.

    Per symbol, the least of (negated time, arrival order) is the first arrival of the latest
    bar; the aggregate is combined map-side, so each task sends one row per symbol.
    """
    clean = bars.clean_landed(landed(spark, root))
    age = -F.unix_micros(F.col("datetime").cast("timestamp"))
    first = F.min(F.struct(age, *bars.ARRIVAL_ORDER, "datetime", *BAR_FIELDS)).alias("_bar")
    return clean.groupBy("symbol").agg(first).select("symbol", *[f"_bar.{c}" for c in RAW_COLUMNS if c != "symbol"])


def intraday_candles(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return analysis.intraday_candles(raw_bars(spark, root), symbol)


def recent_bars_lookback(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Raw bars at or after (newest datetime over all symbols) - days."""
    raw = raw_bars(spark, root)
    newest = bars.clean_landed(landed(spark, root)).agg(F.max("datetime").alias("m")).first()["m"]
    if newest is None:
        return raw.limit(0)
    start = newest - dt.timedelta(days=days)
    return raw.filter(F.col("datetime") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))


#: The symbol that is loaded where no registry is configured.
DEFAULT_SYMBOL = "AAPL"


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    configured = (read_table(spark, root, "symbol_registry") if table_exists(spark, root, "symbol_registry")
                  else spark.range(1).select(F.lit(DEFAULT_SYMBOL).alias("symbol")))
    return portfolio.symbol_universe(configured, read_table(spark, root, "user_stocks"))


def universe_bars(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.universe_bars(raw_bars(spark, root), symbol_universe(spark, root))


def warmup_backfill_load(spark: SparkSession, root: str, days: int = 60, store_root: str | None = None) -> DataFrame:
    """The raw bar table after the warm-up load: universe bars of the last ``days`` days before the newest one.

    Bars that the table has are left alone, so a second run inserts nothing.
    """
    recent = portfolio.universe_bars(recent_bars_lookback(spark, root, days), symbol_universe(spark, root))
    store = store_at(spark, store_root, "warm-up")
    refresh.ingest_load(store, recent.withColumn("line_no", F.lit(0).cast("bigint")))
    return store.read(refresh.RAW, RAW_PRICES_5M)


# ---------------------------------------------------------------- staging / daily
def build_stg_prices_5m(spark: SparkSession, root: str) -> DataFrame:
    """The staged bars, which then also are the view ``stg_prices_5m``."""
    staged = staging.stg_prices_5m(raw_bars(spark, root))
    staged.createOrReplaceTempView("stg_prices_5m")
    return staged


def build_stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_prices(raw_bars(spark, root))


def stage_bars_plain(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_bars_plain(raw_bars(spark, root))


def build_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return daily_bars(spark, root)


def daily_prices_plain(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_prices_plain(staging.stage_bars_plain(raw_bars(spark, root)))


def daily_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return daily.high_water_mark(daily_bars(spark, root))


DEFAULT_REFRESH_CUTOFF = dt.datetime(2024, 3, 1)


def refresh_daily_prices(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Daily table built from loads before ``cutoff``, then refreshed with all loads."""
    loads = landed(spark, root)
    before = loads.filter(F.col("source_load_ts") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    target = daily.daily_prices(staging.stg_prices_5m(bars.first_arrival_by_day(before), keep_date=True))
    high = daily.latest_trade_date(target)
    stg_all = staged_by_day(spark, root)
    return daily.refresh_daily(target, stg_all, high)


def price_series_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return analysis.price_series_with_fallback(refresh_daily_prices(spark, root), raw_bars(spark, root))


# ---------------------------------------------------------------- indicators
def build_indicators_1d(spark: SparkSession, root: str, part_rows: int | None = None) -> DataFrame:
    """The indicator table; ``plans.refresh.rebuild_marts`` writes it range-partitioned
    and sorted by (symbol, trade_date). With ``part_rows``, series are cut into parts of that
    many rows, so that one dominant symbol is the work of many tasks."""
    if part_rows:
        return indicators.indicators_in_parts(daily_bars(spark, root), rows=part_rows)
    return indicators.indicator_table(daily_bars(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    d = indicators.with_moving_averages(daily_bars(spark, root))
    return d.select("symbol", "trade_date", "daily_close", "ema_20", "ema_50", "ema_200")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    d = indicators.with_rsi(daily_bars(spark, root))
    return d.select("symbol", "trade_date", "daily_return_pct", "avg_gain_14", "avg_loss_14", "rsi_14")


def macd(spark: SparkSession, root: str) -> DataFrame:
    d = indicators.with_macd(daily_bars(spark, root))
    return d.select("symbol", "trade_date", "daily_close", "macd_line", "signal_line", "macd_histogram")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    d = indicators.with_bollinger(daily_bars(spark, root))
    return d.select("symbol", "trade_date", "daily_close", "bb_middle", "bb_upper", "bb_lower", "bb_position")


def stochastic_oscillator(spark: SparkSession, root: str) -> DataFrame:
    d = indicators.with_stochastic(daily_bars(spark, root))
    return d.select("symbol", "trade_date", "daily_close", "highest_high_14", "lowest_low_14", "stoch_k", "stoch_d")


# ---------------------------------------------------------------- features and questions
def build_equity_features_1d(spark: SparkSession, root: str) -> DataFrame:
    return feature_rows(spark, root)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with feature rows: every cleaned landed key yields a daily row, so the
    distinct symbols of the cleaned loads are exactly those of the feature table."""
    clean = bars.clean_landed(landed(spark, root))
    return clean.select("symbol").distinct().orderBy("symbol")


def recent_feature_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analysis.recent_feature_rows(feature_rows(spark, root), k)


def last_indicator_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analysis.last_indicator_rows(feature_rows(spark, root), k)


def technical_snapshot(spark: SparkSession, root: str, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    return analysis.technical_snapshot(feature_rows(spark, root), start, end)


def signal_history(spark: SparkSession, root: str) -> DataFrame:
    return analysis.signal_history(feature_rows(spark, root))


def candlestick_series(spark: SparkSession, root: str) -> DataFrame:
    return analysis.candlestick_series(feature_rows(spark, root))


def indicator_availability(spark: SparkSession, root: str, start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    return analysis.indicator_availability(feature_rows(spark, root), start, end)


def indicator_series_range(spark: SparkSession, root: str, symbol: str = DEFAULT_SERIES_SYMBOL,
                           start: dt.date = DEFAULT_SERIES_START, end: dt.date = DEFAULT_SERIES_END) -> DataFrame:
    return analysis.indicator_series_range(feature_rows(spark, root), symbol, start, end)


def symbol_30d_summary(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return analysis.period_summary(feature_rows(spark, root), days)


def analyst_prompts(spark: SparkSession, root: str) -> DataFrame:
    return assistant.analyst_prompts(read_table(spark, root, "analyst_questions"), feature_rows(spark, root))


# ---------------------------------------------------------------- tracked symbols
def user_stocks_listing(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.user_stocks_listing(read_table(spark, root, "user_stocks"))


def holdings_list(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.holdings_list(read_table(spark, root, "user_stocks"))


def watchlist_symbols(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.watchlist_symbols(read_table(spark, root, "user_stocks"))


def portfolio_positions(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_bar_per_symbol(spark, root)
    return portfolio.positions(read_table(spark, root, "user_stocks"), latest)


def portfolio_total(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.portfolio_total(portfolio_positions(spark, root))


def apply_watchlist_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The tracked symbols after all logged edits, saved as ``user_stocks`` of a table store.

    A new store starts from the ``user_stocks`` of ``root``.
    """
    store = store_at(spark, store_root, "user-tables")
    if not store.exists(user_tables.USER_STOCKS_TABLE):
        store.replace(user_tables.USER_STOCKS_TABLE, read_table(spark, root, "user_stocks").select(*USER_STOCK_COLUMNS))
    return user_tables.save_changes(store, read_table(spark, root, "stock_changes"))


def portfolio_value_history(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio's value at the end of every trading day, from the edit log and daily closes."""
    return history.portfolio_value_history(read_table(spark, root, "user_stocks"), read_table(spark, root, "stock_changes"), daily_bars(spark, root))


DEFAULT_MIGRATION_TIME = dt.datetime(2024, 7, 1)


def migrate_legacy_user_tables(spark: SparkSession, root: str, keep_unmatched: bool = False,
                               migrated_at: dt.datetime = DEFAULT_MIGRATION_TIME) -> DataFrame:
    return portfolio.migrate_legacy(
        read_table(spark, root, "user_stocks"),
        read_table(spark, root, "legacy_watchlist"),
        read_table(spark, root, "legacy_holdings"),
        migrated_at,
        keep_unmatched,
    )




# ---------------------------------------------------------------- loads and refresh
def etl_run_metrics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One row for each load, kept as the table ``etl_run_metrics``."""
    store = store_at(spark, store_root, "run-metrics")
    store.replace("etl_run_metrics", loads.load_metrics(landed(spark, root)))
    return store.read("etl_run_metrics")


def bar_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return loads.bar_revisions(landed(spark, root))


def hourly_daily_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily table after one hourly refresh per load (late bars beyond 5 days missed)."""
    return loads.refreshed_daily_after_loads(landed(spark, root))


def hourly_market_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Feature table after the last scheduled run, one run per load."""
    return features.equity_features(hourly_daily_table(spark, root))


def daily_refresh_drift(spark: SparkSession, root: str) -> DataFrame:
    return loads.refresh_drift(daily_bars(spark, root), hourly_daily_table(spark, root))


# ---------------------------------------------------------------- sources and sinks
def land_vendor_downloads(spark: SparkSession, root: str, landed_at: dt.datetime | None = None) -> DataFrame:
    """Long stamped bars from the wide downloads; registry symbols resolve the columns."""
    registry = [r["symbol"] for r in read_table(spark, root, "symbol_registry").select("symbol").collect()]
    stamp = landed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return vendor.land_vendor_downloads(read_table(spark, root, "vendor_wide"), registry, stamp)


DEFAULT_EXPORT_SYMBOLS = ["NOVX", "ZEDC-USD", "SARVO.NS"]
DEFAULT_EXPORT_START = dt.date(2024, 1, 1)
DEFAULT_EXPORT_END = dt.date(2024, 3, 31)


def export_raw_subset(spark: SparkSession, root: str, symbols: list[str] | None = None,
                      start: dt.date = DEFAULT_EXPORT_START, end: dt.date = DEFAULT_EXPORT_END,
                      path: str | None = None) -> DataFrame:
    """Raw bars of chosen symbols and dates, written as Parquet and read back."""
    target = path or scratch_path(spark, "export-raw")
    return export.export_raw_subset(raw_bars(spark, root), symbols or DEFAULT_EXPORT_SYMBOLS, start, end, target)


# ---------------------------------------------------------------- data quality
def checked(store: TableStore, table: str, results: DataFrame) -> DataFrame:
    """Keep the results of the checks as a table and log those that failed."""
    store.replace(table, results.coalesce(1))
    results = store.read(table)
    quality.alert(results)
    return results


def data_quality_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Declared checks: staged not-null, key uniqueness of raw bars, landed rows and
    tracked symbols, and raw schema conformance. The results are kept as ``data_quality``."""
    path = scratch_path(spark, "checked-bars")
    raw_bars(spark, root).write.parquet(path)
    raw = spark.read.schema(RAW_PRICES_5M).parquet(path)
    checks = [
        quality.staged_checks(raw),
        quality.unique_check(landed(spark, root), "bar_batches", ["symbol", "datetime"]),
        quality.unique_check(read_table(spark, root, "user_stocks"), "user_stocks", ["symbol"]),
        quality.schema_check(raw, "raw_prices_5m"),
    ]
    return checked(store_at(spark, store_root, "checks"), "data_quality", quality.with_status(quality.union_all(checks)))


def dq_unique_range_checks(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Key uniqueness and plausible ranges of the marts; the results are kept as ``mart_checks``."""
    marts = indicators.indicators(daily_bars(spark, root), keep=DAILY_COLUMNS)
    return checked(store_at(spark, store_root, "checks"), "mart_checks", quality.range_checks(raw_bars(spark, root), marts))


# ---------------------------------------------------------------- catalog
def list_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    inputs = [n for n in INPUT_TABLES if table_exists(spark, root, n)]
    built = TableStore(spark, store_root).names() if store_root else []
    return catalog.list_tables(spark, inputs, built)


def known_table(spark: SparkSession, root: str, name: str, store_root: str | None) -> DataFrame | None:
    """An input table, or a built or staged one of a store; None if there is none of this name."""
    if name in INPUT_TABLES:
        return read_table(spark, root, name)
    built = refresh.open_tables(TableStore(spark, store_root)) if store_root else []
    return spark.table(name) if name in built else None


def describe_table(spark: SparkSession, root: str, name: str = "vendor_wide", store_root: str | None = None) -> DataFrame:
    return catalog.describe(spark, known_table(spark, root, name, store_root))


def preview_rows(spark: SparkSession, root: str, name: str = "bar_batches", n: int = 100, store_root: str | None = None) -> DataFrame:
    table = known_table(spark, root, name, store_root)
    if table is None:
        raise ValueError(f"no table {name!r}")
    return catalog.preview(table, n)


DEFAULT_ADHOC_SQL = (
    "SELECT symbol, count(*) AS landed_rows, count(DISTINCT load_batch_id) AS loads, "
    "min(datetime) AS first_bar, max(datetime) AS last_bar FROM bar_batches GROUP BY symbol"
)


def adhoc_sql(spark: SparkSession, root: str, text: str = DEFAULT_ADHOC_SQL, store_root: str | None = None) -> DataFrame:
    register_inputs(spark, root)
    if store_root:
        refresh.open_tables(TableStore(spark, store_root))
    return catalog.run_sql(spark, text)


# ---------------------------------------------------------------- more indicators, model, retrieval
def atr_bands(spark: SparkSession, root: str) -> DataFrame:
    return trend.atr_bands(daily_bars(spark, root))


def supertrend(spark: SparkSession, root: str) -> DataFrame:
    return trend.supertrend(daily_bars(spark, root))


def next_day_return_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Scores of the held-out rows (on or after 2024-01-01); the model and its test
    accuracy / ROC area are saved under ``model_path`` (a fresh scratch folder by default)."""
    path = model_path or scratch_path(spark, "next-day-model")
    scores, _ = model.train_and_score(feature_rows(spark, root), path)
    return scores


def feature_context_retrieval(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    summaries = analysis.period_summary(feature_rows(spark, root))
    return retrieval.summary_context(read_table(spark, root, "analyst_questions"), summaries, k)


def intraday_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing 5-minute slots per symbol and day between its first and last bar."""
    return analysis.intraday_gaps(raw_bars(spark, root))


# ---------------------------------------------------------------- trends, signals and setups over time
def multi_timeframe_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether hourly, daily, weekly and monthly trends agree, for each symbol and day."""
    return timeframes.multi_timeframe_trend(build_stg_prices_5m(spark, root))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What prices did 1, 5 and 20 rows after each technical signal."""
    return backtest.signal_backtest(feature_rows(spark, root))


def similar_market_setups(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The past days of any symbol that are most like each symbol's latest day, and what followed them."""
    path = scratch_path(spark, "market-points")
    neighbours.market_points(feature_rows(spark, root)).write.parquet(path)
    return neighbours.similar_setups(spark.read.parquet(path), k)


def embedding_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most similar other vectors of every vector in the assistant's index."""
    return vectors.similar_vectors(read_table(spark, root, "embeddings"), k)


def vendor_gap_backfill(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Days that gained bars from the vendor downloads, after raw table and marts are repaired.

    A new store is first built from the landed loads of ``root``.
    """
    store = store_at(spark, store_root, "marts")
    if not store.exists(refresh.RAW):
        store.append(refresh.RAW, raw_bars(spark, root).sortWithinPartitions("symbol", "datetime"))
    if not store.exists(refresh.DAILY):
        store.replace_dates(refresh.DAILY, daily.daily_prices(staging.stg_prices_5m(store.read(refresh.RAW, RAW_PRICES_5M))))
        refresh.rebuild_marts(store)
    return backfill(store, land_vendor_downloads(spark, root))
