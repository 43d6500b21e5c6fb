"""Fixed schemas of the stored tables."""

from pyspark.sql import types as T

BAR_FIELDS = ["open", "high", "low", "close", "volume"]

RAW_PRICES_5M = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("source_load_ts", T.TimestampNTZType()),
        T.StructField("load_batch_id", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_PRICES_5M.fields]

LANDED_BARS = T.StructType(RAW_PRICES_5M.fields + [T.StructField("line_no", T.LongType())])

DAILY_COLUMNS = [
    "symbol",
    "trade_date",
    "daily_open",
    "daily_high",
    "daily_low",
    "daily_close",
    "daily_volume",
    "num_bars",
    "daily_return_pct",
]

INDICATOR_COLUMNS = [
    "ema_20",
    "ema_50",
    "ema_200",
    "rsi_14",
    "macd_line",
    "signal_line",
    "macd_histogram",
    "bb_middle",
    "bb_upper",
    "bb_lower",
    "bb_position",
    "stoch_k",
    "stoch_d",
]

INDICATOR_TABLE_COLUMNS = [c for c in DAILY_COLUMNS if c != "num_bars"] + INDICATOR_COLUMNS
FEATURE_COLUMNS = DAILY_COLUMNS + INDICATOR_COLUMNS + ["context_string"]

USER_STOCKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("avg_cost", T.DoubleType()),
        T.StructField("tags", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
USER_STOCK_COLUMNS = [f.name for f in USER_STOCKS.fields]

INPUT_TABLES = [
    "bar_batches",
    "vendor_wide",
    "symbol_registry",
    "user_stocks",
    "stock_changes",
    "legacy_watchlist",
    "legacy_holdings",
    "analyst_questions",
]
BUILT_TABLES = [
    "raw_prices_5m",
    "stg_prices_5m",
    "stg_prices",
    "fct_daily_prices",
    "fct_indicators_1d",
    "fct_equity_features_1d",
]
