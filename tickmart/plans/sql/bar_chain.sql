-- Shared CTE chain (DuckDB dialect): landed loads -> raw bars -> staged -> daily -> features.
landed AS (
    SELECT symbol, datetime,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           source_load_ts, load_batch_id, line_no
    FROM bar_batches
),
clean AS (
    SELECT * FROM landed
    WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR volume IS NOT NULL
),
raw AS (
    SELECT symbol, datetime, open, high, low, close, volume, source_load_ts, load_batch_id
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY source_load_ts, load_batch_id, line_no) = 1
),
stg AS (
    SELECT symbol, datetime AS trade_datetime,
           round_exact(open, 4) AS open_price, round_exact(high, 4) AS high_price,
           round_exact(low, 4) AS low_price, round_exact(close, 4) AS close_price,
           CAST(volume AS BIGINT) AS volume
    FROM raw
),
daily0 AS (
    SELECT symbol, CAST(trade_datetime AS DATE) AS trade_date,
           arg_min(open_price, trade_datetime) FILTER (WHERE open_price IS NOT NULL) AS daily_open,
           max(high_price) AS daily_high,
           min(low_price) AS daily_low,
           arg_max(close_price, trade_datetime) FILTER (WHERE close_price IS NOT NULL) AS daily_close,
           CAST(sum(volume) AS BIGINT) AS daily_volume,
           count(*) AS num_bars
    FROM stg
    GROUP BY 1, 2
),
daily AS (
    SELECT *, round_exact((daily_close - daily_open) / NULLIF(daily_open, 0) * 100, 4) AS daily_return_pct
    FROM daily0
),
{extra_ctes}ind0 AS (
    SELECT *,
           CAST(sum(CAST(daily_close AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ema_20,
           CAST(sum(CAST(daily_close AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ema_50,
           CAST(sum(CAST(daily_close AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ema_200,
           CAST(sum(CAST(CASE WHEN daily_return_pct > 0 THEN daily_return_pct ELSE 0 END AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(CASE WHEN daily_return_pct > 0 THEN daily_return_pct ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain_14,
           CAST(sum(CAST(CASE WHEN daily_return_pct < 0 THEN abs(daily_return_pct) ELSE 0 END AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(CASE WHEN daily_return_pct < 0 THEN abs(daily_return_pct) ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss_14,
           CAST(sum(CAST(daily_close AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
             - CAST(sum(CAST(daily_close AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS macd_line,
           stddev_samp(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd_20,
           max(daily_high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS highest_high_14,
           min(daily_low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS lowest_low_14
    FROM {indicator_source}
),
ind1 AS (
    SELECT *,
           CASE WHEN avg_loss_14 = 0 THEN 100.0 ELSE 100 - 100 / (1 + avg_gain_14 / avg_loss_14) END AS rsi_14,
           100 * (daily_close - lowest_low_14) / NULLIF(highest_high_14 - lowest_low_14, 0) AS stoch_k,
           ema_20 AS bb_middle,
           ema_20 + 2 * sd_20 AS bb_upper,
           ema_20 - 2 * sd_20 AS bb_lower
    FROM ind0
),
ind AS (
    SELECT *,
           avg(macd_line) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS signal_line,
           avg(stoch_k) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS stoch_d,
           (daily_close - bb_lower) / NULLIF(bb_upper - bb_lower, 0) AS bb_position
    FROM ind1
),
feat AS (
    SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close, daily_volume, num_bars,
           daily_return_pct, ema_20, ema_50, ema_200, rsi_14, macd_line, signal_line,
           CASE WHEN abs(macd_line - signal_line) < 1e-13 * abs(ema_20) THEN 0 ELSE macd_line - signal_line END AS macd_histogram,
           bb_middle, bb_upper, bb_lower, bb_position, stoch_k, stoch_d,
           'Symbol: ' || symbol || ' | Close: ' || CAST(round_exact(daily_close, 2) AS VARCHAR)
             || ' | RSI: ' || CAST(round_exact(rsi_14, 1) AS VARCHAR)
             || ' | MACD: ' || CAST(round_exact(macd_line, 2) AS VARCHAR)
             || ' | BB Pos: ' || CAST(round_exact(bb_position, 2) AS VARCHAR) AS context_string
    FROM ind
)
