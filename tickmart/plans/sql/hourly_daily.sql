-- CTE fragment: the daily table left by one incremental refresh per load, in load order.
-- A raw bar counts when its load is the first, or when its trade_date is at or after
-- (latest trade_date inserted by earlier loads) - 5 days, provided the first load stored rows.
loads AS (
    SELECT load_batch_id, max(source_load_ts) AS ts FROM bar_batches GROUP BY load_batch_id
),
load_max AS (
    SELECT load_batch_id, max(CAST(datetime AS DATE)) AS mx FROM raw GROUP BY load_batch_id
),
ordered AS (
    SELECT l.load_batch_id,
           row_number() OVER (ORDER BY l.ts, l.load_batch_id) AS run,
           max(m.mx) OVER (ORDER BY l.ts, l.load_batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water,
           first_value(m.mx) OVER (ORDER BY l.ts, l.load_batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_high
    FROM loads l LEFT JOIN load_max m USING (load_batch_id)
),
hstg AS (
    SELECT s.* FROM stg s
    JOIN raw r ON r.symbol = s.symbol AND r.datetime = s.trade_datetime
    JOIN ordered o ON o.load_batch_id = r.load_batch_id
    WHERE o.run = 1
       OR (o.first_high IS NOT NULL AND CAST(s.trade_datetime AS DATE) >= CAST(o.high_water - INTERVAL 5 DAY AS DATE))
),
hdaily AS (
    SELECT *, round_exact((daily_close - daily_open) / NULLIF(daily_open, 0) * 100, 4) AS daily_return_pct
    FROM (
        SELECT symbol, CAST(trade_datetime AS DATE) AS trade_date,
               arg_min(open_price, trade_datetime) FILTER (WHERE open_price IS NOT NULL) AS daily_open,
               max(high_price) AS daily_high, min(low_price) AS daily_low,
               arg_max(close_price, trade_datetime) FILTER (WHERE close_price IS NOT NULL) AS daily_close,
               CAST(sum(volume) AS BIGINT) AS daily_volume, count(*) AS num_bars
        FROM hstg GROUP BY 1, 2)
),
