-- indicators over: hourly_daily
SELECT coalesce(f.symbol, i.symbol) AS symbol, coalesce(f.trade_date, i.trade_date) AS trade_date,
       CASE WHEN i.symbol IS NULL THEN 'missing' WHEN f.symbol IS NULL THEN 'extra' ELSE 'differs' END AS kind,
       f.num_bars AS full_num_bars, i.num_bars AS incr_num_bars,
       f.daily_close AS full_daily_close, i.daily_close AS incr_daily_close
FROM daily f FULL OUTER JOIN hdaily i ON f.symbol = i.symbol AND f.trade_date = i.trade_date
WHERE i.symbol IS NULL OR f.symbol IS NULL
   OR f.daily_open IS DISTINCT FROM i.daily_open OR f.daily_high IS DISTINCT FROM i.daily_high
   OR f.daily_low IS DISTINCT FROM i.daily_low OR f.daily_close IS DISTINCT FROM i.daily_close
   OR f.daily_volume IS DISTINCT FROM i.daily_volume OR f.num_bars IS DISTINCT FROM i.num_bars
