-- indicators over: hourly_daily
SELECT * FROM feat
