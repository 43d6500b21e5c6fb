-- Raw bars at or after the newest datetime (all symbols) minus 5 days.
SELECT * FROM raw WHERE datetime >= (SELECT max(datetime) FROM raw) - INTERVAL 5 DAY
