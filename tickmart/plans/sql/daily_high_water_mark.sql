SELECT h.high_water_date, CAST(h.high_water_date - INTERVAL 5 DAY AS DATE) AS refresh_from,
       (SELECT count(*) FROM (SELECT symbol, max(trade_date) AS last_date FROM daily GROUP BY symbol) s
        WHERE s.last_date < CAST(h.high_water_date - INTERVAL 5 DAY AS DATE)) AS lagging_symbols
FROM (SELECT max(trade_date) AS high_water_date FROM daily) h
