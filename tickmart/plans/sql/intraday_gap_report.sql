-- Bars versus 5-minute slots between each symbol-day's first and last bar.
SELECT symbol, trade_date, first_bar, last_bar, bars, expected_slots,
       expected_slots - bars AS missing_slots, bars / expected_slots AS coverage
FROM (
    SELECT symbol, CAST(datetime AS DATE) AS trade_date, min(datetime) AS first_bar, max(datetime) AS last_bar,
           count(*) AS bars,
           CAST((epoch_us(max(datetime)) - epoch_us(min(datetime))) / 300000000 AS BIGINT) + 1 AS expected_slots
    FROM raw GROUP BY 1, 2
)
