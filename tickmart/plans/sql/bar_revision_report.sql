-- Keys whose landed copies disagree with the kept first arrival.
WITH r AS (
    SELECT *,
           first_value(open) OVER k AS k_open, first_value(high) OVER k AS k_high, first_value(low) OVER k AS k_low,
           first_value(close) OVER k AS k_close, first_value(volume) OVER k AS k_volume,
           last_value(close) OVER k AS l_close, last_value(volume) OVER k AS l_volume
    FROM clean
    WINDOW k AS (PARTITION BY symbol, datetime ORDER BY source_load_ts, load_batch_id, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT symbol, datetime, count(*) AS copies,
       count(*) FILTER (WHERE open IS DISTINCT FROM k_open OR high IS DISTINCT FROM k_high OR low IS DISTINCT FROM k_low
                        OR close IS DISTINCT FROM k_close OR volume IS DISTINCT FROM k_volume) AS differing,
       any_value(k_close) AS kept_close, any_value(k_volume) AS kept_volume,
       any_value(l_close) AS last_close, any_value(l_volume) AS last_volume
FROM r GROUP BY symbol, datetime
HAVING differing > 0
