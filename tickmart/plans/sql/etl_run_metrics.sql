-- Per load: delivered (a double landing counted once), discarded, inserted, running total.
WITH once AS (SELECT DISTINCT ON (load_batch_id, line_no) * FROM landed),
per_load AS (
    SELECT load_batch_id, max(source_load_ts) AS source_load_ts, count(*) AS rows_delivered,
           count(*) FILTER (WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL) AS rows_discarded,
           count(DISTINCT symbol) AS symbols, min(datetime) AS min_datetime, max(datetime) AS max_datetime
    FROM once GROUP BY load_batch_id
),
ins AS (SELECT load_batch_id, count(*) AS rows_inserted FROM raw GROUP BY load_batch_id)
SELECT p.load_batch_id, p.source_load_ts, p.rows_delivered, p.rows_discarded,
       coalesce(i.rows_inserted, 0) AS rows_inserted,
       CAST(sum(coalesce(i.rows_inserted, 0)) OVER (ORDER BY p.source_load_ts, p.load_batch_id) AS BIGINT) AS total_after,
       p.symbols, p.min_datetime, p.max_datetime
FROM per_load p LEFT JOIN ins i USING (load_batch_id)
