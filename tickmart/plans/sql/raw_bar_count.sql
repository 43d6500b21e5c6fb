SELECT count(*) AS rows, format('{:,}', count(*)) AS rows_text FROM raw
