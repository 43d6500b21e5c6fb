-- Staged bars: rounded prices, whole-unit volume, every raw row.
SELECT * FROM stg
