-- The change of the last known volume over one and ten bars.
SELECT symbol, timestamp,
       known / nullif(lag(known, 1) OVER series, 0) - 1 AS volume_change,
       known / nullif(lag(known, 10) OVER series, 0) - 1 AS volume_roc_10
FROM (
    SELECT *, last_value(volume IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp) AS known FROM {finite_bars}
)
WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
