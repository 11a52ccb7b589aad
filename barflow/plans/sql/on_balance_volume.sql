-- The running sum of volume, signed by the move of the close.
SELECT symbol, timestamp, direction, sum(direction * volume) OVER (PARTITION BY symbol ORDER BY timestamp) AS obv
FROM (
    SELECT *, CAST(coalesce(sign(close - lag(close) OVER series), 0) AS INTEGER) AS direction
    FROM bars WHERE isfinite(close) AND isfinite(volume)
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
)
