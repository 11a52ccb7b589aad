-- The volume-weighted typical price of the day so far.
SELECT symbol, timestamp,
       sum((high + low + close) / 3 * volume) OVER today / nullif(sum(volume) OVER today, 0) AS vwap,
       close / vwap - 1 AS vwap_deviation
FROM {finite_bars}
WHERE high > 0 AND low > 0 AND close > 0 AND volume >= 0
WINDOW today AS (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY timestamp)
