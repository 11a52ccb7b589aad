-- Rises and breakouts within five bars, after spikes and after other bars.
SELECT symbol, volume_spike, count(*) AS bars, avg(CAST(future_close > close AS INTEGER)) AS up_share,
       avg(CAST(peak / close > 1.002e0 AS INTEGER)) AS breakout_share
FROM (
    SELECT *, max(close) OVER ahead AS peak, count(CASE WHEN close > 0 THEN 1 END) OVER ahead AS sound
    FROM {trailing_stats}
    WINDOW ahead AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
)
WHERE volume_ma_spike IS NOT NULL AND close > 0 AND sound = 5
GROUP BY ALL
