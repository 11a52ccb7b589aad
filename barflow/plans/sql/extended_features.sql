-- The model inputs with two added features.
SELECT * EXCLUDE (future_close, target), target
FROM {build_features}
JOIN (
    SELECT symbol, timestamp, abs(high - low) / nullif(volume, 0) AS range_per_volume,
           CASE WHEN count(volume) OVER sixty = 60 THEN avg(volume) OVER sixty END AS volume_sma_60
    FROM {finite_bars}
    WINDOW sixty AS (PARTITION BY symbol ORDER BY timestamp ROWS 59 PRECEDING)
) USING (symbol, timestamp)
WHERE isfinite(range_per_volume) AND isfinite(volume_sma_60)
