-- Forecasts beside the direction that the close then took.
SELECT *, CAST(probability > 0.5 AS BIGINT) AS prediction
FROM {latest_forecasts}
JOIN (
    SELECT symbol, timestamp,
           CAST(lead(close, 5) OVER (PARTITION BY symbol ORDER BY timestamp) > close AS BIGINT) AS target
    FROM {finite_bars}
) USING (symbol, timestamp)
WHERE target IS NOT NULL
