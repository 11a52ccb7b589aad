-- What the close did over 5, 15 and 60 bars.
SELECT symbol, timestamp, horizon, future_close, CAST(coalesce(future_close > close, false) AS BIGINT) AS target,
       CASE WHEN close > 0 THEN future_close / close - 1 END AS future_return,
       CAST(future_return > 1e-3 AS INTEGER) - CAST(future_return < -1e-3 AS INTEGER) AS move
FROM (
    SELECT *, lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY timestamp) AS future_close
    FROM (SELECT *, unnest([5, 15, 60]) AS horizon FROM {finite_bars})
)
