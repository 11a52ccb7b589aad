-- Forecasts whose bar has a positive close, with the move since the signal before.
SELECT model, symbol, timestamp, probability, lag(probability) OVER strategy AS last_probability,
       coalesce(ln(close / lag(close) OVER strategy), 0) AS market_return
FROM {latest_forecasts} JOIN {finite_bars} USING (symbol, timestamp)
WHERE close > 0
WINDOW strategy AS (PARTITION BY model, symbol ORDER BY timestamp)
