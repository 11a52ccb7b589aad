-- Price change and candle body of every bar, plain and times volume.
SELECT symbol, timestamp, close - lag(close) OVER series AS price_change,
       close / nullif(lag(close) OVER series, 0) - 1 AS price_return, price_change * volume AS price_change_vol,
       abs(close - open) AS body_abs, body_abs * volume AS body_abs_vol
FROM {finite_bars}
WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
