-- The last delivery of each candle.
SELECT symbol, timestamp, arrival_seq, open, high, low, close, volume, count(*) OVER candle AS deliveries
FROM {timed_deliveries}
WINDOW candle AS (PARTITION BY symbol, timestamp)
QUALIFY arrival_seq = max(arrival_seq) OVER candle
