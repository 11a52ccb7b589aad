-- Raw candles that have a time, as UTC.
SELECT * REPLACE (epoch_ms(timestamp) AS timestamp) FROM raw_candles WHERE timestamp IS NOT NULL
