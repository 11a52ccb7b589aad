-- The first delivery of each candle.
SELECT * FROM {timed_deliveries}
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY arrival_seq) = 1
