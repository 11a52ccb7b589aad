-- The bar store after a daily cycle: the last complete delivery, else the stored bar, else a page, else any delivery.
SELECT symbol, timestamp, open, high, low, close, volume
FROM (
    SELECT *, 1 AS trust, -arrival_seq AS place FROM {timed_deliveries}
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    UNION ALL BY NAME
    SELECT *, 2 AS trust FROM bars
    UNION ALL BY NAME
    SELECT *, 3 AS trust FROM {ingest_bars} SEMI JOIN markets USING (symbol, exchange) WHERE timeframe = '1m'
    UNION ALL BY NAME
    SELECT *, 4 AS trust, arrival_seq AS place FROM {timed_deliveries}
)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY trust, place) = 1
