-- The first 1,000 bars of each symbol from 2022 on.
SELECT *, epoch_ms(max(timestamp) OVER (PARTITION BY symbol)) + 1 AS next_since
FROM (
    SELECT * FROM bars WHERE timestamp >= TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp) <= 1000
)
