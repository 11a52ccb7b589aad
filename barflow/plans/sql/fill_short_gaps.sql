-- The bars, and a flat bar for each minute of a hole of up to five minutes.
WITH holes AS (
    SELECT symbol, timestamp, date_diff('minute', timestamp, lead(timestamp) OVER series) - 1 AS minutes,
           last_value(close IGNORE NULLS) OVER series AS price
    FROM {finite_bars}
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
)
SELECT *, false AS filled FROM bars
UNION ALL
SELECT symbol, timestamp + to_minutes(unnest(generate_series(1, minutes))), price, price, price, price, 0, true
FROM holes WHERE minutes BETWEEN 1 AND 5
