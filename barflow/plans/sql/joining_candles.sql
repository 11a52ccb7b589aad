-- The deliveries that were later than everything stored or delivered before them.
SELECT symbol, timestamp, open, high, low, close, volume
FROM {timed_deliveries}
LEFT JOIN (SELECT symbol, max(timestamp) AS reached FROM bars GROUP BY symbol) USING (symbol)
WINDOW earlier AS (PARTITION BY symbol ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY coalesce(timestamp > greatest(reached, max(timestamp) OVER earlier), true)
