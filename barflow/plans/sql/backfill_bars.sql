-- The stored bars, and the first delivery of each candle that is not among them.
SELECT *, 'stored' AS origin FROM bars
UNION ALL
SELECT symbol, timestamp, open, high, low, close, volume,
       CASE WHEN timestamp < reached THEN 'backfilled' ELSE 'appended' END
FROM {first_deliveries}
ANTI JOIN bars USING (symbol, timestamp)
LEFT JOIN (SELECT symbol, max(timestamp) AS reached FROM bars GROUP BY symbol) USING (symbol)
