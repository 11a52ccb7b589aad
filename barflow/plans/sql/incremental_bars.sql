-- First deliveries later than the stored bars of their symbol.
SELECT symbol, timestamp, open, high, low, close, volume
FROM {first_deliveries} LEFT JOIN (SELECT symbol, max(timestamp) AS reached FROM bars GROUP BY symbol) USING (symbol)
WHERE reached IS NULL OR timestamp > reached
