-- The five earliest bars.
SELECT * FROM bars ORDER BY timestamp, symbol LIMIT 5
