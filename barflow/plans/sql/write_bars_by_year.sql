-- The content of each folder of the yearly layout.
SELECT coalesce(exchange, 'unknown') AS exchange, symbol, '1m' AS timeframe, CAST(year(timestamp) AS INTEGER) AS year,
       count(*) AS bars, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM bars LEFT JOIN markets USING (symbol)
GROUP BY ALL
